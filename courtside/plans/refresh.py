"""From newly crawled pages to a new league file, over one store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import export as EX
from courtside.plans import ratings
from courtside.plans.ingest import load_into_store
from courtside.plans.league import Selection
from courtside.plans.pages import DEFAULT_YEAR
from courtside.plans.settled import load_players
from courtside.plans.store import WHOLE, open_home, output_folder
from courtside.session import materialize


def refresh_league_from_pages(spark: SparkSession, root: str, out: str | None = None,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Load players and statistics from the crawl, rate, select and export.

    Each stage reads what the one before it stored in the home ``out``, by
    default one that stays the same for ``root``.  A second run on it
    finds its statistics loaded and loads none.  The home gets the players,
    the loaded lines, the quarantined competition-seasons, the raw ratings, the
    league document and the selected players that it can't hold.

    Returns the players in the league file: squad, rank and score, team id, and
    how many of their per-36 lines this run loaded.
    """
    home = open_home(spark, root, out or f"{output_folder(spark, root, None)}/league-{year}")
    home = load_players(home, year)
    home, lines = load_into_store(home, year)
    home = home.change({"raw_ratings": (WHOLE, ratings.raw_ratings(spark, home.root))})
    selection = Selection(spark, home.root, home.table("raw_ratings"))
    selection.write(home.root.rstrip("/"), year)
    new = lines.where("family = 'Per_36'").groupBy("player_id").agg(F.count("*").alias("new_lines"))
    players = EX.player_records(selection.players()).select("player_id", "tid")
    return (players.join(selection.rosters, "player_id").join(new, "player_id", "left")
            .select("player_id", "squad", "squad_rank", "ovr", "tid", F.coalesce("new_lines", F.lit(0)).alias("new_lines"))
            .transform(materialize))
