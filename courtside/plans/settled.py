"""The player table that a roster load leaves, with every claim settled.

Roster tables are loaded in order, and each sees the players held after the
one before: whose ids are taken, and which national teams.  Only tables of a
national event can tag players or lose them again.  Two of them depend on each
other only when they share a player or a tag, so the tables are replayed in
waves: a wave holds all tables whose earlier relatives are done, and is one
DataFrame step whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import model
from courtside.operators import cleaning as CL
from courtside.plans.pages import DEFAULT_YEAR
from courtside.plans.players import conform_players
from courtside.plans.store import WHOLE, Store, open_home
from courtside.session import materialize, run_folder
from courtside.sources import crawl as CR

PLACE = ["source_rank", "table_no"]  # a table's turn


def _place() -> Column:
    return F.shiftleft(F.col("source_rank").cast("long"), 32) + F.col("table_no")


def repaired(players: DataFrame) -> DataFrame:
    """What the repairs after each table leave; repairing again changes nothing."""
    return players.transform(CL.drop_mismatched_players).transform(CL.merge_territory)


def roster_tables(store: Store, year: int) -> tuple[DataFrame, DataFrame]:
    """The run's roster tables (place, page_id, kind) and their conformed player rows."""
    manifest = CR.source_manifest(CR.extract_options(store.crawl, navigation_only=True), year)
    sources = manifest.select("source_rank", "kind", F.col("roster_url").alias("url")).transform(materialize)
    pages = CR.latest_fetches(store.crawl).join(sources, "url").select("page_id", "url", *sources.columns[:2]).transform(materialize)
    rows = CR.current_rows(store.crawl, require_complete=True, sources=sources).join(
        pages.select("page_id"), "page_id", "left_semi").transform(materialize)
    numbered = pages.select("page_id", "source_rank", "kind")
    tables = (rows.where(F.array_contains(F.split(F.coalesce("table_class", F.lit("")), r"\s+"), "tablesaw"))
              .select("page_id", "table_no").distinct().join(numbered, "page_id").withColumn("place", _place()))
    players = conform_players(CR.roster_rows(rows, pages).join(numbered, "page_id"), year)
    texts = {c: F.nullif(F.trim(c), F.lit("")) for c in ("name", "pos", "birth_city")}
    blank = {c: F.when(t.isNotNull(), F.col(c)) for c, t in texts.items()}
    return tables, players.withColumns(blank).withColumn("place", _place()).transform(materialize)


def _waves(rows: DataFrame, labels: DataFrame) -> dict[int, int]:
    """The wave in which each national table is replayed.

    A table waits for the last earlier one with the same player, the same
    label, or players that may be tagged to the territory.  The pairs brought to
    the driver number a few for each table of one event.
    """
    n1, n2 = F.col("nationality"), F.col("nationality2")
    territory = ((n1 == model.TERRITORY) & (n2.isNull() | (n2 == model.PARENT_NATION))
                 | (n1 == model.PARENT_NATION) & (n2 == model.TERRITORY))
    signals = (rows.select("place", F.concat(F.lit("id "), "player_id").alias("signal"))
               .unionByName(labels.select("place", F.concat(F.lit("tag "), "label").alias("signal")))
               .unionByName(rows.where(territory).select("place", F.lit(f"tag {model.TERRITORY}").alias("signal"))).distinct())
    earlier = F.lag("place").over(Window.partitionBy("signal").orderBy("place"))
    pairs = signals.withColumn("earlier", earlier).select("place", "earlier").distinct().collect()
    wave: dict[int, int] = {}
    for place, before in sorted(pairs, key=lambda p: (p.place, p.earlier or 0)):
        wave[place] = max(wave.get(place, 0), 0 if before is None else wave[before] + 1)
    return wave


def settle(stored: DataFrame, tables: DataFrame, incoming: DataFrame) -> DataFrame:
    """Load roster tables into the stored players, as if one after the other.

    ``tables`` has a row per table: place (its turn), page_id, table_no and
    kind.  ``incoming`` has the player columns with place, page_id, table_no and row_no.
    A national table's rows are tagged with its most frequent nationality if no
    held player has that tag.  Then each row whose player isn't held is added,
    the first of a player whole.  After each table all held players are repaired, so
    one whose tag fits neither nationality leaves, and may return with a later table.
    """
    first = tables.agg(F.min("place")).first()[0]
    if first is None:
        return stored.transform(CL.recode_positions).select(*model.PLAYER_COLS)
    # Repairs take effect after the first table, which still meets the players as stored.
    held = repaired(stored)
    known = stored.select("player_id", F.lit(True).alias("_stored")).join(
        held.select("player_id", F.lit(True).alias("_stays")), "player_id", "left")
    free = ~F.coalesce(F.when(F.col("place") == first, F.col("_stored")).otherwise(F.col("_stays")), F.lit(False))
    rows = incoming.where("player_id IS NOT NULL").join(known, "player_id", "left").where(free).drop("_stored", "_stays").transform(materialize)
    kinds = tables.select("place", "kind")
    national = rows.join(kinds.where("kind = 'national'"), "place", "left_semi")

    all_national = incoming.join(kinds.where("kind = 'national'"), "place", "left_semi")
    labels = CL.modal_nationality(all_national).join(tables.select("page_id", "table_no", "place"), ["page_id", "table_no"])
    tags = [df.where("national_team IS NOT NULL").select(F.col("national_team").alias("label")).distinct() for df in (stored, held)]
    labels = (labels.where(F.col("place") == first).join(tags[0], "label", "left_anti")
              .unionByName(labels.where(F.col("place") != first).join(tags[1], "label", "left_anti"))
              .select("place", "label").transform(materialize))

    waves = _waves(national, labels)
    loaded = stored.select(*model.PLAYER_COLS).limit(0)
    for number in range(max(waves.values(), default=-1) + 1):
        own = [place for place, wave in waves.items() if wave == number]
        taken = loaded.select(F.col("national_team").alias("label")).where("label IS NOT NULL").distinct()
        given = labels.where(F.col("place").isin(own)).join(taken, "label", "left_anti")
        tagged = (national.where(F.col("place").isin(own)).drop("national_team")
                  .join(given.withColumnRenamed("label", "national_team"), "place", "left"))
        new = CL.insert_if_absent(loaded, tagged, order=[*PLACE, "row_no"])
        loaded = repaired(new).transform(materialize)
    others = rows.join(kinds.where("kind != 'national'"), "place", "left_semi")
    loaded = repaired(CL.insert_if_absent(loaded, others, order=[*PLACE, "row_no"]))
    return held.select(*model.PLAYER_COLS).unionByName(loaded).transform(CL.recode_positions)


def load_players(home: Store, year: int = DEFAULT_YEAR) -> Store:
    """Load the run's rosters into a home's player table; gives the store after it."""
    tables, incoming = roster_tables(home, year)
    return home.change({"players": (WHOLE, settle(home.players, tables, incoming))})


def settled_players(spark: SparkSession, root: str, out: str | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load the run's roster pages into the players of ``root`` and return the table.

    The table is stored in the home ``out``, by default a new one.
    """
    home = open_home(spark, root, out or run_folder(spark, "players"))
    return load_players(home, year).players
