"""Records of the league file: teams, players and the document header.

The league file is bounded by the selection: at most 12 players per team and
one team per sheet row, so assembling the document in one task is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import model
from courtside.functions import scalars as S
from courtside.operators.ranking import sequence_number

LEAGUE_VERSION = 36


def active_teams(teams: DataFrame, rosters: DataFrame) -> DataFrame:
    """Teams whose name is the squad of a selected roster."""
    squads = rosters.select(F.col("squad").alias("name"))
    return teams.join(squads, "name", "left_semi").select("name", "iso3", "iso2", "rank")


def assign_team_ids(active: DataFrame) -> DataFrame:
    """``tid`` 0, 1, ... by rank ascending (NULL first), then name.

    Numbered with the distributed sequence helper rather than an
    unpartitioned window, so no single task has to hold the list.
    """
    order = [F.col("rank").asc_nulls_first(), F.col("name").asc()]
    numbered = sequence_number(active.select("name", "rank"), order, "_n")
    return numbered.select("name", (F.col("_n") - 1).cast("int").alias("tid"))


def team_records(active: DataFrame, tids: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The 8-field team record of each active team; of each league file, when ``by`` names its keys."""
    return (tids.join(active, [*by, "name"])
                .select(*by, "tid", F.lit(0).alias("cid"), F.lit(0).alias("did"),
                        F.col("iso3").alias("region"), "name", F.col("iso3").alias("abbrev"),
                        S.flag_url("iso2").alias("img_url"), F.lit(10).alias("pop")))


def clamp_ratings_wide(adjusted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Adjusted ratings rounded half to even and clamped to 0..100, one column each."""
    return adjusted.select(*by, "player_id", *[S.clamp_rating("r_" + r).alias(r)
                                          for r in model.RATINGS])


def clamp_ratings_long(adjusted: DataFrame) -> DataFrame:
    """Clamped ratings as ``(player_id, rating, value)`` rows."""
    wide = clamp_ratings_wide(adjusted)
    return (wide.unpivot("player_id", model.RATINGS, "rating", "value")
                .select("player_id", "rating", F.col("value").cast("int").alias("value")))


def selected_players(rosters: DataFrame, players: DataFrame, adjusted: DataFrame,
                     tids: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every selected player with team id, ratings and biography, and every
    reason (``reason``, parted by ``; ``) why the league file can't hold them.

    ``reason`` is NULL for players that the file can hold.  The team id table
    has one row per active team; the planner broadcasts it by its size.
    """
    t = tids.select(*by, F.col("name").alias("squad"), "tid")
    null_rating = F.greatest(*[F.col(r).isNull().cast("int") for r in model.RATINGS]) == 1
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("tid").isNull(), F.lit("squad is not a known team")),
        F.when(null_rating, F.lit("a rating is NULL")),
        F.when(F.col("birth_date").isNull(), F.lit("no birth date")))
    return (rosters.select(*by, "player_id", "squad", "squad_rank")
                   .join(players.select("player_id", "name", "pos", "height", "weight",
                                        "birth_date", "birth_city", "nationality", "college"),
                         "player_id", "left")
                   .join(clamp_ratings_wide(adjusted, by), [*by, "player_id"], "left")
                   .join(t, [*by, "squad"], "left")
                   .withColumn("reason", F.nullif(reasons, F.lit(""))))


def player_records(selected: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One export record per selected player that the league file can hold."""
    return selected.where(F.col("reason").isNull()).select(
        *by, "player_id", F.col("tid").cast("int").alias("tid"), "name", "pos",
        F.col("height").cast("int").alias("hgt"),
        F.bround(S.impute_weight("weight", "height"), 0).cast("bigint").alias("weight"),
        F.year("birth_date").cast("int").alias("born_year"),
        S.birth_location("birth_city", "nationality").alias("born_loc"),
        S.college_or_blank("college").alias("college"),
        F.struct(*[F.col(r) for r in model.RATINGS]).alias("ratings"),
        "squad", "squad_rank")


def rejected_players(selected: DataFrame) -> DataFrame:
    """Selected players that the league file can't hold, with every reason."""
    return selected.where(F.col("reason").isNotNull()).select("player_id", "squad", "reason")


def team_sizes(teams: DataFrame, players: DataFrame, least: int = model.ROSTER_MIN) -> DataFrame:
    """Players of each team in the league file, and whether they are under ``least``."""
    counts = players.groupBy("tid").agg(F.count(F.lit(1)).alias("players"))
    n = F.coalesce("players", F.lit(0).cast("bigint"))
    return (teams.select("tid", "name").join(counts, "tid", "left")
                 .select("tid", "name", n.alias("players"), (n < least).alias("below_minimum")))


def league_settings(n_teams: Column) -> Column:
    """The 17 game settings as an ordered array of ``{key, value}`` with variant values."""
    def kv(key: str, value_json: Column | str) -> Column:
        v = F.parse_json(value_json if isinstance(value_json, Column) else F.lit(value_json))
        return F.struct(F.lit(key).alias("key"), v.alias("value"))
    return F.array(
        kv("numDraftRounds", "1"),
        kv("homeCourtAdvantage", "0"),
        kv("numGames", (n_teams - 1).cast("string")),
        kv("aiTradesFactor", "0"),
        kv("challengeNoTrades", "true"),
        kv("draftType", '"noLotteryReverse"'),
        kv("foulsNeededToFoulOut", "5"),
        kv("minRosterSize", str(model.ROSTER_MIN)),
        kv("maxRosterSize", str(model.ROSTER_MAX)),
        kv("numSeasonsFutureDraftPicks", "0"),
        kv("quarterLength", "10"),
        kv("maxContract", "6000"),
        kv("minPayroll", "0"),
        kv("defaultStadiumCapacity", "50000"),
        kv("numGamesPlayoffSeries", "[1,1,1,1,1]"),
        kv("confs", '[{"cid":0,"name":"Conference"}]'),
        kv("divs", '[{"did":0,"cid":0,"name":"Division"}]'),
    )


def league_header(teams: DataFrame, players: DataFrame, year: int) -> DataFrame:
    """One-row document header: version, season, counts and team-count settings."""
    nt = teams.agg(F.count(F.lit(1)).alias("n_teams"))
    npl = players.agg(F.count(F.lit(1)).alias("n_players"))
    label = S.season_label(F.lit(year))
    return nt.crossJoin(npl).select(
        F.lit(LEAGUE_VERSION).alias("version"), F.lit(year).alias("starting_season"),
        "n_teams", "n_players", (F.col("n_teams") - 1).alias("num_games"),
        F.lit(model.ROSTER_MIN).alias("min_roster_size"),
        F.lit(model.ROSTER_MAX).alias("max_roster_size"),
        F.concat(label, F.lit(".json")).alias("file_name"))


def league_document(teams: DataFrame, players: DataFrame, year: int | Column,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """The whole league file as one JSON text row; one for each value of the columns ``by``.

    Players are ordered by squad (then rank) and teams by ``tid``; both lists
    are bounded by the selection.  ``to_json`` writes NULL fields explicitly.
    """
    team_list = teams.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(
        "tid", "cid", "did", "region", "name", "abbrev",
        F.col("img_url").alias("imgURL"), "pop"))).alias("teams"))
    player_list = players.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(
        F.col("squad").alias("_squad"), F.col("squad_rank").alias("_rank"),
        F.struct("tid", "name", F.array("ratings").alias("ratings"), "pos", "hgt", "weight",
                 F.struct(F.col("born_year").alias("year"), F.col("born_loc").alias("loc")
                          ).alias("born"),
                 "college").alias("p")))).alias("_players"))
    both = team_list.join(player_list, [*by], "left") if by else team_list.crossJoin(player_list)
    doc = both.select(*by, F.lit(LEAGUE_VERSION).alias("version"), F.lit(year).alias("startingSeason"),
        F.transform(F.coalesce("_players", F.array()), lambda x: x["p"]).alias("players"), "teams",
        league_settings(F.size("teams")).alias("gameAttributes"))
    return doc.select(*by, F.to_json(F.struct(*[c for c in doc.columns if c not in by]),
                                {"ignoreNullFields": "false", "pretty": "true"}).alias("value"))
