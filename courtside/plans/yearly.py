"""National rosters and league files of all past years in one pass.

Every line is rated once, and goes to each year whose run would load it.
Players and seasons carry their year from there on, so the calibration works
as for a single year: its anchors, pairs and means never mix years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import model
from courtside.functions import scalars as S
from courtside.operators import calibration as C
from courtside.operators import export as EX
from courtside.operators import scoring as SC
from courtside.operators import selection as SE
from courtside.plans.ratings import raw_ratings
from courtside.plans.store import Store, output_folder
from courtside.session import materialize
from courtside.sources import crawl as CR
from courtside.sources import sinks

ANCHORS = [model.PRIMARY_ANCHOR, model.SECONDARY_ANCHOR]


def export_years(cohorts: DataFrame) -> DataFrame:
    """Years that can be exported: those with a line of the primary anchor two seasons before."""
    return cohorts.where(F.col("competition") == model.PRIMARY_ANCHOR).select((F.col("season") + 2).alias("year")).distinct()


def yearly_cohorts(cohorts: DataFrame, options: DataFrame) -> DataFrame:
    """Which stored cohorts (competition, season) each year's run would load.

    The anchor competitions' last two seasons, the last season of every league,
    and the latest world event before the year.
    """
    years = export_years(cohorts).transform(materialize)
    events = [CR.latest_edition(options, r.year).select(F.col("event").alias("competition"), F.col("year").alias("season"),
                                                        F.lit(r.year).alias("year")) for r in years.collect()]  # a few years
    leagues = cohorts.where(~F.col("competition").isin(*CR.WORLD_EVENTS))
    back = F.when(F.col("competition").isin(*ANCHORS), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    loaded = leagues.select(*model.COHORT, F.explode(back).alias("_back")).select(
        *model.COHORT, (F.col("season") + F.col("_back")).alias("year")).join(years, "year", "left_semi")
    for event in events:
        loaded = loaded.unionByName(event.join(cohorts, model.COHORT, "left_semi"))
    return loaded


def _of_year(column: str) -> Column:
    return F.struct("year", F.col(column).alias("own")).alias(column)


def yearly_adjusted(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each player's mean calibrated ratings in each year: year, player_id and the ratings."""
    first = loaded.where(F.col("competition").isin(*ANCHORS)).groupBy("year", "competition").agg(F.min("season").alias("anchor_season"))
    anchors = first.select("competition", _of_year("anchor_season"))
    lines = raw.join(loaded, model.COHORT).select("stat_id", "competition", _of_year("season"), _of_year("player_id"), *model.RATING_COLS)
    fits = C.fit_calibration(C.overlap_pairs(SC.overall_scores(lines), anchors))
    direct, second = (fits.where(F.col("anchor_competition") == a) for a in ANCHORS)
    fits = C.union_calibrations(direct, C.bridge_calibration(second, direct))
    adjusted = C.average_ratings(C.apply_calibration(lines, fits))
    return adjusted.select("player_id.year", F.col("player_id.own").alias("player_id"), *model.RATING_COLS)


def write_leagues(store: Store, adjusted: DataFrame, rosters: DataFrame, dest: str) -> None:
    """Write the league document of each year with a roster, named by its season."""
    by = ("year",)
    squads = rosters.select("year", F.col("squad").alias("name")).distinct()
    active = store.teams.join(squads, "name")
    order = Window.partitionBy("year").orderBy(F.col("rank").asc_nulls_first(), "name")  # a sheet of nations each
    tids = active.select("year", "name", (F.row_number().over(order) - 1).alias("tid"))
    selected = EX.selected_players(rosters, store.players, adjusted, tids, by).transform(materialize)
    rejected = selected.where("reason IS NOT NULL").select("year", "player_id", "squad", "reason")
    sinks.replace_table(rejected, dest, "rejected_players")
    documents = EX.league_document(EX.team_records(active, tids, by), EX.player_records(selected, by), F.col("year"), by)
    documents = documents.withColumn("name", S.season_label(F.col("year"))).transform(materialize)
    for row in documents.select("year", "name").collect():
        sinks.write_text_document(documents.where(F.col("year") == row.year).select("value"), f"{dest}/{row.name}.json")


def yearly_league_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """National rosters of every past export year, each from the lines that year's run would load.

    Players are as stored.  One league document per year is written to ``out``,
    with the selected players that it can't hold in ``rejected_players``.
    """
    store = Store(spark, root)
    options = CR.extract_options(store.crawl, navigation_only=True).transform(materialize)
    loaded = yearly_cohorts(store.per36.select(*model.COHORT).distinct().transform(materialize), options).transform(materialize)
    adjusted = yearly_adjusted(raw_ratings(spark, root).transform(materialize), loaded).transform(materialize)
    scores = adjusted.select("year", "player_id", SC.selection_score())
    candidates = SE.eligible_players(store.players).join(scores, "player_id").withColumn("squad", _of_year("squad"))
    rosters = SE.select_rosters(candidates.select("squad", "tagged", "ovr", "player_id")).select(
        "squad.year", "player_id", F.col("squad.own").alias("squad"), "squad_rank", "ovr").transform(materialize)
    write_leagues(store, adjusted, rosters, out or f"{output_folder(spark, root, None)}/yearly")
    return rosters
