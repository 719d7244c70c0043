"""Repair stat lines whose three families name different players.

The families are joined by listing number.  Where one family's listing omits a
player, its later numbers name other players, and lines mix their figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import model
from courtside.operators.scoring import overall_scores
from courtside.plans.ratings import raw_ratings
from courtside.plans.store import WHOLE, Store, open_home
from courtside.session import materialize, run_folder
from courtside.sources.tables import distinct_stat_lines

PLAYER = [*model.COHORT, "player_id"]


def _by_player(lines: DataFrame) -> DataFrame:
    """Distinct lines with their turn among those of the same player and cohort.

    Copies of a line name the same player, so lines dealt by player need not
    be shuffled again to drop them, to number the lines or to join by player.
    """
    order = Window.partitionBy(*PLAYER).orderBy("stat_id")
    return lines.repartition(*PLAYER).dropDuplicates([*model.STAT_KEY, "player_id"]).withColumn("turn", F.row_number().over(order))


def realigned(per36: DataFrame, family: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A family's lines under the stat_id of their player's per-36 line, and those without one.

    Several lines of a player in a cohort are matched in the order of their
    stat_id.  The first table has the line's old number as ``own_stat_id``.
    """
    wanted = per36.groupBy(*PLAYER).agg(F.array_sort(F.collect_set("stat_id")).alias("_ids"))
    joined = (_by_player(family).join(wanted, PLAYER, "left")
              .select(*family.columns, F.get("_ids", F.col("turn") - 1).alias("_wanted")).transform(materialize))
    moved = joined.where("_wanted IS NOT NULL").withColumnRenamed("stat_id", "own_stat_id").withColumnRenamed("_wanted", "stat_id")
    return moved.select(*family.columns, "own_stat_id"), joined.where("_wanted IS NULL").select(*family.columns)


def both_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """The scores before and after the repair, told apart by ``when``.

    Both rate the same per-36 lines and players.  In one plan these are
    shuffled once for the two; as a union, no task joins for both at a time.
    """
    key = [*model.STAT_KEY, "ovr"]
    return (before.select(*key, F.lit("before").alias("when"))
            .unionByName(after.select(*key, F.lit("after").alias("when"))))


def realign_families(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match the families by player, store the repaired ones and score the lines anew.

    One row per per-36 line: the matched lines' own stat_ids, NULL without one,
    and the line's calibration score before and after.  The home ``out``, by
    default a new one, gets the repaired families, and lines without a per-36
    line in ``unmatched_misc_lines`` and ``unmatched_advanced_lines``.  Repairing it again
    changes nothing.
    """
    store = Store(spark, root)
    home = open_home(spark, root, out or run_folder(spark, "realigned"))
    before = overall_scores(raw_ratings(spark, root))
    result, changes = distinct_stat_lines(store.per36).select(*model.STAT_KEY, "player_id"), {}
    for name, table in (("misc", "misc_lines"), ("advanced", "advanced_lines")):
        family = store.table(table)
        moved, unmatched = realigned(store.per36, family)
        changes |= {table: (WHOLE, moved.select(*family.columns)), f"unmatched_{table}": (WHOLE, unmatched)}
        result = result.join(moved.select(*model.STAT_KEY, F.col("own_stat_id").alias(f"{name}_stat_id")), model.STAT_KEY, "left")
    home = home.change(changes)
    scores = both_scores(before, overall_scores(raw_ratings(spark, home.root))).transform(materialize)
    for when in ("before", "after"):
        result = result.join(scores.where(F.col("when") == when).select(*model.STAT_KEY, F.col("ovr").alias(f"ovr_{when}")), model.STAT_KEY, "left")
    return (result
            .select(*model.STAT_KEY, "player_id", "misc_stat_id", "advanced_stat_id", "ovr_before", "ovr_after").transform(materialize))
