"""Data-quality audits of the store.

Rows are counted as stored: repeated rows count each time.  Lookups use anti
joins, so a NULL key is reported instead of silently passing a ``NOT IN``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside import model


def _tagged_cohorts(per36: DataFrame, advanced: DataFrame, misc: DataFrame) -> DataFrame:
    parts = [per36.select(*model.COHORT, F.lit("per36").alias("_family")),
             advanced.select(*model.COHORT, F.lit("advanced").alias("_family")),
             misc.select(*model.COHORT, F.lit("misc").alias("_family"))]
    return reduce(DataFrame.unionByName, parts)


def check_cohort_counts(per36: DataFrame, advanced: DataFrame, misc: DataFrame,
                        include_missing: bool = False) -> DataFrame:
    """Cohorts whose row counts differ between the three families.

    Only cohort columns are read; the union is aggregated partially per map
    task, so the shuffle carries one row per cohort and task.
    """
    counts = (_tagged_cohorts(per36, advanced, misc).groupBy(*model.COHORT).agg(
        F.count_if(F.col("_family") == "per36").alias("per36_rows"),
        F.count_if(F.col("_family") == "advanced").alias("advanced_rows"),
        F.count_if(F.col("_family") == "misc").alias("misc_rows")))
    cols = [F.col("per36_rows"), F.col("advanced_rows"), F.col("misc_rows")]
    differ = (cols[0] != cols[1]) | (cols[0] != cols[2])
    if not include_missing:
        differ = differ & (cols[0] > 0) & (cols[1] > 0) & (cols[2] > 0)
    return counts.where(differ).select(*model.COHORT, *[c.cast("bigint") for c in cols])


def check_row_totals(per36: DataFrame, advanced: DataFrame, misc: DataFrame) -> DataFrame:
    """Stored row count of each family; 0 for an empty one."""
    parts = [lines.agg(F.count(F.lit(1)).alias("n")).select(F.lit(family).alias("family"), "n")
             for family, lines in (("per36", per36), ("misc", misc), ("advanced", advanced))]
    return reduce(DataFrame.unionByName, parts)


def check_orphan_stats(per36: DataFrame, players: DataFrame) -> DataFrame:
    """Per-36 rows whose player is missing or has no name (repeats kept)."""
    named = players.where(F.col("name").isNotNull()).select("player_id")
    return (per36.select(*model.STAT_KEY, "player_id")
                 .join(named, "player_id", "left_anti")
                 .select(*model.STAT_KEY, "player_id"))


def check_positions(players: DataFrame) -> DataFrame:
    """Distinct stored position codes, NULL included, with player counts."""
    return players.groupBy("pos").agg(F.count(F.lit(1)).alias("n"))


def check_unknown_teams(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Selected players whose squad names no team (a NULL squad is reported)."""
    names = teams.select(F.col("name").alias("squad")).where(F.col("squad").isNotNull())
    return rosters.select("player_id", "squad").join(names, "squad", "left_anti").select(
        "player_id", "squad")


def audit_store(per36: DataFrame, misc: DataFrame, advanced: DataFrame,
                players: DataFrame) -> DataFrame:
    """One count per audit check, as ``(check, n)`` rows."""
    totals = check_row_totals(per36, advanced, misc).select(
        F.concat(F.col("family"), F.lit("_rows")).alias("check"), "n")
    mismatch = check_cohort_counts(per36, advanced, misc).agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("cohort_count_mismatch").alias("check"), "n")
    orphans = check_orphan_stats(per36, players).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("orphan_lines").alias("check"), "n")
    positions = check_positions(players).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("distinct_positions").alias("check"), "n")
    return reduce(DataFrame.unionByName, [totals, mismatch, orphans, positions])
