"""Audit jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import checks as CK
from courtside.plans import rosters
from courtside.plans.store import Store


def check_cohort_counts(spark: SparkSession, root: str,
                        include_missing: bool = False) -> DataFrame:
    """Cohorts whose family row counts differ."""
    s = Store(spark, root)
    return CK.check_cohort_counts(s.per36, s.advanced, s.misc, include_missing)


def check_row_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each statistics family."""
    s = Store(spark, root)
    return CK.check_row_totals(s.per36, s.advanced, s.misc)


def check_orphan_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-36 lines whose player is missing or unnamed."""
    s = Store(spark, root)
    return CK.check_orphan_stats(s.per36, s.players)


def check_positions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored position codes with counts."""
    return CK.check_positions(Store(spark, root).players)


def check_unknown_teams(spark: SparkSession, root: str) -> DataFrame:
    """Selected players whose squad is not a known team."""
    return CK.check_unknown_teams(rosters.national_rosters(spark, root), Store(spark, root).teams)


def audit_store(spark: SparkSession, root: str) -> DataFrame:
    """One count per audit check."""
    s = Store(spark, root)
    return CK.audit_store(s.per36, s.misc, s.advanced, s.players)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables.

CHECK_COHORT_COUNTS_SQL = """
WITH c AS (
  SELECT competition, season, 'per36' AS family FROM per36_lines
  UNION ALL SELECT competition, season, 'advanced' FROM advanced_lines
  UNION ALL SELECT competition, season, 'misc' FROM misc_lines),
n AS (SELECT competition, season, count_if(family = 'per36') AS per36_rows,
             count_if(family = 'advanced') AS advanced_rows,
             count_if(family = 'misc') AS misc_rows
      FROM c GROUP BY competition, season)
SELECT * FROM n
WHERE per36_rows > 0 AND advanced_rows > 0 AND misc_rows > 0
  AND (per36_rows <> advanced_rows OR per36_rows <> misc_rows)"""

CHECK_ROW_TOTALS_SQL = """
SELECT 'per36' AS family, count(*) AS n FROM per36_lines
UNION ALL SELECT 'misc', count(*) FROM misc_lines
UNION ALL SELECT 'advanced', count(*) FROM advanced_lines"""

CHECK_ORPHAN_STATS_SQL = """
SELECT stat_id, competition, season, player_id FROM per36_lines p
WHERE NOT EXISTS (SELECT 1 FROM players pl
                  WHERE pl.player_id = p.player_id AND pl.name IS NOT NULL)"""

CHECK_POSITIONS_SQL = "SELECT pos, count(*) AS n FROM players GROUP BY pos"

AUDIT_STORE_SQL = f"""
WITH totals AS ({CHECK_ROW_TOTALS_SQL})
SELECT family || '_rows' AS "check", n FROM totals
UNION ALL SELECT 'cohort_count_mismatch', count(*) FROM ({CHECK_COHORT_COUNTS_SQL})
UNION ALL SELECT 'orphan_lines', count(*) FROM ({CHECK_ORPHAN_STATS_SQL})
UNION ALL SELECT 'distinct_positions', count(*) FROM ({CHECK_POSITIONS_SQL})"""
