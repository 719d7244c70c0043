"""Jobs from adjusted ratings to national-team rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import model
from courtside.operators import selection as SE
from courtside.plans import ratings
from courtside.plans.ratings import CALIBRATION_CHAIN_SQL, weighted_sql
from courtside.plans.store import Store
from courtside.session import materialize


def eligible_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Players eligible for selection, their squad and tag flag."""
    return SE.eligible_players(Store(spark, root).players)


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return SE.squad_candidates(ratings.adjusted_ratings(spark, root), Store(spark, root).players)


def rank_squad_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate with its rank and squad size."""
    ranked = SE.rank_players(_candidates(spark, root))
    return ranked.select("squad", "player_id", "ovr", "squad_rank",
                         F.col("squad_size").cast("bigint").alias("squad_size"))


def top_k_per_squad(spark: SparkSession, root: str, k: int = model.ROSTER_MAX) -> DataFrame:
    """The ``k`` best-ranked candidates of every squad, whatever its size."""
    return (SE.top_k_per_squad(_candidates(spark, root), k)
            .select("squad", "player_id", "ovr",
                    F.col("squad_rank").cast("int").alias("squad_rank")))


def min_squad_size(spark: SparkSession, root: str, n: int = model.ROSTER_MIN) -> DataFrame:
    """Squads that can field a roster, with their candidate counts."""
    return SE.min_squad_size(_candidates(spark, root), n)


def squad_candidate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Candidates, tagged candidates and selected count per squad."""
    return SE.squad_candidate_counts(_candidates(spark, root))


def national_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Up to 12 players for every squad with at least 8 eligible rated candidates."""
    return SE.select_rosters(_candidates(spark, root))


def rosters_with_dual_nationals(spark: SparkSession, root: str) -> DataFrame:
    """Rosters that also use untagged dual nationals, so that more nations field a team."""
    return SE.select_with_dual_nationals(ratings.selection_scores(spark, root), Store(spark, root).players)


def explain_selection(spark: SparkSession, root: str) -> DataFrame:
    """Why each player with statistics is or isn't on a national roster.

    ``outcome`` names the first step of the selection that stops the player,
    in the order in which the jobs apply them.
    """
    s = Store(spark, root)
    lines = (ratings.consolidated_features(spark, root).groupBy("player_id")
             .agg(F.max("total_minutes").alias("_minutes"), F.lit(True).alias("_lines")))
    adjusted = ratings.adjusted_ratings(spark, root).transform(materialize)
    ranked = SE.rank_players(SE.squad_candidates(adjusted, s.players)).select(
        "player_id", "squad", F.col("squad_rank").cast("int").alias("squad_rank"), "ovr", "squad_size")
    known = s.players.select("player_id", "pos", F.lit(True).alias("_known"))
    positions = s.positions.select("pos", F.lit(True).alias("_position"))
    rows = (s.per36.select("player_id").distinct()
            .join(known.join(positions, "pos", "left").drop("pos"), "player_id", "left")
            .join(lines, "player_id", "left")
            .join(adjusted.select("player_id", F.lit(True).alias("_adjusted")), "player_id", "left")
            .join(ranked, "player_id", "left"))
    outcome = (F.when(F.col("_known").isNull(), "unknown player")
                .when(F.col("_position").isNull(), "unknown position")
                .when(F.col("_lines").isNull(), "incomplete lines")
                .when(~F.coalesce(F.col("_minutes") >= model.MIN_TOTAL_MINUTES, F.lit(False)), "too few minutes")
                .when(F.col("_adjusted").isNull(), "not calibrated")
                .when(F.col("squad_rank").isNull(), "dual national")
                .when(F.col("squad_size") < model.ROSTER_MIN, "small squad")
                .when(F.col("squad_rank") > model.ROSTER_MAX, "outranked")
                .otherwise("selected"))
    return rows.select("player_id", outcome.alias("outcome"), "squad", "squad_rank", "ovr")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); builds on the calibration statement.

_RANKED_SQL = CALIBRATION_CHAIN_SQL + f""",
eligible AS (
  SELECT player_id, COALESCE(national_team, nationality) AS squad,
         national_team IS NOT NULL AS tagged
  FROM players WHERE national_team IS NOT NULL OR nationality2 IS NULL),
scored AS (
  SELECT player_id,
         round({weighted_sql(model.SELECTION_WEIGHTS, model.SELECTION_DIVISOR)}, 9) AS ovr
  FROM adjusted),
candidates AS (SELECT e.squad, e.player_id, e.tagged, s.ovr
               FROM eligible e JOIN scored s ON s.player_id = e.player_id),
ranked AS (
  SELECT squad, player_id, ovr, tagged,
         CAST(row_number() OVER (PARTITION BY squad ORDER BY tagged DESC,
                                 ovr DESC NULLS LAST, player_id ASC) AS INTEGER) AS squad_rank,
         count(*) OVER (PARTITION BY squad) AS squad_size
  FROM candidates)"""

ELIGIBLE_CANDIDATES_SQL = _RANKED_SQL + "\nSELECT player_id, squad, tagged FROM eligible"
RANK_SQUAD_CANDIDATES_SQL = (_RANKED_SQL + "\nSELECT squad, player_id, ovr, squad_rank, "
                             "squad_size FROM ranked")
TOP_K_PER_SQUAD_SQL = (_RANKED_SQL + "\nSELECT squad, player_id, ovr, squad_rank FROM ranked "
                       "WHERE squad_rank <= 12")
MIN_SQUAD_SIZE_SQL = (_RANKED_SQL + "\nSELECT squad, count(*) AS candidates FROM ranked "
                      "GROUP BY squad HAVING count(*) >= 8")
SQUAD_CANDIDATE_COUNTS_SQL = _RANKED_SQL + """
SELECT squad, count(*) AS candidates, count_if(tagged) AS tagged,
       CASE WHEN count(*) >= 8 THEN least(count(*), 12) ELSE 0 END AS selected
FROM ranked GROUP BY squad"""
NATIONAL_ROSTERS_SQL = (_RANKED_SQL + "\nSELECT squad, squad_rank, player_id, ovr FROM ranked "
                        "WHERE squad_rank <= 12 AND squad_size >= 8")
EXPLAIN_SELECTION_SQL = _RANKED_SQL + """
SELECT i.player_id,
       CASE WHEN i.player_id NOT IN (SELECT player_id FROM players) THEN 'unknown player'
            WHEN NOT EXISTS (SELECT 1 FROM players pl JOIN position_values v ON v.pos = pl.pos
                             WHERE pl.player_id = i.player_id) THEN 'unknown position'
            WHEN i.player_id NOT IN (SELECT player_id FROM features) THEN 'incomplete lines'
            WHEN i.player_id NOT IN (SELECT player_id FROM features WHERE total_minutes >= 36)
              THEN 'too few minutes'
            WHEN i.player_id NOT IN (SELECT player_id FROM adjusted) THEN 'not calibrated'
            WHEN i.player_id NOT IN (SELECT player_id FROM eligible) THEN 'dual national'
            WHEN r.squad_size < 8 THEN 'small squad'
            WHEN r.squad_rank > 12 THEN 'outranked'
            ELSE 'selected' END AS outcome,
       r.squad, r.squad_rank, r.ovr
FROM (SELECT DISTINCT player_id FROM per36_lines) i
LEFT JOIN ranked r ON r.player_id = i.player_id"""
