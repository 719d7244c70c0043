"""Jobs from the stored statistics to raw and adjusted ratings.

Chain: consolidate the families → features → minutes filter → linear model
(raw ratings) → calibration OVR → fits against the anchors → calibrated lines
→ per-player means.  Each function returns a lazy DataFrame; Catalyst plans
the whole chain at once and reuses the shared exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import model
from courtside.operators import calibration as C
from courtside.operators import features as FE
from courtside.operators import scoring as SC
from courtside.plans.store import Store, output_folder
from courtside.sources import sinks, tables
from courtside.session import materialize


def consolidated_features(spark: SparkSession, root: str) -> DataFrame:
    """The 41 model features of every consolidated stat line."""
    s = Store(spark, root)
    return FE.consolidated_features(s.per36, s.misc, s.advanced, s.players, s.positions)


def min_exposure_lines(spark: SparkSession, root: str,
                       minutes: float = model.MIN_TOTAL_MINUTES) -> DataFrame:
    """Consolidated lines with at least ``minutes`` total minutes."""
    return (FE.min_exposure(consolidated_features(spark, root), minutes)
            .select(*model.STAT_KEY, "player_id", "total_minutes"))


def score_linear(spark: SparkSession, root: str) -> DataFrame:
    """The linear model over every consolidated line, without the minutes filter."""
    s = Store(spark, root)
    return SC.score_linear(consolidated_features(spark, root), s.weights())


def raw_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings of every sufficiently played line (lazy, not stored)."""
    s = Store(spark, root)
    # Copies of a line are equal, so short appearances can go before anything is shuffled.
    played = s.per36.where(FE.total_minutes() >= model.MIN_TOTAL_MINUTES)
    features = FE.consolidated_features(played, s.misc, s.advanced, s.players, s.positions)
    return SC.score_linear(features, s.weights())


def rated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings materialised once for the calibration and selection chain.

    The five-way join feeds three branches (both sides of the overlap pairs
    and the calibrated lines).  Storing it in the shared checkpoint folder
    computes it once and cuts the lineage, so a lost executor re-reads the
    stored lines instead of re-running the joins.
    """
    return raw_ratings(spark, root).transform(materialize)


def compute_raw_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every sufficiently played line and replace the stored raw ratings.

    The table is written whole (overwrite) to ``{out}/raw_ratings.parquet``
    and the written table is returned, so later steps start from storage.
    """
    dest = output_folder(spark, root, out)
    return sinks.replace_table(raw_ratings(spark, root), dest, "raw_ratings")


def overall_scores(spark: SparkSession, root: str) -> DataFrame:
    """Calibration OVR of every raw-rated line (raw ratings read once, so not stored)."""
    return SC.overall_scores(raw_ratings(spark, root))


def anchor_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Earliest stored season of each anchor competition."""
    return C.anchor_seasons(Store(spark, root).per36)


def overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Rated lines paired with the same player's lines in each anchor cohort."""
    s = Store(spark, root)
    return C.overlap_pairs(SC.overall_scores(rated_lines(spark, root)),
                           C.anchor_seasons(s.per36))


def fit_calibration_direct(spark: SparkSession, root: str) -> DataFrame:
    """Direct fits of every cohort against each anchor (both anchor sets)."""
    return C.fit_calibration(overlap_pairs(spark, root))


def calibration_fits(spark: SparkSession, root: str) -> DataFrame:
    """Every cohort's line onto the primary anchor's scale, direct or bridged."""
    s = Store(spark, root)
    return C.calibration_fits(SC.overall_scores(rated_lines(spark, root)), s.per36)


def bridge_remaining_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Fits, through chains of cohorts, for those that direct and one-hop fits leave out."""
    overall = SC.overall_scores(rated_lines(spark, root))
    return C.bridge_in_rounds(overall, C.calibration_fits(overall, Store(spark, root).per36).transform(materialize))


def calibration_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Error of each cohort's direct fit to the primary anchor on players left out of it."""
    anchors = C.anchor_seasons(Store(spark, root).per36, (model.PRIMARY_ANCHOR,))
    return C.holdout_errors(C.overlap_pairs(SC.overall_scores(rated_lines(spark, root)), anchors).transform(materialize))


def bridge_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Only the bridged fits: cohorts reached through the secondary anchor."""
    fits = fit_calibration_direct(spark, root)
    direct = fits.where(F.col("anchor_competition") == model.PRIMARY_ANCHOR)
    second = fits.where(F.col("anchor_competition") == model.SECONDARY_ANCHOR)
    return (C.bridge_calibration(second, direct)
            .select("competition", "season", "slope", "intercept"))


def apply_calibration(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Calibrated ratings of every line whose cohort has a fit, from stored raw ratings if given."""
    raw = rated_lines(spark, root) if raw is None else raw
    fits = C.calibration_fits(SC.overall_scores(raw), Store(spark, root).per36)
    return C.apply_calibration(raw, fits)


def adjusted_ratings(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Each player's mean calibrated ratings."""
    return C.average_ratings(apply_calibration(spark, root, raw))


def selection_scores(spark: SparkSession, root: str) -> DataFrame:
    """Selection OVR of every player with adjusted ratings."""
    return SC.selection_scores(adjusted_ratings(spark, root))


def two_point_rates(spark: SparkSession, root: str) -> DataFrame:
    """Two-point makes, attempts and rate of every per-36 line."""
    return FE.two_point_rates(Store(spark, root).per36)


def season_ages(spark: SparkSession, root: str) -> DataFrame:
    """Player age for the season of every per-36 line with a stored player."""
    s = Store(spark, root)
    return FE.season_ages(s.per36, s.players)


def impute_weights(spark: SparkSession, root: str) -> DataFrame:
    """Stored or height-derived weight of every player."""
    return FE.impute_weights(Store(spark, root).players)


def load_rating_weights(spark: SparkSession, root: str) -> DataFrame:
    """The validated weight sheet as 630 ``(feature, rating, weight)`` rows."""
    return tables.rating_weights_long(spark, Store(spark, root).table("rating_weights"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables registered as views
# under their names.  Tests compare the jobs above with these statements.

_FEATURE_LINES_SQL = """
p AS (SELECT DISTINCT * FROM per36_lines),
m AS (SELECT DISTINCT * FROM misc_lines),
a AS (SELECT DISTINCT * FROM advanced_lines),
pos AS (SELECT pos, pos_value
        FROM (SELECT *, row_number() OVER (PARTITION BY pos ORDER BY sheet_row) AS rn
              FROM position_values)
        WHERE rn = 1),
features AS (
  SELECT p.stat_id, p.competition, p.season, p.player_id,
         CAST(p.games * p.minutes AS DOUBLE) AS total_minutes,
         p.minutes, p.fgm - p.fg3m AS fg2m, p.fga - p.fg3a AS fg2a,
         COALESCE((p.fgm - p.fg3m) / NULLIF(p.fga - p.fg3a, 0), 0.0) AS fg2_pct,
         p.fg3m, p.fg3a, p.fg3_pct, p.ftm, p.fta, p.ft_pct, p.tov, p.pf, p.orb, p.drb,
         p.ast, p.stl, p.blk,
         m.ast_to, m.stl_to, m.ft_fga, m.win_pct,
         a.ts_pct, a.efg_pct, a.total_s_pct, a.orb_pct, a.drb_pct, a.trb_pct, a.ast_pct,
         a.tov_pct, a.stl_pct, a.blk_pct, a.usg_pct, a.ppr, a.pps, a.ortg, a.drtg, a.per,
         pos.pos_value, pl.height,
         COALESCE(pl.weight, CAST(2.7 AS DOUBLE) * pl.height) AS weight,
         CAST(p.season - 1 - year(pl.birth_date) AS DOUBLE) AS age
  FROM p
  JOIN m ON m.stat_id = p.stat_id AND m.competition = p.competition AND m.season = p.season
  JOIN a ON a.stat_id = p.stat_id AND a.competition = p.competition AND a.season = p.season
  JOIN players pl ON pl.player_id = p.player_id
  JOIN pos ON pos.pos = pl.pos
)"""

CONSOLIDATED_FEATURES_SQL = "WITH" + _FEATURE_LINES_SQL + "\nSELECT * FROM features"

MIN_EXPOSURE_LINES_SQL = ("WITH" + _FEATURE_LINES_SQL + "\nSELECT stat_id, competition, season, "
                          "player_id, total_minutes FROM features WHERE total_minutes >= 36")

_WEIGHT_INPUTS = [model.CONSTANT, *model.FEATURES]


def _linear_model_sql(source: str) -> str:
    weights = ", ".join(f"rating_weights w{i}" for i in range(len(_WEIGHT_INPUTS)))
    pick = " AND ".join(f"w{i}.attr = '{a}'" for i, a in enumerate(_WEIGHT_INPUTS))
    cols = []
    for r in model.RATINGS:
        terms = [f"w0.{r}"] + [f"f.{feat} * w{i + 1}.{r}" for i, feat in enumerate(model.FEATURES)]
        cols.append(" + ".join(terms) + f" AS r_{r}")
    return (f"SELECT f.stat_id, f.competition, f.season, f.player_id, {', '.join(cols)} "
            f"FROM {source} f, {weights} WHERE {pick}")


_RAW_SQL = ("WITH" + _FEATURE_LINES_SQL + ",\nraw AS (" +
            _linear_model_sql("(SELECT * FROM features WHERE total_minutes >= 36)") + ")")

SCORE_LINEAR_SQL = "WITH" + _FEATURE_LINES_SQL + "\n" + _linear_model_sql("features")
RAW_RATINGS_SQL = _RAW_SQL + "\nSELECT * FROM raw"


def weighted_sql(weights: dict[str, int], divisor: int) -> str:
    return "(" + " + ".join(f"{w} * r_{r}" for r, w in weights.items()) + f") / {divisor}.0"


CALIBRATION_CHAIN_SQL = _RAW_SQL + f""",
ovr AS (SELECT stat_id, competition, season, player_id,
               {weighted_sql(model.CALIBRATION_WEIGHTS, model.CALIBRATION_DIVISOR)} AS ovr
        FROM raw),
anchors AS (SELECT competition, min(season) AS anchor_season FROM per36_lines
            WHERE competition IN ('NBA', 'DLeague') GROUP BY competition),
pairs AS (
  SELECT a.competition AS anchor_competition, x.stat_id, x.competition, x.season, x.player_id,
         x.ovr AS x_ovr, y.stat_id AS anchor_stat_id, a.anchor_season, y.ovr AS y_ovr
  FROM ovr x JOIN ovr y ON x.player_id = y.player_id
  JOIN anchors a ON y.competition = a.competition AND y.season = a.anchor_season),
fit_parts AS (
  SELECT anchor_competition, competition, season, anchor_season,
         CASE WHEN max(x_ovr) <> min(x_ovr)
              THEN (avg(y_ovr) - min(y_ovr)) / (avg(x_ovr) - min(x_ovr)) END AS s,
         min(x_ovr) AS lx, min(y_ovr) AS ly
  FROM pairs GROUP BY anchor_competition, competition, season, anchor_season
  HAVING count(*) > 3),
fits AS (
  SELECT anchor_competition, competition, season, anchor_season,
         CASE WHEN competition = anchor_competition AND season = anchor_season AND s IS NOT NULL
              THEN 1.0 ELSE s END AS slope,
         CASE WHEN competition = anchor_competition AND season = anchor_season AND s IS NOT NULL
              THEN 0.0 ELSE ly - s * lx END AS intercept
  FROM fit_parts),
direct AS (SELECT * FROM fits WHERE anchor_competition = 'NBA'),
second AS (SELECT * FROM fits WHERE anchor_competition = 'DLeague'),
bridged AS (
  SELECT d.competition, d.season, n.anchor_competition, n.anchor_season,
         n.slope * d.slope AS slope, n.slope * d.intercept + n.intercept AS intercept
  FROM second d JOIN direct n ON n.competition = d.anchor_competition
                             AND n.season = d.anchor_season
  WHERE NOT EXISTS (SELECT 1 FROM direct x WHERE x.competition = d.competition
                                            AND x.season = d.season)),
calibration AS (
  SELECT competition, season, anchor_competition, anchor_season, slope, intercept,
         false AS bridged FROM direct
  UNION ALL
  SELECT competition, season, anchor_competition, anchor_season, slope, intercept,
         true AS bridged FROM bridged),
calibrated AS (
  SELECT r.stat_id, r.competition, r.season, r.player_id, r.r_hgt,
         {", ".join(f"r.r_{x} * c.slope + c.intercept AS r_{x}" for x in model.SKILL_RATINGS)}
  FROM raw r JOIN calibration c ON c.competition = r.competition AND c.season = r.season),
adjusted AS (
  SELECT player_id, {", ".join(f"avg(r_{x}) AS r_{x}" for x in model.RATINGS)}
  FROM calibrated GROUP BY player_id)"""

OVERALL_SCORES_SQL = CALIBRATION_CHAIN_SQL + "\nSELECT * FROM ovr"
ANCHOR_SEASONS_SQL = CALIBRATION_CHAIN_SQL + "\nSELECT * FROM anchors"
OVERLAP_PAIRS_SQL = CALIBRATION_CHAIN_SQL + "\nSELECT * FROM pairs"
FIT_CALIBRATION_DIRECT_SQL = CALIBRATION_CHAIN_SQL + "\nSELECT * FROM fits"
CALIBRATION_FITS_SQL = CALIBRATION_CHAIN_SQL + "\nSELECT * FROM calibration"
BRIDGE_CALIBRATION_SQL = (CALIBRATION_CHAIN_SQL +
                          "\nSELECT competition, season, slope, intercept FROM bridged")
APPLY_CALIBRATION_SQL = CALIBRATION_CHAIN_SQL + "\nSELECT * FROM calibrated"
ADJUSTED_RATINGS_SQL = CALIBRATION_CHAIN_SQL + "\nSELECT * FROM adjusted"
SELECTION_SCORES_SQL = (CALIBRATION_CHAIN_SQL + "\nSELECT player_id, round(" +
                        weighted_sql(model.SELECTION_WEIGHTS, model.SELECTION_DIVISOR) +
                        ", 9) AS ovr FROM adjusted")

TWO_POINT_RATES_SQL = """
SELECT stat_id, competition, season, player_id, fgm - fg3m AS fg2m, fga - fg3a AS fg2a,
       COALESCE((fgm - fg3m) / NULLIF(fga - fg3a, 0), 0.0) AS fg2_pct
FROM (SELECT DISTINCT * FROM per36_lines)"""

SEASON_AGES_SQL = """
SELECT p.stat_id, p.competition, p.season, p.player_id,
       CAST(p.season - 1 - year(pl.birth_date) AS INTEGER) AS age
FROM (SELECT DISTINCT * FROM per36_lines) p JOIN players pl ON pl.player_id = p.player_id"""

IMPUTE_WEIGHTS_SQL = """
SELECT player_id, COALESCE(weight, CAST(2.7 AS DOUBLE) * height) AS weight,
       CAST(round_even(COALESCE(weight, CAST(2.7 AS DOUBLE) * height), 0) AS BIGINT)
         AS export_weight
FROM players"""

LOAD_RATING_WEIGHTS_SQL = (
    "SELECT attr AS feature, rating, weight FROM rating_weights UNPIVOT "
    "(weight FOR rating IN (" + ", ".join(model.RATINGS) + "))")
