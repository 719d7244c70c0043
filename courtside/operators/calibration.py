"""Put every competition-season (cohort) on one rating scale.

A cohort is calibrated against an anchor cohort (the earliest stored season
of an anchor competition) using the players who have lines in both.  The fit
matches the cohort's minimum and mean OVR to the anchor's; it is not least
squares.  Cohorts without a direct fit to the primary anchor are bridged one
hop through the secondary anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside import model
from courtside.session import materialize


def anchor_seasons(per36: DataFrame,
                   anchors: tuple[str, ...] = (model.PRIMARY_ANCHOR, model.SECONDARY_ANCHOR)
                   ) -> DataFrame:
    """Earliest stored per-36 season of each anchor competition (rated or not).

    The filter reaches the Parquet scan; the aggregate is partial, so the
    shuffle carries one row per anchor and map task.
    """
    return (per36.where(F.col("competition").isin(*anchors))
                 .groupBy("competition").agg(F.min("season").alias("anchor_season")))


def overlap_pairs(overall: DataFrame, anchor_cohorts: DataFrame) -> DataFrame:
    """Pair every rated line x with the same player's lines y in an anchor cohort.

    ``anchor_cohorts`` has ``competition, anchor_season`` (one row per
    anchor).  The anchor side is first cut to the anchor cohorts' lines, then
    joined to all lines on ``player_id``.  A player has a handful of lines per
    cohort, so the pair count stays linear in the number of lines.
    """
    ac = anchor_cohorts.select(F.col("competition").alias("anchor_competition"),
                               "anchor_season")
    y = (overall.join(ac, (overall["competition"] == ac["anchor_competition"])
                      & (overall["season"] == ac["anchor_season"]))
                .select("anchor_competition", "anchor_season",
                        F.col("stat_id").alias("anchor_stat_id"),
                        F.col("player_id").alias("_y_player"),
                        F.col("ovr").alias("y_ovr")))
    x = overall.select(*model.STAT_KEY, "player_id", F.col("ovr").alias("x_ovr"))
    return (x.join(y, x["player_id"] == y["_y_player"])
             .select("anchor_competition", *model.STAT_KEY, "player_id", "x_ovr",
                     "anchor_stat_id", "anchor_season", "y_ovr"))


def fit_calibration(pairs: DataFrame, min_pairs: int = 4) -> DataFrame:
    """Per (anchor, cohort): slope and intercept matching minimum and mean.

    slope = (mean y - min y) / (mean x - min x); intercept = min y - slope x
    min x.  Pairs are counted with NULL scores; means and minima skip NULL on
    each side.  A cohort with no spread (max x = min x) gets NULL slope and
    intercept.  The anchor cohort maps to itself exactly (1, 0).  All of it is
    one partial-then-final aggregation on the cohort key.
    """
    g = (pairs.groupBy("anchor_competition", "competition", "season", "anchor_season")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.avg("x_ovr").alias("_mx"), F.min("x_ovr").alias("_lx"),
                   F.max("x_ovr").alias("_hx"),
                   F.avg("y_ovr").alias("_my"), F.min("y_ovr").alias("_ly"))
              .where(F.col("_n") >= min_pairs))
    spread = F.col("_hx") != F.col("_lx")
    slope = F.when(spread, F.try_divide(F.col("_my") - F.col("_ly"), F.col("_mx") - F.col("_lx")))
    is_anchor = ((F.col("competition") == F.col("anchor_competition"))
                 & (F.col("season") == F.col("anchor_season")))
    slope = F.when(is_anchor & slope.isNotNull(), F.lit(1.0)).otherwise(slope)
    g = g.withColumn("slope", slope)
    intercept = F.when(is_anchor & F.col("slope").isNotNull(), F.lit(0.0)).otherwise(
        F.col("_ly") - F.col("slope") * F.col("_lx"))
    return g.select("anchor_competition", "competition", "season", "anchor_season",
                    F.col("slope").cast("double").alias("slope"),
                    intercept.cast("double").alias("intercept"))


def direct_fits(overall: DataFrame, per36: DataFrame, anchor: str,
                min_pairs: int = 4) -> DataFrame:
    """``fit_calibration`` of every cohort against one anchor competition."""
    return fit_calibration(overlap_pairs(overall, anchor_seasons(per36, (anchor,))), min_pairs)


def bridge_calibration(secondary: DataFrame, primary: DataFrame,
                       secondary_anchor: str = model.SECONDARY_ANCHOR) -> DataFrame:
    """Compose cohort → secondary-anchor fits d with the secondary anchor
    cohort's own fit n to the primary anchor, for cohorts without a primary fit.

    slope = n.slope x d.slope, intercept = n.slope x d.intercept + n.intercept.
    Exactly one hop: ``n`` is the primary fit of the secondary anchor cohort.
    """
    d = secondary.where(F.col("anchor_competition") == secondary_anchor)
    n = (primary.select(F.col("competition").alias("_n_comp"), F.col("season").alias("_n_season"),
                        F.col("anchor_competition").alias("_p_comp"),
                        F.col("anchor_season").alias("_p_season"),
                        F.col("slope").alias("_n_slope"), F.col("intercept").alias("_n_int")))
    bridged = d.join(n, (d["anchor_competition"] == n["_n_comp"])
                     & (d["anchor_season"] == n["_n_season"]))
    bridged = prefer_direct(bridged, primary)
    return bridged.select(
        "competition", "season",
        F.col("_p_comp").alias("anchor_competition"), F.col("_p_season").alias("anchor_season"),
        (F.col("_n_slope") * F.col("slope")).alias("slope"),
        (F.col("_n_slope") * F.col("intercept") + F.col("_n_int")).alias("intercept"))


def prefer_direct(bridged: DataFrame, direct: DataFrame) -> DataFrame:
    """Drop bridged rows for cohorts that have any direct fit (NULL slope included)."""
    return bridged.join(direct.select(*model.COHORT), model.COHORT, "left_anti")


def union_calibrations(direct: DataFrame, bridged: DataFrame) -> DataFrame:
    """Direct and bridged fits together; the sides are disjoint by construction."""
    cols = ["competition", "season", "anchor_competition", "anchor_season", "slope", "intercept"]
    return (direct.select(*cols, F.lit(False).alias("bridged"))
            .unionByName(bridged.select(*cols, F.lit(True).alias("bridged"))))


def calibration_fits(overall: DataFrame, per36: DataFrame,
                     primary: str = model.PRIMARY_ANCHOR,
                     secondary: str = model.SECONDARY_ANCHOR,
                     min_pairs: int = 4) -> DataFrame:
    """Every calibrated cohort with its line onto the primary anchor's scale.

    Both anchors are fitted in one pass: the overlap pairs of the two anchors
    come from one join and one aggregation keyed by the anchor.
    """
    fits = fit_calibration(
        overlap_pairs(overall, anchor_seasons(per36, (primary, secondary))), min_pairs)
    direct = fits.where(F.col("anchor_competition") == primary)
    second = fits.where(F.col("anchor_competition") == secondary)
    return union_calibrations(direct, bridge_calibration(second, direct, secondary))


def apply_calibration(raw: DataFrame, fits: DataFrame) -> DataFrame:
    """Map the 14 skill ratings of each line through its cohort's fit; height is kept.

    Lines of cohorts without a fit are dropped.  The fit table has one row
    per cohort; the planner broadcasts it when its measured size allows.
    """
    f = fits.select(*model.COHORT, "slope", "intercept")
    j = raw.join(f, model.COHORT)
    cols = [F.col("r_hgt")]
    for r in model.SKILL_RATINGS:
        cols.append((F.col("r_" + r) * F.col("slope") + F.col("intercept")).alias("r_" + r))
    return j.select(*model.STAT_KEY, "player_id", *cols)


def average_ratings(adjusted_lines: DataFrame) -> DataFrame:
    """Each player's plain mean of each rating over their calibrated lines."""
    return (adjusted_lines.groupBy("player_id")
            .agg(*[F.avg(c).alias(c) for c in model.RATING_COLS]))


def holdout_errors(pairs: DataFrame, min_pairs: int = 4) -> DataFrame:
    """How well each cohort's fit predicts the anchor scores of players it has not seen.

    For each player of a cohort the line is fitted to the pairs of all others
    (``min_pairs`` at least, with some spread) and tested on the player's own.
    What a player's absence does to sums and extremes follows from the cohort's
    aggregates, so no fit is made player by player.  Pairs with a NULL score and
    those of the anchor cohort itself take no part.
    """
    own = (F.col("competition") == F.col("anchor_competition")) & (F.col("season") == F.col("anchor_season"))
    pairs = pairs.where("x_ovr IS NOT NULL AND y_ovr IS NOT NULL").where(~own)
    extremes = {"lx": ("x_ovr", F.min), "hx": ("x_ovr", F.max), "ly": ("y_ovr", F.min)}
    players = pairs.groupBy(*model.COHORT, "player_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x_ovr").alias("sx"), F.sum("y_ovr").alias("sy"),
        *[pick(score).alias(name) for name, (score, pick) in extremes.items()])
    cohorts = players.groupBy(*model.COHORT).agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("n", "sx", "sy")],
        *[pick(F.struct(name, "player_id")).alias(f"first_{name}") for name, (_, pick) in extremes.items()])
    players = players.join(cohorts, model.COHORT)
    # The second most extreme player's value, for the most extreme one's absence.
    second = players.groupBy(*model.COHORT).agg(
        *[pick(F.when(F.col("player_id") != F.col(f"first_{name}.player_id"), F.col(name))).alias(f"second_{name}")
          for name, (_, pick) in extremes.items()])
    left = {name: F.when(F.col("player_id") == F.col(f"first_{name}.player_id"), F.col(f"second_{name}"))
            .otherwise(F.col(f"first_{name}.{name}")) for name in extremes}
    n = F.col("all_n") - F.col("n")
    others = (players.join(second, model.COHORT).where(n >= min_pairs)
              .select(*model.COHORT, "player_id", ((F.col("all_sx") - F.col("sx")) / n).alias("mx"),
                      ((F.col("all_sy") - F.col("sy")) / n).alias("my"), *[c.alias(name) for name, c in left.items()])
              .where("lx != hx"))
    slope = (F.col("my") - F.col("ly")) / (F.col("mx") - F.col("lx"))
    predicted = F.col("ly") + slope * (F.col("x_ovr") - F.col("lx"))
    tested = pairs.join(others, [*model.COHORT, "player_id"])
    return tested.groupBy(*model.COHORT).agg(
        F.countDistinct("player_id").alias("players"), F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(predicted - F.col("y_ovr"))).alias("error"),
        F.avg(F.abs(F.col("x_ovr") - F.col("y_ovr"))).alias("error_uncalibrated"))


def bridge_in_rounds(overall: DataFrame, fits: DataFrame, min_pairs: int = 4) -> DataFrame:
    """Place the cohorts that ``fits`` leave out, through chains of shared players.

    In each round the cohorts still left out are fitted to those placed in the
    round before; earlier ones gave them no fit.  Of its fits a cohort takes
    the one with most pairs, then the first by competition and season.  A row per
    cohort left out at the start: round, via_competition, via_season, slope and intercept,
    NULL for those never placed.
    """
    overall = materialize(overall, "overall-scores")
    placed = fits.where("slope IS NOT NULL").select(*model.COHORT, "slope", "intercept")
    left = materialize(overall.select(*model.COHORT).distinct().join(placed, model.COHORT, "left_anti"), "left-out")
    anchors, results, number = placed, None, 0
    waiting = left
    while True:
        number += 1
        lines = overall.join(waiting, model.COHORT, "left_semi").unionByName(overall.join(anchors, model.COHORT, "left_semi"))
        pairs = overlap_pairs(lines, anchors.select("competition", F.col("season").alias("anchor_season")))
        pairs = materialize(pairs.join(waiting, model.COHORT, "left_semi"), "pairs")
        key = ["anchor_competition", *model.COHORT, "anchor_season"]
        counted = fit_calibration(pairs, min_pairs).where("slope IS NOT NULL").join(pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), key)
        best = F.min_by(F.struct("anchor_competition", "anchor_season", "slope", "intercept"), F.struct(-F.col("n"), "anchor_competition", "anchor_season"))
        via = anchors.select(F.col("competition").alias("via_competition"), F.col("season").alias("via_season"),
                             F.col("slope").alias("_slope"), F.col("intercept").alias("_intercept"))
        found = counted.groupBy(*model.COHORT).agg(best.alias("f")).select(
            *model.COHORT, F.lit(number).alias("round"), F.col("f.anchor_competition").alias("via_competition"),
            F.col("f.anchor_season").alias("via_season"), F.col("f.slope").alias("slope"), F.col("f.intercept").alias("intercept"))
        found = materialize(found.join(via, ["via_competition", "via_season"]).select(
            *model.COHORT, "round", "via_competition", "via_season", (F.col("_slope") * F.col("slope")).alias("slope"),
            (F.col("_slope") * F.col("intercept") + F.col("_intercept")).alias("intercept")), "placed")
        results = found if results is None else results.unionByName(found)
        if found.isEmpty():
            return left.join(results, model.COHORT, "left")
        anchors, waiting = found, materialize(waiting.join(found, model.COHORT, "left_anti"), "left-out")
