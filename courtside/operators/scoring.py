"""Linear scoring of feature rows and the overall scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import model


def _double_literal(x: float) -> str:
    if x != x or x in (float("inf"), float("-inf")):
        raise ValueError(f"weight {x!r} is not a finite number")
    return f"{x!r}D"


def linear_rating_sql(weights: dict[str, dict[str, float]], rating: str) -> str:
    """SQL expression of one rating: constant plus the weighted features.

    Every feature takes part, zero weights included, so a NULL feature makes
    the rating NULL.  Weights are typed double literals.
    """
    terms = [_double_literal(weights[model.CONSTANT][rating])]
    terms += [f"CAST(`{f}` AS DOUBLE) * {_double_literal(weights[f][rating])}"
              for f in model.FEATURES]
    return " + ".join(terms)


def score_linear(features: DataFrame, weights: dict[str, dict[str, float]]) -> DataFrame:
    """15 ratings per line: the constant plus the weighted sum of the 41 features.

    ``weights`` is the validated ``{feature: {rating: weight}}`` from
    ``load_coefficients``.  The model is a single projection of literal
    products (no join, no shuffle).  Each rating is handed to Catalyst as
    one SQL expression, which keeps plan construction cheap and compiles to
    one generated projection.
    """
    outputs = [F.expr(linear_rating_sql(weights, r)).alias("r_" + r) for r in model.RATINGS]
    return features.select(*model.STAT_KEY, "player_id", *outputs)


def weighted_score(weights: dict[str, int], divisor: int, name: str = "ovr",
                   prefix: str = "r_") -> Column:
    """Weighted mean of rating columns; NULL when any weighted rating is NULL."""
    total = reduce(lambda a, b: a + b,
                   [F.lit(float(w)) * F.col(prefix + r) for r, w in weights.items()])
    return (total / F.lit(float(divisor))).alias(name)


def calibration_score() -> Column:
    """The 14-rating OVR used to calibrate cohorts (height left out)."""
    return weighted_score(model.CALIBRATION_WEIGHTS, model.CALIBRATION_DIVISOR)


def selection_score() -> Column:
    """The 15-rating OVR used to rank squad candidates, rounded to 9 places so
    that summation noise never decides a tie."""
    return F.round(weighted_score(model.SELECTION_WEIGHTS, model.SELECTION_DIVISOR), 9
                   ).alias("ovr")


def overall_scores(raw: DataFrame) -> DataFrame:
    """Calibration OVR of every raw-rated line."""
    return raw.select(*model.STAT_KEY, "player_id", calibration_score())


def selection_scores(adjusted: DataFrame) -> DataFrame:
    """Selection OVR of every player with adjusted ratings."""
    return adjusted.select("player_id", selection_score())
