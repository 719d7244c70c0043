"""Typed scans of the stored tables and loaders for the hand-edited sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import model


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table ``{root}/{name}.parquet`` with its fixed schema.

    Known tables are read with their declared schema so that a file with a
    drifting type fails at the scan, not deep inside a plan.  The scan is
    lazy: Catalyst prunes columns and pushes filters into the Parquet reader.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = model.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose stored tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def first_row_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """Keep, for every ``key``, the whole row with the smallest ``order``.

    A grouped ``min_by`` over a struct: it aggregates partially before the
    shuffle, so a key repeated many times never gathers in one task.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key)
              .agg(F.min_by(packed, F.col(order)).alias("_row"))
              .select("_row.*"))


def load_positions(sheet: DataFrame) -> DataFrame:
    """Position dimension: ``pos`` → ``pos_value``; the earliest sheet row wins."""
    return first_row_per_key(sheet, "pos", "sheet_row", ["pos", "pos_value"])


def load_teams(sheet: DataFrame) -> DataFrame:
    """Team dimension: one row per exact ``name``; the earliest sheet row wins whole."""
    return first_row_per_key(sheet, "name", "sheet_row", ["name", "iso3", "iso2", "rank"])


def load_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load the ``positions`` or ``teams`` sheet from Parquet or CSV."""
    if path.endswith(".csv"):
        schema = model.POSITIONS_SHEET if name == "positions" else model.TEAMS_SHEET
        sheet = spark.read.schema(schema).option("header", True).csv(path)
    else:
        sheet = spark.read.parquet(path)
    if name == "positions":
        return load_positions(sheet)
    if name == "teams":
        return load_teams(sheet)
    raise ValueError(f"unknown dimension {name!r}; expected 'positions' or 'teams'")


def unpivot_weights(sheet: DataFrame) -> DataFrame:
    """Turn the wide weight sheet into ``(feature, rating, weight)`` rows."""
    return (sheet.unpivot("attr", model.RATINGS, "rating", "weight")
                 .select(F.col("attr").alias("feature"), "rating",
                         F.col("weight").cast("double").alias("weight")))


def load_coefficients(sheet: DataFrame) -> dict[str, dict[str, float]]:
    """Validate the weight sheet and return ``{feature: {rating: weight}}``.

    The sheet must name exactly the constant plus the 41 model features, once
    each, with no NULL weight.  It is a fixed-size sheet (42 x 15), so it is
    the one table brought to the driver: the weights become literals in the
    scoring projection.
    """
    expected = [model.CONSTANT, *model.FEATURES]
    n = sheet.count()
    if n > 2 * len(expected):
        raise ValueError(f"rating weights do not match the model: {n} rows instead of {len(expected)}")
    rows = sheet.select("attr", *model.RATINGS).collect()
    names = [r["attr"] for r in rows]
    missing = sorted(set(expected) - set(names))
    extra = sorted({n for n in names if n not in set(expected)}, key=str)
    repeated = sorted({n for n in names if names.count(n) > 1}, key=str)
    if missing or extra or repeated:
        raise ValueError(f"rating weights do not match the model: missing={missing} "
                         f"extra={extra} repeated={repeated}")
    weights: dict[str, dict[str, float]] = {}
    for r in rows:
        for rating in model.RATINGS:
            if r[rating] is None:
                raise ValueError(f"rating weight for ({r['attr']}, {rating}) is NULL")
        weights[r["attr"]] = {rating: float(r[rating]) for rating in model.RATINGS}
    return weights


def rating_weights_long(spark: SparkSession, sheet: DataFrame) -> DataFrame:
    """Validated long form of the weight sheet: 630 ``(feature, rating, weight)`` rows."""
    load_coefficients(sheet)
    return unpivot_weights(sheet)


def distinct_stat_lines(lines: DataFrame) -> DataFrame:
    """One row per stat key.  Rows equal in the key are copies of one line, so
    any row of the group is the line; the aggregation is on the join key and
    its hash partitioning is reused by the family join that follows."""
    return lines.dropDuplicates(model.STAT_KEY)
