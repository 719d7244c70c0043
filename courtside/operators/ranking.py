"""Row numbers within groups that stay distributed when one group is huge.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every row of a
group to one task.  When a single group may hold a large share of the data,
``rank_within_groups`` numbers rows instead by a range-partitioned sort: the
sort is split across many tasks, each task numbers its own rows, and a small
table of per-task group counts turns local numbers into group ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize

# monotonically_increasing_id puts the partition index above bit 33 and the
# record position within the partition below it.
_POSITION_BITS = 33


def rank_within_groups(df: DataFrame, group: str, order: list[Column], rank_col: str,
                       size_col: str | None = None,
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... within each value of ``group`` by ``order``.

    ``order`` must be a total order inside a group (end it with a unique
    column) so that ranks are deterministic and a re-run task reproduces them.
    NULL in ``group`` is one group.  If ``size_col`` is given it receives the
    group's row count.

    Plan: one range exchange on (group, order) and a sort within partitions,
    whose rows are stored once with their partition and position, as a second
    run of the exchange could cut the rows elsewhere; then a partial aggregation of per-partition group counts (at most partitions +
    groups rows) and a join of that small table back on (partition, group).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(group).asc_nulls_first(), *order]
    sorted_rows = materialize(df.repartitionByRange(n, *sort_key)
                     .sortWithinPartitions(*sort_key)
                     .withColumn("_part", F.spark_partition_id())
                     .withColumn("_pos", F.monotonically_increasing_id()
                                 .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    blocks = (sorted_rows.groupBy("_part", group)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    by_group = Window.partitionBy(group)
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum("_n").over(by_group.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    if size_col:
        blocks = blocks.withColumn(size_col, F.sum("_n").over(by_group))
    b = blocks.withColumnRenamed(group, "_g").withColumnRenamed("_part", "_bpart")
    joined = sorted_rows.join(
        b, (sorted_rows["_part"] == b["_bpart"]) & sorted_rows[group].eqNullSafe(b["_g"]))
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    extra = [size_col] if size_col else []
    return joined.select(*df.columns, rank.alias(rank_col), *extra)


def sequence_number(df: DataFrame, order: list[Column], col: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without moving them to one task."""
    g = "_all"
    out = rank_within_groups(df.withColumn(g, F.lit(0)), g, order, col,
                             num_partitions=num_partitions)
    return out.drop(g)
