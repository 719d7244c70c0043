"""The history of every statistics line across repeated fetches of its page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.store import output_folder
from courtside.session import materialize
from courtside.sources import crawl as CR
from courtside.sources import html as H
from courtside.sources import sinks


def line_versions(lines: DataFrame, fetches: DataFrame, order: str | None = None) -> DataFrame:
    """Runs of successive fetches that list a line unchanged.

    ``fetches`` has page_id, url and fetched_at, one row per url and time;
    ``lines`` has page_id, stat_id, player_id and fields, one row per fetch and
    stat_id; with ``order`` it may have more, and the lowest in that column
    counts.  A version ends when the url's next fetch has the line changed
    (revised) or no more (withdrawn); a line that returns starts a new version.
    """
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    fetches = fetches.select("page_id", "url", "fetched_at", F.row_number().over(by_time).alias("turn"), F.lead("fetched_at").over(by_time).alias("next"))
    line = Window.partitionBy("url", "stat_id").orderBy("turn")
    content = F.struct("player_id", F.array_sort(F.map_entries("fields")))  # maps can't be compared
    # Lines are shuffled once, by url and stat_id; only then are their fields copied to compare them.
    # A fixed number of partitions isn't merged by shuffled size, which those copies exceed by far.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = lines.join(fetches, "page_id").repartition(partitions, "url", "stat_id")
    if order:
        same = Window.partitionBy("url", "stat_id", "turn").orderBy(order)
        rows = rows.withColumn("place", F.row_number().over(same)).where("place = 1")
    rows = rows.withColumn("content", content)
    starts = (F.lag("turn").over(line) == F.col("turn") - 1) & (F.lag("content").over(line) == F.col("content"))
    rows = rows.withColumns({"starts": (~F.coalesce(starts, F.lit(False))).cast("int"),
                             "stays": F.coalesce(F.lead("turn").over(line) == F.col("turn") + 1, F.lit(False))})
    rows = rows.withColumn("version", F.sum("starts").over(line))
    ended = F.when(F.col("last.next").isNotNull(), F.when(F.col("last.stays"), "revised").otherwise("withdrawn"))
    return (rows.groupBy("url", "stat_id", "version")
            .agg(F.min_by(F.struct("player_id", "fields"), "turn").alias("first"), F.min("fetched_at").alias("valid_from"),
                 F.max(F.struct("turn", "next", "stays")).alias("last"))
            .select("url", "stat_id", "first.player_id", "first.fields", "valid_from", F.col("last.next").alias("valid_to"), ended.alias("ended")))


def stat_line_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return the versions of every line in ``page_arrivals``.

    Fetches count that are complete and have a main table; of those with one
    url and time, the one that arrived last.
    """
    arrivals = spark.read.parquet(f"{root.rstrip('/')}/page_arrivals.parquet").withColumnRenamed("arrival_id", "page_id")
    usable = H.spread(arrivals).where(CR.usable_fetch(require_complete=True) & CR.stats_page(F.col("url")))
    rows = H.table_rows(usable).where("table_no = 0").transform(materialize)
    fetches = (usable.select("page_id", "url", "fetched_at").join(rows.select("page_id").distinct(), "page_id")
               .groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id"))).transform(materialize)
    lines = CR.stat_rows(rows, fetches).select("page_id", "row_no", "stat_id", "player_id", "fields")
    return sinks.replace_table(line_versions(lines, fetches, "row_no"), output_folder(spark, root, out), "stat_line_history")
