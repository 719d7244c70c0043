"""The statistics page load: idempotence, and the stream against the batch load."""

import os
import random
import tempfile

from pyspark.sql import functions as F
from courtside.streaming import stat_pages


def split_crawl(spark, folder, parts, seed):
    """Write the crawl rows, shuffled, into ``parts`` files of a new landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    crawl = spark.read.parquet(f"{folder}/crawl_pages.parquet")
    rows = crawl.collect()
    random.Random(seed).shuffle(rows)
    for i in range(parts):
        chunk = rows[i::parts]
        if chunk:
            spark.createDataFrame(chunk, crawl.schema).coalesce(1).write.parquet(
                os.path.join(landing, f"part-{i:03d}"))
    return landing


def test_stream_restart_resumes_without_repeats(spark, small):
    landing = split_crawl(spark, small, 4, seed=11)
    out = tempfile.mkdtemp(prefix="stream-")
    q, job = stat_pages.start(spark, f"{landing}/*", small, out, max_files_per_trigger=1)
    q.awaitTermination()
    before = job.lines().count()
    q, job = stat_pages.start(spark, f"{landing}/*", small, out, max_files_per_trigger=1)
    q.awaitTermination()
    after = job.lines()
    assert after.count() == before
    key = ["family", "stat_id", "competition", "season"]
    assert after.groupBy(*key).count().where(F.col("count") > 1).count() == 0
