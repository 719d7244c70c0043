"""Table writers.

Writers never overwrite a path that the plan being written reads from: a
replaced table is written to a new folder first, which then takes the place of
the old one, so a failed job leaves the previous version intact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the whole of table ``name`` under ``root`` and return it re-read.

    The old version is moved to ``{root}/_replaced``; nothing is deleted.
    """
    spark, root, run = df.sparkSession, root.rstrip("/"), uuid.uuid4().hex[:12]
    path, new = f"{root}/{name}.parquet", f"{root}/_replaced/{name}-{run}-new"
    context = spark.sparkContext
    as_path = context._jvm.org.apache.hadoop.fs.Path
    files = as_path(path).getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(as_path(path)):
        df.write.parquet(path)
        return spark.read.parquet(path)
    df.write.parquet(new)
    if not (files.rename(as_path(path), as_path(f"{root}/_replaced/{name}-{run}-old"))
            and files.rename(as_path(new), as_path(path))):
        raise OSError(f"{new} could not take the place of {path}")
    return spark.read.parquet(path)


def append_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it contains.

    Dynamic partition overwrite makes a retried write of the same partitions
    idempotent: a re-run replaces its own output instead of appending twice.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def write_text_document(doc: DataFrame, path: str) -> None:
    """Write a one-row, one-column text DataFrame as a single file folder."""
    doc.coalesce(1).write.mode("overwrite").text(path)
