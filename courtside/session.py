"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it
    is used as is.  Only a local session may leave it unset; it gets a
    fresh private folder.  On a cluster executors and driver don't share
    such a folder, so a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder for master {master!r}")
        root = tempfile.mkdtemp(prefix="courtside-")
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A new folder, under the checkpoint root unless told, for one run of one job."""
    return f"{(root or checkpoint_root(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as Parquet under the checkpoint folder and
    return the stored copy.

    This cuts the lineage like a reliable checkpoint, but runs the plan a
    single time (an eager ``checkpoint`` of an unpersisted plan computes it
    twice) and keeps the result columnar and compressed.  Lost executors
    re-read the files instead of recomputing the plan.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
