"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table.  The shards take turns, each claiming its most preferred free slot,
until the table is full: shares differ by at most one slot, and when a shard
is added or removed only few slots change hands.  A row's key hashes to a
slot, and the broadcast table names the shard.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime; the broadcast table has exactly this many rows
SHARDS = [f"shard-{i:03d}" for i in range(128)]


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for every slot; ``size`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    steps, nexts = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        nexts.append(int.from_bytes(digest[:8], "little") % size)
        steps.append(int.from_bytes(digest[8:], "little") % (size - 1) + 1)
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        slot = nexts[shard]
        while owner[slot] >= 0:
            slot = (slot + steps[shard]) % size
        owner[slot] = shard
        nexts[shard] = (slot + steps[shard]) % size
    return owner


def place(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by its ``key``.

    Equal keys share a shard.  Rows without a key are spread by their other
    columns.  Existing columns named ``slot`` or ``shard`` are replaced; an
    empty table gives an empty result.  Nothing is shuffled.
    """
    table = rows.sparkSession.createDataFrame(
        pd.DataFrame({"_slot": range(size), "_shard": [shards[i] for i in fill_table(shards, size)]}),
        "_slot int, _shard string")
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    kept = [F.col(c) for c in rows.columns if c not in ("slot", "shard")]
    return (rows.withColumn("_slot", F.pmod(hashed, F.lit(size)).cast("int"))
            .join(F.broadcast(table), "_slot")
            .select(*kept, F.col("_slot").alias("slot"), F.col("_shard").alias("shard")))


def write_shards(rows: DataFrame, key: str, shards: list[str], path: str) -> None:
    """Write every row to its shard's folder ``shard=NAME`` under a new ``path``."""
    place(rows, key, shards).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``{root}/documents.parquet`` with its slot and shard."""
    return place(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", SHARDS)
