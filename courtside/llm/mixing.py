"""Interleave sources so that every stretch of the corpus follows target weights.

Each source is cut into blocks.  A source with a share of ``parts`` in
a cycle of slots may start its block number i at slot ``floor(i * cycle /
parts)`` and must have it placed before slot ``ceil((i + 1) * cycle /
parts)``.  Of the blocks released, the one with the earliest deadline goes
next.  As the shares fill the cycle, every deadline is met, and at any point a
source is less than one block away from its target.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CYCLE = 1_000  # slots after which the order of sources repeats, at least; the broadcast order has as many rows
SLOTS = 10  # slots of the cycle per source, where there are many sources
BLOCK_CHARACTERS = 250_000
OTHERS = ""  # the name that stands for all sources without a weight of their own
NAMED = 100_000  # sources with a weight of their own in a tempered recipe, which bounds the cycle; smaller ones share one
TEMPER = 0.7


def window(i: int, parts: int, cycle: int = CYCLE) -> tuple[int, int]:
    """Release slot and deadline of a source's block number i."""
    return i * cycle // parts, -(-(i + 1) * cycle // parts)


def windows(parts: int, cycle: int = CYCLE) -> list[tuple[int, int]]:
    """Release slot and deadline of each of a source's blocks within one cycle."""
    return [window(i, parts, cycle) for i in range(parts)]


def slot_order(parts: dict[str, int], cycle: int = CYCLE) -> list[tuple[str, int]]:
    """(source, its block number within the cycle) for every slot, earliest deadline first."""
    if sum(parts.values()) != cycle or min(parts.values()) < 1:
        raise ValueError(f"parts must be positive and add up to {cycle}")
    waiting = sorted((release, deadline, name, i) for name, n in parts.items()
                     for i, (release, deadline) in enumerate(windows(n, cycle)))
    waiting.reverse()
    ready, order = [], []
    for slot in range(cycle):
        while waiting and waiting[-1][0] <= slot:
            heapq.heappush(ready, waiting.pop()[1:])
        deadline, name, i = heapq.heappop(ready)
        assert slot < deadline
        order.append((name, i))
    return order


def tempered_parts(sizes: dict[str, int], temper: float = TEMPER, cycle: int = CYCLE) -> dict[str, int]:
    """Shares in proportion to size to the power ``temper``, rounded to add up to the cycle."""
    weights = {name: max(size, 1) ** temper for name, size in sizes.items()}
    left = cycle - len(weights)  # every source has one slot at least
    exact = {name: left * w / sum(weights.values()) for name, w in weights.items()}
    parts = {name: 1 + int(x) for name, x in exact.items()}
    by_rest = sorted(exact, key=lambda name: (int(exact[name]) - exact[name], name))
    for name in by_rest[: cycle - sum(parts.values())]:
        parts[name] += 1
    return parts


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of all texts per source; rows without a source belong to ``OTHERS``."""
    return docs.groupBy(F.coalesce("source", F.lit(OTHERS)).alias("_source")).agg(
        F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("_size"))


def tempered_recipe(sizes: DataFrame, named: int = NAMED) -> dict[str, int]:
    """Shares for the largest sources by name and one share for all the others together."""
    top = {r["_source"]: r["_size"] for r in
           sizes.where(F.col("_source") != OTHERS).orderBy(F.desc("_size"), "_source").limit(named).collect()}
    rest = sizes.agg(F.sum("_size")).first()[0] or 0
    return tempered_parts(top | {OTHERS: rest - sum(top.values())}, cycle=max(CYCLE, SLOTS * (len(top) + 1)))


def mix(docs: DataFrame, parts: dict[str, int] | None = None, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Add to every row its source's block and the slot at which that block comes.

    ``parts`` gives each source's number of slots in a cycle; sources not in
    it, and NULL, share the entry ``OTHERS``.  Without ``parts`` the recipe is
    tempered by size.  Columns added: mix_source, block, release, deadline,
    slot and on_target, which is true up to the slot where the first source
    has run out; later slots hold what the other sources have left, as no row
    is dropped or repeated.  Existing columns with these names are replaced.

    Rows are dealt to their source's blocks by a hash of doc_id (of the text,
    without one), so blocks hold ``block_characters`` on average, and a source of any size
    is cut up without a sort.  Empty texts and repeated rows are placed like
    others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    sizes = source_sizes(docs)
    if parts is None:
        parts = tempered_recipe(sizes)
    elif OTHERS not in parts or min(parts.values()) < 1:
        raise ValueError("parts must be positive, with an entry OTHERS for sources without a share of their own")
    cycle = sum(parts.values())
    names = F.broadcast(spark.createDataFrame(pd.DataFrame({"_source": [name for name in parts if name != OTHERS]}, dtype=object), "_source string")
                        .withColumn("_name", F.col("_source")))
    named = lambda rows: rows.join(names, "_source", "left").withColumn("_name", F.coalesce("_name", F.lit(OTHERS)))
    blocks = {r["_name"]: max(1, round(r["_size"] / block_characters)) for r in
              named(sizes).groupBy("_name").agg(F.sum("_size").alias("_size")).collect()}
    ends = [window(n, parts[name], cycle)[0] for name, n in blocks.items()]
    order = pd.DataFrame([(name, i, slot, *window(i, parts[name], cycle), parts[name], blocks.get(name, 1))
                          for slot, (name, i) in enumerate(slot_order(parts, cycle))],
                         columns=["_name", "_turn", "_slot", "_release", "_deadline", "_parts", "_blocks"])
    order = spark.createDataFrame(order, "_name string, _turn long, _slot long, _release long, _deadline long, _parts long, _blocks long")
    counts = order.where("_turn = 0").select("_name", "_parts", "_blocks")
    key = F.coalesce(F.xxhash64(F.lit("block"), "doc_id"), F.lit(0))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(key)
    added = ["mix_source", "block", "release", "deadline", "slot", "on_target"]
    start = F.floor(F.col("_block") / F.col("_parts")) * cycle
    return (named(docs.withColumn("_source", F.coalesce("source", F.lit(OTHERS))))
            .join(F.broadcast(counts), "_name")
            .withColumn("_block", F.pmod(key, F.col("_blocks")))
            .withColumn("_turn", F.col("_block") % F.col("_parts"))
            .join(F.broadcast(order.drop("_parts", "_blocks")), ["_name", "_turn"])
            .select(*[c for c in docs.columns if c not in added], F.col("_name").alias("mix_source"),
                    F.col("_block").alias("block"), (start + F.col("_release")).alias("release"),
                    (start + F.col("_deadline")).alias("deadline"), (start + F.col("_slot")).alias("slot"),
                    (start + F.col("_slot") < F.lit(min(ends, default=0))).alias("on_target")))


def with_mix_slot(docs: DataFrame, parts: dict[str, int] | None = None) -> DataFrame:
    """All rows with their columns and mix_slot, the slot at which they come in the mix."""
    own = [c for c in docs.columns if c != "mix_slot"]
    placed = mix(docs.select(F.struct(*own).alias("_row"), "doc_id", "source", "text"), parts)
    return placed.select("_row.*", F.col("slot").alias("mix_slot"))


def by_mix_slot(docs: DataFrame) -> DataFrame:
    """Rows with a mix_slot in the order of the mix."""
    return docs.orderBy("mix_slot", F.xxhash64("doc_id"))


def in_mixed_order(docs: DataFrame, parts: dict[str, int] | None = None) -> DataFrame:
    """All rows with their columns, in the order of the mix; files read again may come in another order."""
    return by_mix_slot(with_mix_slot(docs, parts)).select(*docs.columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document of ``{root}/documents.parquet`` comes in the mix."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).drop("text")
