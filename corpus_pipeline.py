"""Prepare documents for training: filter, de-duplicate, mix and encode them.

Every stage takes all documents that the one before it kept.  Its result is
written as Parquet and read again, so that a lost executor costs one stage at
most.  Stages return the columns of the documents; the last one returns the
encoded texts with their place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm.exact_dedup import drop_equal_texts
from courtside.llm.jaccard_join import one_of_each_group
from courtside.llm.mixing import by_mix_slot, with_mix_slot
from courtside.llm.pieces import default_model, encode_texts
from courtside.llm.quality import good_documents
from courtside.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is unlike trusted text."""
    return good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar texts: five-word shingles, 80 percent."""
    return one_of_each_group(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add mix_slot, by whose order every stretch follows the sources' target weights."""
    return with_mix_slot(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn texts into token ids, in the order of the mix; mix_slot stays, as files may be read in any order."""
    return encode_texts(by_mix_slot(docs), default_model(), keep=("mix_slot",))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``{root}/documents.parquet``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
