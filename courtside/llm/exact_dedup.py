"""Find documents with equal texts by comparing chunk recipes.

Each text is cut into chunks at places that its content defines: a chunk ends
at the first sentence or line end after its least length.  Equal chunks get
one short identifier, and a text becomes the ordered list of its chunks'
identifiers.  Texts are equal when their lists are; the texts themselves are
read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A chunk has 1,000 characters or more and ends with a sentence or line; one
# without such an end in 8,000 characters, and the last of a text, end there.
CHUNK = r"(?s).{1000,7999}?[.!?\n]|.{1,8000}"


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """Per row: its number, doc_id, the text's SHA-256 and its chunks' hashes in order.

    A chunk is described by a 64-bit hash and by its SHA-256.
    """
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    chunks = F.transform(F.regexp_extract_all("_text", F.lit(CHUNK), F.lit(0)),
                         lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest")))
    return (docs.select("doc_id", text.alias("_text"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id",
                    F.sha2("_text", 256).alias("text_sha256"), chunks.alias("chunks")))


def identified_lists(recipes: DataFrame) -> DataFrame:
    """Each row's ordered list of chunk identifiers.

    A chunk's identifier is its 64-bit hash once all chunks with that hash are
    verified to have one SHA-256; where they differ, it is the SHA-256 itself.
    """
    chunks = recipes.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    contested = (chunks.groupBy("hash").agg(F.min("digest").alias("_low"), F.max("digest").alias("_high"))
                 .where("_low != _high").select("hash", F.lit(True).alias("_contested")))
    known = chunks.join(contested, "hash", "left").select(
        "row", F.struct("place", F.when(F.col("_contested"), F.col("digest"))
                        .otherwise(F.unhex(F.hex("hash"))).alias("id")).alias("_item"))
    return (known.groupBy("row").agg(F.sort_array(F.collect_list("_item")).alias("_items"))
            .select("row", F.col("_items.id").alias("ids")))


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the
    group, whose row stays), group_size, kept and text_sha256 of the
    lower-cased text.  A NULL text counts as empty.  Exactly one row of a group
    is kept, also when a whole row is repeated; a row without doc_id is kept
    only if its group has no doc_id.  Other columns are ignored.
    """
    recipes = materialize(chunk_recipes(docs), "chunk-recipes")
    lists = recipes.select("row", "doc_id", "text_sha256").join(identified_lists(recipes), "row", "left")
    lists = materialize(lists.select("row", "doc_id", "text_sha256", F.coalesce("ids", F.array()).alias("ids")), "chunk-lists")
    groups = lists.groupBy("ids").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
    return lists.join(groups, "ids").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256")


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns.

    A repeated row stays once.  Rows without doc_id stay unless repeated.
    """
    decided = equal_texts(docs)
    dropped = decided.where(F.col("doc_id") != F.col("keep_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """``equal_texts`` over the whole of ``{root}/documents.parquet``."""
    return equal_texts(spark.read.parquet(f"{root}/documents.parquet"))
