"""Link documents whose word n-gram sets have a high Jaccard similarity.

The join is a product of the sparse document by n-gram matrix with itself,
done in blocks.  Similar sets differ in few n-grams, which bounds what has to be
multiplied: when sets are cut into more parts than that by the n-grams' hashes, some parts
are equal.  A part holds several n-grams, so that texts on all sorts of things rarely share one, however many there are.
Documents with too few shared parts are left out, and only those that may have enough in common form a cluster.  Its documents
meet in blocks, where their overlap counts are accumulated and compared exactly.  As the result is a
grouping, documents already connected need not be compared again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.components import components
from courtside.llm.ngrams import mix, shingle_sets
from courtside.session import materialize

BLOCK = 1_024  # documents on one side of a block
COLUMNS = 8_192  # n-grams multiplied at a time
_SALT = np.uint64(0x9E3779B97F4A7C15)
CROWD = 32  # documents with a part in common up to which they are paired
GROWTH = 1.5  # how much larger the largest set of a size class is than the smallest


def size_class(size: int) -> tuple[int, int]:
    """The smallest and largest size of the class that ``size`` belongs to."""
    low = 1
    while (after := max(low + 1, int(low * GROWTH))) <= size:
        low = after
    return low, after - 1


def parts_of(largest: int, percent: int) -> tuple[int, int]:
    """Into how many parts sets are cut if the smaller of two has up to ``largest`` n-grams, and how many of them similar sets share.

    Similar sets differ in ``(100 - percent) / percent`` of the smaller one's size at most, and each n-gram that
    differs spoils one part.
    """
    differ = (100 - percent) * largest // percent
    return differ + 1 + differ // 4, 1 + differ // 16


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set of ascending n-grams, for every size class that a similar set can be the smaller one of.

    Two sets of at least ``percent`` similarity have ``parts_of`` their class in common.  Empty parts
    give none; where so many are empty that others might not do, the class itself stands in for them.
    """
    size, found = len(grams), []
    low, largest = size_class(size)
    least = -(-percent * size // 100)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ _SALT), dtype=np.uint64)])
    while True:
        parts, shared = parts_of(largest, percent)
        if parts > 1:  # else only equal sets are similar
            part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            own = sums[np.append(starts[1:], size)] - sums[starts]
            found.append(mix(own ^ mix(part[starts] + (np.uint64(largest) << np.uint64(32)))))
            differ = (100 - percent) * largest // percent
            if parts - len(starts) > parts - differ - shared:
                found.append(mix(np.arange(shared, dtype=np.uint64) + (np.uint64(largest) << np.uint64(32)) ^ _SALT))
        if low <= least:
            return np.concatenate([grams[:0], *found])
        low, largest = size_class(low - 1)


def least_shared(grams: np.ndarray, percent: int) -> int:
    """How many signatures a set has in common with any similar one, at least.

    An n-gram that differs spoils one part, so all but that many of the parts that aren't empty are equal.
    """
    size, found = len(grams), []
    low, largest = size_class(size)
    while True:
        parts, shared = parts_of(largest, percent)
        if parts > 1:
            part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            filled = 1 + int(np.count_nonzero(part[1:] != part[:-1]))
            found.append(max(shared, filled - (100 - percent) * largest // percent))
        if low <= -(-percent * size // 100):
            return min(found, default=1)
        low, largest = size_class(low - 1)


def _digest(grams: np.ndarray) -> tuple[bytes, int]:
    """Digest of a set, and its leading bytes as a short key."""
    digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
    return digest, int.from_bytes(digest[:8], "big", signed=True)


def _digests(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, set size, digest of the set, its key and the fewest signatures it shares with a similar set."""

    def find(batches):
        for batch in batches:
            sets = [(len(grams), *_digest(grams), least_shared(grams, percent) if len(grams) else 0) for grams in shingle_sets(batch["text"], words)]
            sizes, digests, keys, bounds = zip(*sets) if sets else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.int64()),
                                              pa.array(bounds, pa.int32())], names=["doc_id", "n_shingles", "digest", "key", "bound"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, n_shingles long, digest binary, key long, bound int")


def _postings(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(part, key): the signatures by which a document can be found, with the key of its set.

    A task gives each set once, so copies add little.
    """
    def find(batches):
        seen = set()
        for batch in batches:
            keys, found = [], [np.zeros(0, np.uint64)]
            for grams in shingle_sets(batch["text"], words):
                key = _digest(grams)[1]
                if len(grams) and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    found.append(signatures(grams, percent))
            own = np.repeat(np.array(keys, np.int64), np.array([len(f) for f in found[1:]], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(own)], names=["part", "key"])

    return docs.where("doc_id IS NOT NULL").select("text").mapInArrow(find, "part long, key long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the whole n-gram set as packed 64-bit hashes."""

    def pack(batches):
        for batch in batches:
            packed = [grams.tobytes() for grams in shingle_sets(batch["text"], words)]
            sizes = pa.array([len(grams) // 8 for grams in packed], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(packed, pa.binary())], names=["member", "size", "grams"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "member long, size long, grams binary")


def linked_rows(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same rows as all pairs of at least ``percent`` similarity.

    Multiplies the incidence matrix with its transpose, some columns at a time.
    """
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rows, columns = rows[shared[columns]], (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(columns, [start, start + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        overlap += part @ part.T
    total = sizes[:, None] + sizes[None, :] - overlap
    similar = (100 * overlap.astype(np.int64) >= percent * total.astype(np.int64))
    left = np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        if left[root]:
            left[root] = False
            edge = [root]
            while edge:
                near = np.flatnonzero(similar[edge.pop()] & left)
                left[near] = False
                edge.extend(near.tolist())
                yield from ((root, int(k)) for k in near)


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each block; ``members`` has block and member."""

    def compare(batches):
        block, names, grams = None, [], []

        def finish():
            pairs = list(linked_rows(grams, percent)) if len(grams) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([names[k] for _, k in pairs], pa.int64()), pa.array([names[k] for k, _ in pairs], pa.int64())], names=["a", "b"])

        for batch in batches:
            for key, member, packed in zip(batch["block"].to_pylist(), batch["member"].to_pylist(), batch["grams"]):
                if key != block:
                    yield finish()
                    block, names, grams = key, [], []
                names.append(member)
                grams.append(np.frombuffer(packed.as_buffer(), dtype=np.uint64))
        yield finish()

    rows = members.join(sets.select("member", "grams"), "member").select("block", "member", "grams")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal members to blocks so that any two meet unless both belong to the cluster's main part.

    ``rows`` has cluster, member, main, and the cluster's numbers of members that
    are (n_main) and aren't (n_rest) in the main part.
    """
    count = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("member"), F.when(F.col("main"), count("n_main")).otherwise(count("n_rest"))).cast("int")
    others = F.when(F.col("main"), F.transform(F.sequence(F.lit(1), count("n_rest")), lambda k: F.struct((k - 1).alias("rest"), F.col("_own").alias("main"), F.lit(-1).alias("more"))))
    others = others.otherwise(F.concat(
        F.transform(F.sequence(F.lit(1), count("n_rest")), lambda k: F.struct(F.least(k - 1, "_own").alias("rest"), F.lit(-1).alias("main"), F.greatest(k - 1, "_own").alias("more"))),
        F.when(F.col("n_main") > 0, F.transform(F.sequence(F.lit(1), F.greatest(count("n_main"), F.lit(1))), lambda k: F.struct(F.col("_own").alias("rest"), (k - 1).alias("main"), F.lit(-1).alias("more")))).otherwise(F.array())))
    return rows.withColumn("_own", own).select(F.explode(others).alias("_place"), "cluster", "member").select(
        F.xxhash64("cluster", "_place.rest", "_place.main", "_place.more").alias("block"), "member")


def _candidates(shared: DataFrame) -> DataFrame:
    """Links (a, b) that connect any two members with as many parts in common as similar ones have.

    ``shared`` has part, member, bound (the fewest parts it shares with a similar one), and the part's number of members and
    first member.  Members of a part that few have are paired and their parts counted.  Of more frequent parts, a
    member needs as many as its bound to be found by them alone.  Then those two share its least frequent one too, so that its
    ``bound - 1`` most frequent ones can be left out, and the others lead to their first member.
    """
    crowded = shared.where(F.col("n_part") > CROWD)
    paired = F.expr("flatten(transform(_members, (x, i) -> transform(slice(_members, i + 2, size(_members)), "
                    "y -> struct(x.member AS a, y.member AS b, greatest(x.bound, y.bound) AS bound))))")
    pairs = (shared.where(F.col("n_part") <= CROWD).groupBy("part").agg(F.sort_array(F.collect_list(F.struct("member", "bound"))).alias("_members"))
             .select(F.explode(paired).alias("_pair")).groupBy("_pair.a", "_pair.b").agg(F.count(F.lit(1)).alias("n"), F.max("_pair.bound").alias("bound")))
    held = crowded.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("member").alias(side), F.col("n").alias(f"n_{side}")), side, "left")
    pairs = pairs.where("n + least(coalesce(n_a, 0), coalesce(n_b, 0)) >= bound").select("a", "b")
    rank = F.row_number().over(Window.partitionBy("member").orderBy(F.desc("n_part"), "part"))
    return pairs.union(crowded.withColumn("_rank", rank).where("_rank >= bound").select("member", "_first"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of at least ``percent`` Jaccard similarity.

    Returns one row per input row: doc_id, n_shingles (the size of its set of
    distinct ``words``-word shingles) and component_id, the smallest doc_id
    that links lead to.  A text with fewer words is one shingle; an empty or
    NULL text has none and is linked with nothing.  Repeated rows are linked.
    A NULL doc_id has a NULL component_id.  Other columns are ignored.
    """
    found = materialize(_digests(docs, words, percent), "digests")
    filled = found.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = filled.groupBy("digest", "key").agg(F.min("doc_id").alias("member"), F.first("bound").alias("bound"))
    holders = Window.partitionBy("part")
    shared = (_postings(docs, words, percent).select("*", F.min("key").over(holders).alias("_least"), F.max("key").over(holders).alias("_most"))
              .where("_least != _most").select("part", "key"))
    shared = materialize(shared, "shared-parts")
    shared = materialize(shared.join(same.select("key", "member", "bound"), "key").select("part", "member", "bound").distinct(), "shared-parts")
    able = shared.groupBy("member").agg(F.count(F.lit(1)).alias("_shared"), F.first("bound").alias("bound")).where("_shared >= bound").select("member")
    shared = materialize(shared.join(able, "member").select("part", "member", "bound"), "shared-parts")
    parts = shared.groupBy("part").agg(F.count(F.lit(1)).alias("n_part"), F.min("member").alias("_first")).where("n_part > 1")
    shared = materialize(shared.join(parts, "part"), "part-groups")
    # Documents that may have enough parts in common form a cluster; links never leave it.
    clusters = components(_candidates(shared)).withColumnRenamed("component", "cluster")
    members = materialize(clusters.withColumnRenamed("node", "member"), "clusters")
    sets = materialize(_sets(docs.join(members.select(F.col("member").alias("doc_id")), "doc_id", "left_semi"), words), "n-gram-sets")
    sets = sets.dropDuplicates(["member"])

    # A large cluster is split by size: sizes of similar documents are at most one step apart.
    count = lambda: F.count(F.lit(1)).alias("n")
    step = F.floor(F.log("size") / (math.log(100 / percent) * (1 + 1e-9)))
    steps = F.when(F.col("n") <= BLOCK, F.array(F.lit(0).cast("long"))).otherwise(F.array(step, step + 1))
    members = (members.join(members.groupBy("cluster").agg(count()), "cluster").join(sets.select("member", "size"), "member")
               .select("member", F.explode(steps).alias("_step"), "cluster")
               .select("member", F.xxhash64("cluster", "_step").alias("cluster")))
    members = materialize(members.join(members.groupBy("cluster").agg(count()), "cluster"), "clusters")

    # Compare a cluster in one block, or if it is larger, first those that have their most frequent part in common.
    most = shared.groupBy("member").agg(F.max(F.struct("n_part", "part")).alias("_most"))
    part = F.pmod(F.xxhash64("member"), F.ceil(F.col("_most.n_part") / BLOCK))
    block = F.when(F.col("n") <= BLOCK, F.xxhash64("cluster")).otherwise(F.xxhash64("cluster", "_most.part", part))
    links = materialize(_links(members.join(most, "member").select(block.alias("block"), "member"), sets, percent), "links")
    # Then compare what isn't in a large cluster's main part with all of the cluster.
    part = members.where(F.col("n") > BLOCK).join(components(links).withColumnRenamed("node", "member"), "member", "left")
    part = part.withColumn("component", F.coalesce("component", "member"))
    parts = part.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n_main"))
    main = parts.groupBy("cluster").agg(F.max(F.struct("n_main", "component")).alias("_main"), F.sum("n_main").alias("n"))
    main = main.where("n > _main.n_main").select("cluster", F.col("_main.component").alias("_main"), F.col("_main.n_main").alias("n_main"), (F.col("n") - F.col("_main.n_main")).alias("n_rest"))
    rest = part.drop("n").join(main, "cluster").withColumn("main", F.col("component") == F.col("_main"))
    links = links.union(materialize(_links(_blocks(rest), sets, percent), "links"))
    named = components(links).withColumnRenamed("node", "member")
    return (found.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
            .join(same.join(named, "member", "left").select("digest", F.coalesce("component", "member").alias("_group")), "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group, and those without doc_id."""
    dropped = similar_groups(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``{root}/documents.parquet`` by four-word shingles at 85 percent."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), words=4, percent=85)
