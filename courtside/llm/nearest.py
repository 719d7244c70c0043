"""Approximate nearest neighbours by largest inner product, through a k-means tree.

A hierarchical k-means tree is fitted on a bounded sample, and every vector of
the table is filed under a leaf.  A query walks the tree best bin first: a
priority queue holds the branches not taken, and leaves are visited in the
order in which they come out.  How many leaves a query visits is calibrated:
for some queries the true neighbours are found by a full scan, and visits are
widened until they reach the wanted recall.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.session import materialize

SAMPLE = 20_000  # vectors that the tree is fitted on
BRANCHES, LEAF = 8, 64  # children of a node; sampled vectors that a leaf holds at most
CALIBRATION = 200  # queries that are compared with a full scan
RECALL = 0.97
FILED = 4_096  # vectors of one leaf that are compared in one go
ASKED = 16_384  # queries that are compared with them in one go


class Tree:
    """Nodes with a centre and a reach; leaves have a number."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centres, self.reach, self.children, self.leaf, self.leaves = [], [], [], [], 0
        pending = [(sample, self._add(sample))]
        while pending:
            rows, node = pending.pop()
            groups = self._split(rows, rng) if len(rows) > LEAF else []
            if len(groups) < 2:  # few or equal vectors
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            for group in groups if len(groups) > 1 else ():
                self.children[node].append(self._add(group))
                pending.append((group, self.children[node][-1]))
        self.centres, self.reach = np.array(self.centres), np.array(self.reach)

    def _add(self, rows: np.ndarray) -> int:
        centre = rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1])
        self.centres.append(centre)
        self.reach.append(float(np.sqrt(((rows - centre) ** 2).sum(axis=1).mean() / rows.shape[1])) if len(rows) else 0.0)
        self.children.append([])
        self.leaf.append(-1)
        return len(self.leaf) - 1

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)

    def _split(self, rows: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(8):
            own = self._nearest(rows, centres)
            centres = np.array([rows[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(BRANCHES)])
        own = self._nearest(rows, centres)
        return [rows[own == k] for k in range(BRANCHES) if (own == k).any()]

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going to the nearest centre at every node."""
        out, pending = np.zeros(len(rows), dtype=np.int32), [(np.arange(len(rows)), 0)]
        while pending:
            at, node = pending.pop()
            if children := self.children[node]:
                own = self._nearest(rows[at], self.centres[children])
                pending += [(at[own == k], child) for k, child in enumerate(children) if (own == k).any()]
            else:
                out[at] = self.leaf[node]
        return out

    def visits(self, query: np.ndarray):
        """Leaves in the order of the largest inner product they promise."""
        promise = self.centres @ query + self.reach * np.sqrt(query @ query)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-promise[child], child))
            else:
                yield self.leaf[node]


def best(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and inner products of each query's k best rows but its own, ties to the smaller id.

    A matrix product finds the rows that may be among them.  Their products are
    then summed component by component, so that equal vectors have equal scores.
    """
    out, longest = [], np.linalg.norm(rows, axis=1).max(initial=0.0)
    for start in range(0, len(queries), 64):
        part = queries[start : start + 64]
        slack = 1e-12 * np.linalg.norm(part, axis=1) * longest
        for line, vector, query, less in zip(part @ rows.T, part, own[start : start + 64], slack):
            at = np.flatnonzero(ids != query)
            if len(at) > k:
                at = at[line[at] >= np.partition(line[at], len(at) - k)[len(at) - k] - less]
            scores = np.cumsum(rows[at] * vector, axis=1)[:, -1]
            first = np.lexsort((ids[at], -scores))[:k]
            out.append((ids[at[first]], scores[first]))
    return out


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with finite components that aren't all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def _common_length(vectors: DataFrame) -> int:
    """The most common length, of equally common ones the smallest; 0 without vectors."""
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return lengths["n"] if lengths else 0


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each query.

    Both have vec_id and embedding.  Returns query_id, rank from 1, vec_id and
    score, nearest first, ties to the smaller vec_id.  A query never finds
    its own vec_id.  Vectors that are NULL or all zero, hold NULL or
    non-finite components, or differ from the most common length in ``vectors`` take no part.
    Repeated rows count as one.  Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    vectors, queries = _usable(vectors), _usable(queries)
    alike = F.size("vector") == _common_length(vectors)
    vectors = materialize(vectors.where(alike).dropDuplicates(["vec_id"]), "vectors")
    queries = materialize(queries.where(alike).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "vector"), "queries")
    schema = "query_id long, vec_id long, score double"
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["vector"])
    tested = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION).toPandas()
    if not len(sample) or not len(tested):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree, probes, probe_ids = Tree(sample), _matrix(tested["vector"]), tested["query_id"].to_numpy()

    def scan(frames):
        for frame in frames:
            rows, ids = _matrix(frame["vector"]), frame["vec_id"].to_numpy()
            for start in range(0, len(ids), FILED):
                part = slice(start, start + FILED)
                leaves = dict(zip(ids[part].tolist(), tree.file(rows[part]).tolist()))
                for query, (found, scores) in zip(probe_ids, best(probes, probe_ids, rows[part], ids[part], k)):
                    yield pd.DataFrame({"query_id": query, "vec_id": found, "score": scores, "leaf": [leaves[x] for x in found.tolist()]})

    true = _top(vectors.mapInPandas(scan, schema + ", leaf int"), k).toPandas()
    place = {q: {leaf: n for n, leaf in enumerate(tree.visits(v))} for q, v in zip(probe_ids, probes)}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
    width = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else tree.leaves

    def file(frames):
        for frame in frames:
            yield pd.DataFrame({"leaf": tree.file(_matrix(frame["vector"])), "vec_id": frame["vec_id"], "vector": frame["vector"]})

    filed = materialize(vectors.mapInPandas(file, "leaf int, vec_id long, vector array<double>"), "filed-vectors")
    held = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf

    columns = ["leaf", "part", "query_id", "vector"]

    def walk(frames):
        for frame in frames:
            out = []
            for query, vector in zip(frame["query_id"], frame["vector"]):
                reached = 0
                for n, leaf in enumerate(tree.visits(np.asarray(vector))):
                    if n >= width and reached > k:
                        break
                    reached += held.get(leaf, 0)
                    out += [(leaf, part, query, vector) for part in range(-(-held.get(leaf, 0) // FILED))]
                if len(out) >= FILED:  # a batch of queries visits far more leaves than fit into memory
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = asked["query_id"].to_numpy()
        found = best(_matrix(asked["vector"]), own, _matrix(rows["vector"]), rows["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": np.repeat(own, [len(ids) for ids, _ in found]),
                             "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([s for _, s in found])})

    parts = spark.createDataFrame([(leaf, -(-n // FILED)) for leaf, n in held.items()], "leaf int, parts int")
    rows = filed.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")
    asked = queries.mapInPandas(walk, "leaf int, part int, query_id long, vector array<double>")
    # Every leaf meets its queries in turns, so that neither side of a group grows with the table.
    turns = -(-queries.count() // ASKED)
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int"))
    rows = rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    group = ["leaf", "part", "turn"]
    found = asked.groupBy(*group).cogroup(rows.groupBy(*group)).applyInPandas(compare, schema)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth vector of ``{root}/embeddings.parquet`` among all of them."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
