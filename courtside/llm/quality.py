"""Judge text quality by its perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over the UTF-8 bytes of
words, of order ``ORDER``.  It is counted over all trusted documents.  Joins
of the sharded counts, n-grams with their contexts, give the discounted
probabilities and the weight left for shorter contexts.  A model of up to
``HELD_NGRAMS`` n-grams is held by every task, which scores its texts in place.
A larger one stays in Spark: every distinct word is scored once by joins, tasks
hold the scores of the most frequent words, and those of all others are joined
to the documents that have them.  Both ways give the same result.  A document is
rejected when its perplexity lies above what nearly all trusted documents of
its language have.  One trusted document in ``FOLDS`` isn't counted, and these
set the limits, as text that the model has seen looks better than it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.ngrams import text_blocks, words
from courtside.session import materialize

ORDER = 5  # bytes of the longest n-gram; up to 7 fit into a 64-bit key
FOLDS = 5
QUANTILE = 0.995  # share of a language's trusted documents that pass
PRIOR_BYTES = 200  # short texts count as if they had so many more bytes of ordinary text
FREQUENT_WORDS = 1_000_000  # words whose scores every task holds; the scores of others are joined
HELD_NGRAMS = 8_000_000  # n-grams of a model that every task holds, 16 bytes each and as much for contexts at most
_SAME = np.arange(256, dtype=np.uint8)
_GAPS = np.isin(_SAME, [32, *range(9, 14)])


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes to predict for each word: its own and a closing space, after an opening space.

    Returns, per byte to predict: the key of its longest n-gram, that n-gram's
    length, and the index of its word.
    """
    size = ends - starts + 2
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(int(size.sum())) - first[word]
    inner = (place > 0) & (place < size[word] - 1)
    letters = np.full(len(word), 32, dtype=np.uint64)
    letters[inner] = data[starts[word[inner]] + place[inner] - 1]
    keys = letters.copy()
    for k in range(1, ORDER):
        reach = place >= k
        keys[reach] |= letters[np.flatnonzero(reach) - k] << np.uint64(8 * k)
    told = place > 0
    return keys[told], np.minimum(place[told] + 1, ORDER), word[told]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(n, gram, count) of the longest n-gram at every byte of every text."""

    def count(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                hashes, starts, ends, _ = words(data, offsets, _GAPS, _SAME)
                _, at, times = np.unique(hashes, return_index=True, return_counts=True)
                keys, lengths, word = spelled(data, starts[at], ends[at])
                for n in range(2, ORDER + 1):
                    own = lengths == n
                    grams, back = np.unique(keys[own], return_inverse=True)
                    total = np.bincount(back, weights=times[word[own]], minlength=len(grams)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), n, np.int32)), pa.array(grams.view(np.int64)), pa.array(total)], names=["n", "gram", "count"])

    return docs.select("text").mapInArrow(count, "n int, gram long, count long").groupBy("n", "gram").agg(F.sum("count").alias("count"))


def probabilities(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn counts into the discounted part per n-gram and the rest per context.

    An n-gram below the longest counts the different bytes seen before it;
    one that opens a word has none before it and keeps its own count.
    """
    levels = {ORDER: counts.where(F.col("n") == ORDER).select("gram", "count")}
    for n in range(ORDER - 1, 0, -1):
        shorter = levels[n + 1].groupBy(F.col("gram").bitwiseAND((1 << 8 * n) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("count"))
        levels[n] = shorter.union(counts.where(F.col("n") == n).select("gram", "count"))
    all_levels = None
    for n, level in levels.items():
        level = level.groupBy("gram").agg(F.sum("count").alias("count")).withColumn("n", F.lit(n))
        all_levels = level if all_levels is None else all_levels.union(level)
    grams = materialize(all_levels, "n-gram-counts")
    often = {(r["n"], r["count"]): r["grams"] for r in grams.where("count <= 4").groupBy("n", "count").agg(F.count(F.lit(1)).alias("grams")).collect()}
    discount: Column = F.lit(0.0)
    for n in range(1, ORDER + 1):
        one, two, three, four = (often.get((n, k), 0) for k in (1, 2, 3, 4))
        y = one / (one + 2 * two) if one else 0.0
        rest = [k - (k + 1) * y * high / low if low else 0.0 for k, low, high in ((1, one, two), (2, two, three), (3, three, four))]
        rest = [min(max(d, 0.05), k * 0.95) for k, d in enumerate(rest, 1)]
        by_count = F.when(F.col("count") == 1, rest[0]).when(F.col("count") == 2, rest[1]).otherwise(rest[2])
        discount = F.when(F.col("n") == n, by_count).otherwise(discount)
    grams = grams.withColumn("context", F.shiftright("gram", 8))
    contexts = grams.groupBy("n", "context").agg(F.sum("count").alias("total"))
    parts = materialize(grams.join(contexts, ["n", "context"])
                        .select("n", "gram", "context", ((F.col("count") - discount) / F.col("total")).alias("part")), "n-gram-parts")
    return parts.select("n", "gram", "part"), parts.groupBy("n", "context").agg((1 - F.sum("part")).alias("rest"))


def distinct_words(docs: DataFrame) -> DataFrame:
    """(word, letters, times): the hash, the bytes and the number of each word of all texts."""

    def find(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                hashes, starts, ends, _ = words(data, offsets, _GAPS, _SAME)
                own, at, times = np.unique(hashes, return_index=True, return_counts=True)
                text = data.tobytes()
                letters = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(letters, pa.binary()), pa.array(times)], names=["word", "letters", "times"])

    return docs.select("text").mapInArrow(find, "word long, letters binary, times long").groupBy("word").agg(
        F.min("letters").alias("letters"), F.sum("times").alias("times"))


def word_costs(found: DataFrame, parts: DataFrame, contexts: DataFrame) -> DataFrame:
    """(word, times, cost): minus the log probability of each distinct word."""

    def spell(batches):
        for batch in batches:
            letters = batch["letters"].cast(pa.large_binary())
            ends = np.frombuffer(letters.buffers()[1], np.int64)[letters.offset : letters.offset + len(letters) + 1]
            keys, lengths, word = spelled(np.frombuffer(letters.buffers()[2] or b"", np.uint8), ends[:-1], ends[1:])
            yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(word)), batch["times"].take(pa.array(word)), pa.array(lengths.astype(np.int32)),
                                              pa.array(keys.view(np.int64))], names=["word", "times", "n", "gram"])

    grams = found.mapInArrow(spell, "word long, times long, n int, gram long")
    needed = materialize(grams.select("n", "gram").distinct().select(F.explode(F.sequence(F.lit(1), "n")).alias("n"), "gram")
                         .select("n", F.expr("gram & (shiftleft(1L, 8 * n) - 1)").alias("gram")).distinct(), "needed-n-grams")
    chances = shorter = None
    for n in range(1, ORDER + 1):
        level = (needed.where(F.col("n") == n).select("gram", F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND((1 << 8 * (n - 1)) - 1).alias("end"))
                 .join(parts.where(F.col("n") == n).select("gram", "part"), "gram", "left")
                 .join(contexts.where(F.col("n") == n).select("context", "rest"), "context", "left"))
        before = F.lit(1 / 256)
        if shorter is not None:
            level, before = level.join(shorter.select(F.col("gram").alias("end"), F.col("chance").alias("before")), "end"), F.col("before")
        chance = F.coalesce("part", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * before
        shorter = materialize(level.select(F.lit(n).alias("n"), "gram", chance.alias("chance")), "n-gram-chances")
        chances = shorter if chances is None else chances.union(shorter)
    return grams.join(chances, ["n", "gram"]).groupBy("word").agg(F.first("times").alias("times"), F.sum(-F.log("chance")).alias("cost"))


def text_costs(docs: DataFrame, costs: DataFrame) -> DataFrame:
    """(doc_id, lang, cost, size) of every row: minus the log probability and the bytes predicted."""
    frequent = costs.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).select("word", "cost").toArrow()
    known, values = frequent["word"].to_numpy().view(np.uint64), frequent["cost"].to_numpy()
    order = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast((known[order], values[order]))

    def score(batches):
        known, values = shared.value
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                hashes, starts, ends, first = words(data, offsets, _GAPS, _SAME)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                held = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                cost = np.zeros(len(hashes))
                cost[held] = values[at[held]]
                total, size = np.concatenate([[0.0], np.cumsum(cost)]), np.concatenate([[0], np.cumsum(ends - starts + 1)])
                others = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~held)])[first].astype(np.int32)), pa.array(hashes[~held].view(np.int64)))
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["lang"], pa.array(np.diff(total[first])), pa.array(np.diff(size[first])), others],
                                                 names=["row", "doc_id", "lang", "cost", "size", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("lang").cast("string"), "text")
    scored = materialize(rows.mapInArrow(score, f"row long, doc_id {kind}, lang string, cost double, size long, others array<long>"), "frequent-word-costs")
    rare = (scored.select("row", F.explode("others").alias("word")).join(costs.select("word", F.col("cost").alias("_cost")), "word")
            .groupBy("row").agg(F.sum("_cost").alias("_rare")))
    return scored.join(rare, "row", "left").select("doc_id", "lang", (F.col("cost") + F.coalesce("_rare", F.lit(0.0))).alias("cost"), "size")


class HeldModel:
    """The whole model in sorted arrays, to score words without a join."""

    def __init__(self, parts: DataFrame, contexts: DataFrame) -> None:
        self.parts = self._levels(parts.select("n", "gram", "part"))
        self.rests = self._levels(contexts.select("n", "context", "rest"))

    @staticmethod
    def _levels(rows: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        length, keys, values = (column.to_numpy() for column in rows.toArrow().columns)
        levels = []
        for n in range(1, ORDER + 1):
            own = np.flatnonzero(length == n)
            own = own[np.argsort(keys[own])]
            levels.append((keys[own].astype(np.uint64), values[own]))
        return levels

    @staticmethod
    def _values(level: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, absent: float) -> np.ndarray:
        keys, values = level
        if not len(keys):
            return np.full(len(wanted), absent)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], absent)

    def word_costs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Minus the log probability of each word, given by its first and past-the-end byte."""
        keys, lengths, word = spelled(data, starts, ends)
        costs = np.zeros(len(keys))
        for length in range(2, ORDER + 1):
            own = lengths == length
            grams, back = np.unique(keys[own], return_inverse=True)
            chance = np.full(len(grams), 1 / 256)
            for n in range(1, length + 1):
                end = grams & np.uint64((1 << 8 * n) - 1)
                chance = self._values(self.parts[n - 1], end, 0.0) + self._values(self.rests[n - 1], end >> np.uint64(8), 1.0) * chance
            costs[own] = -np.log(chance)[back]
        return np.bincount(word, weights=costs, minlength=len(starts))


def text_costs_in_place(docs: DataFrame, model: HeldModel) -> DataFrame:
    """What ``text_costs`` gives, without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                hashes, starts, ends, first = words(data, offsets, _GAPS, _SAME)
                _, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                cost = shared.value.word_costs(data, starts[at], ends[at])[back]
                total, size = np.concatenate([[0.0], np.cumsum(cost)]), np.concatenate([[0], np.cumsum(ends - starts + 1)])
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], pa.array(np.diff(total[first])), pa.array(np.diff(size[first]))],
                                                 names=["doc_id", "lang", "cost", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("lang").cast("string"), "text").mapInArrow(score, f"doc_id {kind}, lang string, cost double, size long")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity and decision for every row of ``docs``.

    Trusted text is that of the documents with quality 1 and not toxic in ``labels``.
    Returns doc_id, lang, perplexity (per byte), threshold (of its language; a
    language without trusted documents, or NULL, has that of all together) and
    kept.  A text that is NULL, empty or blank has no perplexity and is not
    kept.  Without trusted documents there is nothing to go by: perplexity and threshold
    are NULL and every text with words is kept.  Repeated rows are judged
    alike.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"), "lang")
    trusted = (labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
               .withColumn("_held", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == 0))
    # Labels grow with the documents, so they are never broadcast.
    counted = count_ngrams(docs.join(trusted.where("NOT _held").hint("shuffle_hash"), "doc_id", "left_semi"))
    parts, contexts = probabilities(materialize(counted, "trusted-n-grams"))
    if parts.count() <= HELD_NGRAMS:
        scored = text_costs_in_place(docs, HeldModel(parts, contexts))
    else:
        scored = text_costs(docs, materialize(word_costs(materialize(distinct_words(docs), "distinct-words"), parts, contexts), "word-costs"))
    scored = materialize(scored, "text-costs")
    known = scored.join(trusted, "doc_id").where("size > 0")
    usual = known.agg((F.sum("cost") / F.sum("size")).alias("_usual"))
    # Stored tables have a known size, so those of a row per language are broadcast while they are small.
    by_language = materialize(known.groupBy("lang").agg((F.sum("cost") / F.sum("size")).alias("_own")), "usual-costs")
    even = lambda rows: (rows.join(by_language, "lang", "left").crossJoin(F.broadcast(usual))  # usual is one row
                         .withColumn("_cost", (F.col("cost") + PRIOR_BYTES * F.coalesce("_own", "_usual")) / (F.col("size") + PRIOR_BYTES)))
    limit = lambda cost: F.percentile_approx(cost, F.lit(QUANTILE), F.lit(10_000))
    unseen = F.when(F.col("_held"), F.col("_cost"))
    limits = materialize(even(known).groupBy("lang").agg(limit(unseen).alias("_limit")), "limits")
    overall = even(known).agg(F.coalesce(limit(unseen), limit(F.col("_cost"))).alias("_overall"))
    cost, most = F.col("_cost"), F.coalesce("_limit", "_overall")
    return (even(scored).join(limits, "lang", "left").crossJoin(F.broadcast(overall))
            .select("doc_id", "lang", F.when(F.col("size") > 0, F.exp(cost)).alias("perplexity"), F.exp(most).alias("threshold"),
                    ((F.col("size") > 0) & F.coalesce(cost <= most, F.lit(True))).alias("kept")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns; rows without doc_id stay."""
    rejected = judge(docs, labels).where("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """``judge`` over the whole of ``{root}/documents.parquet`` with ``labels.parquet``."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
