"""Find the fixed phrases (collocations) of each language.

Phrases that are frequent enough are found in two steps.  First, Misra-Gries
summaries, one per hash partition, pass over the phrases of one, two, and then
three to five words.  Their capacity exceeds the partition's mass divided by
the threshold, so no frequent phrase is lost; a few rare ones may stay.  What
survives becomes a bit filter of fixed size: longer phrases are looked at only where
all their parts survived.  Then a last pass counts the survivors exactly, by text.

The filter takes 8 MB whatever the input.  When very many phrases are frequent
it lets more rare ones pass, which costs shuffle but changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.ngrams import ngrams, text_blocks, words
from courtside.session import materialize

LEAST, LONGEST, BEST = 100, 5, 2000  # occurrences and words of a phrase; phrases reported per language
PASSES = ((1,), (2,), tuple(range(3, LONGEST + 1)))
PART_BITS, SLOT_BITS = 14, 26  # hash partitions; filter slots, the leading bits of a hash
ROOM = 1 << 20  # counters that a summary starts with
FLUSH = 1 << 22  # phrases that a task counts before it hands them on

_STOPS = np.zeros(256, dtype=bool)
_STOPS[[*b".,;:!?", *range(10, 14)]] = True
_GAPS = _STOPS.copy()
_GAPS[[9, 32]] = True


class Summary:
    """Misra-Gries counters: a key counted ``threshold`` times or more always survives.

    ``room`` counters are enough for a mass below ``room * threshold``; for more,
    the summary grows rather than lose a key.
    """

    def __init__(self, threshold: int, room: int = ROOM) -> None:
        self.threshold, self.room, self.cut = threshold, room, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge counted keys, such as another summary's, into this one."""
        self.keys, self.counts = _summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        while len(self.keys) > self.room:
            surplus = len(self.keys) - self.room - 1
            least = int(np.partition(self.counts, surplus)[surplus])
            if self.cut + least >= self.threshold:  # the mass needs more counters
                self.room *= 2
                continue
            self.cut += least
            stay = self.counts > least
            self.keys, self.counts = self.keys[stay], self.counts[stay] - least

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.cut >= self.threshold]


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _passes(survived: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - SLOT_BITS)
    return (survived[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


class _Block:
    """The words of some texts, with the places where phrases may stand."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> None:
        self.data = data
        hashes, self.starts, self.ends, self.first = words(data, offsets, _GAPS)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hashes = hashes + languages[self.text]
        # Both grow along the block, so two words with one sum share text and piece.
        self.piece = np.cumsum(_STOPS[data])[self.starts] + self.text if len(data) else self.text

    def phrases(self, n: int, survived: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the n-word phrases whose parts all survived."""
        count = max(len(self.hashes) - n + 1, 0)
        fits = self.piece[:count] == self.piece[n - 1 :]
        if n > 1 and survived is not None:
            part = min(n - 1, 2)
            dead = np.cumsum(np.concatenate(([0], ~_passes(survived, ngrams(self.hashes, part)))))
            fits &= dead[n - part + 1 :][:count] == dead[:count]
        places = np.flatnonzero(fits)
        return places, ngrams(self.hashes, n)[places]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, _Block]]:
    languages = batch["key"].to_numpy(zero_copy_only=False).view(np.uint64)
    for row, data, offsets in text_blocks(batch["text"]):
        yield row, _Block(data, offsets, languages[row : row + len(offsets) - 1])


def _count(lengths: tuple[int, ...], survived: Callable[[], np.ndarray | None]) -> Callable:
    """Make the task that counts the hashed phrases of these lengths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, filter_ = [], 0, survived()
        for batch in batches:
            for _, block in _blocks(batch):
                for n in lengths:
                    held.append(block.phrases(n, filter_)[1])
                    size += len(held[-1])
                if size >= FLUSH:
                    yield from _counted(held)
                    held, size = [], 0
        if held:
            yield from _counted(held)
    return run


def _counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys, counts = _summed(np.concatenate(held))
    for a in range(0, len(keys), 100_000):
        own = keys[a : a + 100_000]
        yield pa.RecordBatch.from_pydict({"part": (own >> np.uint64(64 - PART_BITS)).astype(np.int32), "key": own.view(np.int64),
                                          "count": counts[a : a + 100_000].astype(np.int32)})


def _summarise(threshold: int) -> Callable:
    """Make the task that keeps a summary of its hash partitions and hands on their parts of the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, held, size = Summary(threshold), [], 0
        for batch in batches:
            held.append((batch["key"].to_numpy().view(np.uint64), batch["count"].to_numpy().astype(np.int64)))
            size += batch.num_rows
            if size >= ROOM:
                summary.add(*(np.concatenate(c) for c in zip(*held)))
                held, size = [], 0
        if held:
            summary.add(*(np.concatenate(c) for c in zip(*held)))
        slots = np.unique(summary.survivors() >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        width = 1 << (SLOT_BITS - PART_BITS)
        for part in np.unique(slots // width).tolist():
            bits = np.zeros(width, dtype=bool)
            bits[slots[slots // width == part] % width] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})
    return run


def _exact(survived: Callable[[], np.ndarray]) -> Callable:
    """Make the task that counts surviving phrases by text, and all words as the phrase of no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, total = batch["lang"].to_pylist(), Counter()
            for row, block in _blocks(batch):
                raw = block.data.tobytes().lower()  # A-Z only
                for text, count in enumerate(np.diff(block.first).tolist()):
                    total[languages[row + text]] += count
                for n in range(1, LONGEST + 1):
                    places, hashes = block.phrases(n, survived())
                    stay = _passes(survived(), hashes)
                    _, at, counts = np.unique(hashes[stay], return_index=True, return_counts=True)
                    at = places[stay][at]
                    texts = [b" ".join(raw[a:b].split()) for a, b in zip(block.starts[at].tolist(), block.ends[at + n - 1].tolist())]
                    yield _phrases([languages[row + t] for t in block.text[at].tolist()], n, texts, counts)
            yield _phrases(list(total), 0, [b""] * len(total), list(total.values()))
    return run


def _phrases(languages: list[str], n: int, texts: list[bytes], counts: np.ndarray | list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "lang": pa.array(languages, pa.string()), "words": pa.array(np.full(len(texts), n, np.int32)),
        "phrase": pa.array(texts, pa.binary()).cast(pa.string()), "count": pa.array(counts, pa.int64())})


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Count every phrase of one to five words that occurs ``least`` times or more in its language.

    Returns lang, words, phrase and count; the row with 0 words counts all
    words of the language.  Stored as it is made.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    rows = rows.select("lang", F.xxhash64("lang").alias("key"), "text")
    bits = np.zeros(1 << (SLOT_BITS - 3), dtype=np.uint8)
    size = len(bits) >> PART_BITS
    for lengths in PASSES:
        shared = context.broadcast(bits)
        counted = rows.select("key", "text").mapInArrow(_count(lengths, lambda b=shared: b.value), "part int, key long, count int")
        parts = counted.repartition("part").drop("part").mapInArrow(_summarise(least), "part int, bits binary").collect()
        bits = bits.copy()
        for part, own in parts:  # at most one row per hash partition, 8 MB in all
            bits[part * size : (part + 1) * size] |= np.frombuffer(own, dtype=np.uint8)
        shared.destroy()
    shared = context.broadcast(bits)
    counted = rows.mapInArrow(_exact(lambda: shared.value), "lang string, words int, phrase string, count long")
    frequent = counted.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")).where(f"words = 0 OR count >= {least}")
    frequent = materialize(frequent, "phrases")
    shared.destroy()
    return frequent


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line
    ends, and those into words at spaces and tabs.  A phrase has two to five
    words within a piece and occurs ``least`` times or more (a).  Cut in two
    after any word, its parts occur l and r times; with n words in the
    language, the cut's score is floor(1000 * a * n / (l * r)).  The lowest
    score counts, of equal ones the first cut's.  A phrase within a longer one
    that occurs as often is left out.

    Returns the ``best`` phrases of each language: lang, rank, phrase, a, l, r,
    n, score; ties go to the more frequent phrase, then by the phrase's bytes.
    A NULL lang is ``und``; a NULL or empty text has no words; repeated rows
    count each time; an empty table gives no rows.
    """
    counts = frequent_phrases(docs, least)
    total = materialize(counts.where("words = 0").select("lang", F.col("count").alias("n")), "word-totals")
    counts = counts.where("words > 0")
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = (phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    # Decimals hold 38 digits, so that the products stay exact.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = (cuts.join(total, "lang").withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("lowest")).select("lang", "phrase", "lowest.*"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), "
                   "s -> array_join(slice(split(phrase, ' '), s, m), ' '))))")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark, root: str) -> DataFrame:
    """Collocations of ``{root}/documents.parquet``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
