"""Find licence texts in documents by their word bigrams.

Lines, paragraphs, and sentences within lines are compared with licence
templates after normalising both to lower-case letters and digits.  The measure is the Dice coefficient of
the two sets of word bigrams.  It bounds how far the sizes may differ, so a
passage only meets templates of about its own size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.licence_texts import TEMPLATES
from courtside.llm.ngrams import mix, ngrams, text_blocks, words

SIMILARITY = 0.8
_BYTES = np.arange(256, dtype=np.uint8)
_LETTERS = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_GAPS = (_BYTES < 128) & ~(((_LETTERS >= 97) & (_LETTERS <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)))


def bigrams(text: str) -> np.ndarray:
    """The set of a text's word bigrams as ascending hashes."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.unique(ngrams(words(data, np.array([0, len(data)]), _GAPS, _LETTERS)[0], 2))


def passage_ends(data: np.ndarray, offsets: np.ndarray, kind: str) -> np.ndarray:
    """Byte positions at which a line, a paragraph of several lines, or a sentence ends."""
    breaks = np.flatnonzero(data == 10)
    if kind == "paragraph":
        breaks = breaks[1:][np.diff(breaks) == 1] if len(breaks) else breaks
    elif kind == "sentence":
        breaks = np.union1d(breaks, np.flatnonzero(np.isin(data[:-1], list(b".!?")) & (data[1:] == 32)))
    return np.union1d(breaks, offsets[1:])


def _distinct(pairs: np.ndarray, passage: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Places of the first of each passage's equal bigrams."""
    places = np.flatnonzero(whole)
    _, first = np.unique(mix(passage[places].astype(np.uint64)) ^ pairs[places], return_index=True)
    return places[first]


class Templates:
    """Bigram sets of the templates in the order of their size."""

    def __init__(self, texts: dict[str, str | tuple[str, ...]], similarity: float):
        sets = sorted(((bigrams(text), name) for name, own in texts.items() for text in ([own] if isinstance(own, str) else own)), key=lambda x: (len(x[0]), x[1]))
        self.sets, self.names = [s for s, _ in sets], [name for _, name in sets]
        self.sizes = np.array([len(s) for s in self.sets])
        self.all = np.unique(np.concatenate(self.sets))
        self.similarity = similarity
        self.ratio = similarity / (2 - similarity)  # the smaller size over the larger, at least

    def best(self, own: np.ndarray) -> tuple[float, str] | None:
        """The most similar template within the size bounds, if similar enough."""
        low = np.searchsorted(self.sizes, self.ratio * len(own) - 1e-9)
        high = np.searchsorted(self.sizes, len(own) / self.ratio + 1e-9, side="right")
        dice = [(2 * len(np.intersect1d(own, self.sets[k], assume_unique=True)) / (len(own) + self.sizes[k]), -k) for k in range(low, high)]
        value, k = max(dice, default=(0.0, 0))
        return (float(value), self.names[-k]) if value >= self.similarity else None

    def scan(self, data: np.ndarray, offsets: np.ndarray):
        """(text, first byte, past-the-end byte, licence, similarity) for each passage of a block."""
        hashes, starts, ends, first = words(data, offsets, _GAPS, _LETTERS)
        pairs = ngrams(hashes, 2)
        near = self.all[np.minimum(np.searchsorted(self.all, pairs), len(self.all) - 1)] == pairs
        line = np.searchsorted(passage_ends(data, offsets, "line"), starts, side="right")
        licensed = set()  # lines that are a notice as a whole
        for kind in ("line", "paragraph", "sentence"):
            stops = passage_ends(data, offsets, kind)
            passage = np.searchsorted(stops, starts, side="right")
            own = _distinct(pairs, passage, passage[1:] == passage[:-1])
            counts = np.bincount(passage[own], minlength=len(stops) + 1)
            hits = np.bincount(passage[own[near[own]]], minlength=len(stops) + 1)
            # A template shares at most the hits, so too small a share of them rules a passage out.
            for k in np.flatnonzero((hits > 0) & (hits >= self.ratio * counts - 1e-9)).tolist():
                a, b = np.searchsorted(passage, [k, k + 1])
                if kind == "paragraph" and line[a] == line[b - 1]:
                    continue  # a single line, already compared
                if kind == "sentence" and (line[a] in licensed or (a == 0 or line[a - 1] != line[a]) and (b == len(line) or line[b] != line[a])):
                    continue  # the line has been found, or is just this sentence
                if found := self.best(np.unique(pairs[a : b - 1])):
                    if kind == "line":
                        licensed.add(line[a])
                    text = int(np.searchsorted(first, a, side="right")) - 1
                    yield text, int(starts[a] - offsets[text]), int(ends[b - 1] - offsets[text]), found[1], found[0]


def find_licences(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """Every line or paragraph, and every sentence in another line, that is close to a licence template.

    Returns doc_id, licence, similarity, and start_byte and end_byte of the
    passage in the UTF-8 text.  Of equally similar templates the smaller one
    counts, then the first by name.  NULL and empty texts have no licence.
    Repeated rows give repeated results; other columns are ignored.
    """
    known = Templates(templates, similarity)

    def scan(batches):
        for batch in batches:
            ids, rows = batch["doc_id"], []
            for row, data, offsets in text_blocks(batch["text"]):
                rows += [(row + text, *rest) for text, *rest in known.scan(data, offsets)]
            if rows:
                at, start, end, licence, value = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), pa.array(licence), pa.array(value), pa.array(start), pa.array(end)],
                                                 names=["doc_id", "licence", "similarity", "start_byte", "end_byte"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {kind}, licence string, similarity double, start_byte long, end_byte long")


def licences_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """``find_licences`` over the whole of ``{root}/documents.parquet``."""
    return find_licences(spark.read.parquet(f"{root}/documents.parquet"))
