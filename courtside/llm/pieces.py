"""Encode texts to the ids of a SentencePiece BPE model, and decode them.

A token sequence is the model's own encoding exactly when every two neighbours
are the encoding of their joined text.  So a Viterbi pass over the characters
finds, for each end position, the one last piece that fits the best path
before it.  Paths only reach back by the longest piece: once all of them meet
in one boundary, the ids before it are final and are released.  Memory stays
bounded for texts of any length.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces, and before the first word
_RUNS = re.compile(" *[^ ]+| +")  # no piece has a space after another character
KEPT_LENGTH, KEPT_RUNS = 48, 600_000  # runs up to this length, and so many of them, are remembered
WINDOW = 256  # characters between two looks for a boundary that all paths share


class Pieces:
    """The vocabulary: scores for merging and ids, and the bytes of each id."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == "text"}
        self.scores = {p: score for p, score, kind in pieces if kind == "text"}
        self.byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == "byte"}
        self.bytes = [p.replace(SPACE, " ").encode() if kind == "text" else b"" for p, _, kind in pieces]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.longest = max(map(len, self.ids), default=1)
        self.fits: dict[tuple[str, str], bool] = {}
        self.inside = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.runs: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.grown: dict[str, tuple | None] = {}  # pieces and single characters only

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a ``.model`` file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        kind = lambda i: "byte" if model.is_byte(i) else "none" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "text"
        return cls([(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())])

    def growth(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds ``piece`` from characters; None if it ends in other pieces.

        Merging joins the neighbours with the best score, leftmost first.  Per
        step: its cost (the score below zero); the first and the last part before and after each.
        """
        if piece not in self.grown:
            parts, costs = list(piece), []
            firsts, lasts = [parts[0]], [parts[-1]]
            while options := [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
                cost, k = min(options)
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
                costs.append(cost)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.grown[piece] = (costs, firsts, lasts) if len(parts) == 1 else None
        return self.grown[piece]

    def neighbours(self, left: str, right: str) -> bool:
        """Whether merging the joined text leaves ``left`` and ``right`` as they are.

        Both grow side by side, the cheaper step first; they stay apart unless
        a merge across the border is cheaper than the next step of either.
        """
        key = (left, right)
        if (fits := self.fits.get(key)) is None:
            one, two, i, j = self.growth(left), self.growth(right), 0, 0
            fits = one is not None and two is not None
            while fits:
                across = self.scores.get(one[2][i] + two[1][j])
                next_one = one[0][i] if i < len(one[0]) else math.inf
                next_two = two[0][j] if j < len(two[0]) else math.inf
                if across is not None and -across < next_one and -across <= next_two:
                    fits = False
                elif next_one == next_two == math.inf:
                    break
                elif next_one <= next_two:
                    i += 1
                else:
                    j += 1
            if len(self.fits) >= KEPT_RUNS:
                self.fits.clear()
            self.fits[key] = fits
        return fits

    def coded(self, piece: str) -> bytes:
        """The piece's id, or those of its UTF-8 bytes, as 32-bit integers."""
        own = self.ids.get(piece)
        return b"".join(i.to_bytes(4, "little") for i in ([self.byte_ids[b] for b in piece.encode()] if own is None else [own]))

    def stream(self, text: str) -> Iterator[bytes]:
        """Release the ids of ``text`` as soon as no later character can change them."""
        ids, fits, longest, size = self.ids, self.fits, self.longest, len(text)
        done, last = 0, [""]  # last[i]: the piece that ends at character done + i of the best path
        for end in range(1, size + 1):
            found = None
            for start in range(end - 1, max(end - longest, done) - 1 if end > longest else done - 1, -1):
                piece = text[start:end]
                if start < end - 1 and piece not in ids:
                    continue
                before = last[start - done]
                if before:
                    fit = fits.get((before, piece))
                    if self.neighbours(before, piece) if fit is None else fit:
                        found = piece
                        break
                elif before is not None and self.growth(piece):
                    found = piece
                    break
            last.append(found)
            if end == size or end % WINDOW == 0:
                ends = {end} if end == size else {i for i in range(max(end - longest + 1, done), end + 1) if last[i - done] is not None}
                while len(ends) > 1:
                    at = max(ends)
                    ends.remove(at)
                    ends.add(at - len(last[at - done]))
                at = boundary = ends.pop()
                path = []
                while at > done:
                    path.append(last[at - done])
                    at -= len(path[-1])
                yield b"".join(map(self.coded, reversed(path)))
                last, done = last[boundary - done :], boundary

    def run_ids(self, run: str) -> bytes:
        """Ids of a run, cut where no piece holds the two characters at the border."""
        ids, start = [], 0
        for end in range(1, len(run) + 1):
            if end == len(run) or run[end - 1 : end + 1] not in self.inside:
                part = run[start:end]
                if (own := self.parts.get(part)) is None:
                    own = b"".join(self.stream(part))
                    self.keep(self.parts, part, own)
                ids.append(own)
                start = end
        return b"".join(ids)

    @staticmethod
    def keep(known: dict[str, bytes], text: str, ids: bytes) -> None:
        """Remember the ids of a short text; start afresh when enough are held."""
        if len(text) <= KEPT_LENGTH:
            if len(known) >= KEPT_RUNS:
                known.clear()
            known[text] = ids

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as 32-bit integers; equal short runs are worked out once."""
        out, runs = [], self.runs
        for run in _RUNS.findall(" " + text.replace(SPACE, " ")) if text else ():
            ids = runs.get(run)
            if ids is None:
                ids = self.run_ids(run.replace(" ", SPACE))
                self.keep(runs, run, ids)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the space before its first word."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every row's whole text and decode it again.

    Returns doc_id, ids, n_ids and restored: whether the decoded ids give the
    text back.  That holds for every text without the character U+2581, which
    the model's format reads as a space.  A NULL text has NULL in all three; an
    empty one has no ids.  The columns in ``keep`` follow, others are ignored;
    repeated rows are encoded like others, and rows stay in their order.
    """
    pieces = Pieces.load(model_file)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # as large as the model file, whatever the data

    def encode(batches):
        vocabulary = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids, ends, restored = [], [0], []
                for text in part["text"].to_pylist():
                    coded = vocabulary.encode(text or "")
                    ids.append(coded)
                    ends.append(ends[-1] + len(coded) // 4)
                    same = vocabulary.decode(np.frombuffer(coded, dtype="<i4").tolist()) == text
                    restored.append(None if text is None else same)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                none = part["text"].is_null()
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=none)
                counts = pa.array(np.diff(ends).astype(np.int32), mask=none.to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, counts, pa.array(restored, pa.bool_()), *(part[c] for c in keep)],
                                                 names=["doc_id", "ids", "n_ids", "restored", *keep])

    kind = docs.schema["doc_id"].dataType.simpleString()
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select("doc_id", F.col("text").cast("string"), *keep).mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_ids int, restored boolean{kept}")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """``encode_texts`` over the whole of ``{root}/documents.parquet``."""
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"), default_model())
