"""Hashed words and word n-grams of a whole Arrow text column.

The words of a text are its runs of characters other than space and
``\\x09``-``\\x0D``, with A-Z in lower case.  Words are hashed to 64 bits straight
from the column's UTF-8 buffer, many texts at a time, so that no Python object
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20  # texts are hashed in blocks of about this size, to stay in cache

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> _SHIFT)) * _B
    values = (values ^ (values >> _SHIFT)) * _B
    return values ^ (values >> _SHIFT)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into blocks of whole texts: (first row, bytes, offsets)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE,
          letters: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words of one block of texts.

    ``gaps`` tells for each byte whether it parts words, ``letters`` as which
    byte it counts.

    Returns each word's hash, its first and past-the-end byte in ``data``, and,
    per text, the index of its first word (one more entry closes the last text).
    """
    size = len(data)
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64)
    padded = np.zeros(size + 8, dtype=np.uint8)
    padded[:size] = letters[data]
    solid = ~gaps[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < size)]
    begins[inner] = solid[inner]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:]
    finishes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    eights = np.ndarray(size + 1, dtype="<u8", buffer=padded.data, strides=(1,))
    length = ends - starts
    hashes = length.astype(np.uint64) * _A
    left, at, rows = length, starts, None
    while len(left):
        cut = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        part = (eights[at] << cut) >> cut
        if rows is None:
            hashes = mix(hashes ^ part)
            rows = np.flatnonzero(left > 8)
        else:
            hashes[rows] = mix(hashes[rows] * _A ^ part)
            rows = rows[left > 8]
        more = left > 8
        left, at = left[more] - 8, at[more] + 8
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of n neighbouring words; the caller skips runs across texts."""
    count = max(len(hashes) - n + 1, 0)
    out = np.full(count, np.uint64(n), dtype=np.uint64)
    for k in range(n):
        out = out * _A + hashes[k : k + count]
        out ^= out >> _SHIFT
    return mix(out)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-word shingles as ascending hashes.

    A text with fewer than n words has its whole word sequence as its only
    shingle; one without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        hashes, _, _, first = words(data, offsets)
        grams = ngrams(hashes, n)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                own = np.sort(grams[a : b - n + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                yield ngrams(hashes[a:b], b - a) if b > a else hashes[:0]


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of each run of rows with equal integer ``keys`` in sorted batches."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        own = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if held:
            own = {name: np.concatenate([held[name], own[name]]) for name in own}
        change = np.zeros(len(own[keys[0]]) - 1, dtype=bool)
        for key in keys:
            change |= own[key][1:] != own[key][:-1]
        starts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for a, b in zip(starts, starts[1:]):
            yield {name: column[a:b] for name, column in own.items()}
        held = {name: column[starts[-1] :] for name, column in own.items()}
    if held:
        yield held
