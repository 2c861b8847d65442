"""Words, word hashes and shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A``-``Z`` count as lower case, other letters are
left alone.  Texts are hashed a block at a time so that memory stays flat
whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts; text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray
    rows: slice  # the texts' rows in the column they came from


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes together."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, until
        row = until


def split_words(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text of the column, block by block, in order."""
    raw, offsets = text_bytes(column)
    for low, high in blocks(offsets, limit):
        data = _LOWER[raw[offsets[low]:offsets[high]]]
        bounds = offsets[low:high + 1] - offsets[low]
        inside = ~_IS_SPACE[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = bounds[(bounds > 0) & (bounds < len(data))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(data, start, end, np.searchsorted(start, bounds), slice(low, high))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    steps = np.full(size, _BASE, dtype=np.uint64)
    back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of values: a polynomial in them, mixed."""
    size = 1 << max(18, int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.multiply(values, up[:len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[end] - sums[start]) * down[start])


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    return hash_runs(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end)


def shingle_sets(words: Words, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    hashes = hash_words(words)
    count = max(0, len(hashes) - width + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        runs += hashes[k:k + count] * _STEPS[k]
    runs = mix(runs)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= width:
            yield np.unique(runs[low:high - width + 1])
        elif high > low:
            short = (hashes[low:high] * _STEPS[:high - low]).sum(dtype=np.uint64) + np.uint64(high - low)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.zeros(0, np.uint64)
