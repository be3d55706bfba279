"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a run of characters other than the space and the five ASCII control
characters from tab to carriage return.  All of these are single bytes in
UTF-8, so words are found and hashed on the raw bytes, without Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = 1 << 64


class Texts(NamedTuple):
    """The UTF-8 bytes of consecutive texts; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte span, text number and 64-bit hash of each word, in order."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches so that each part holds about two megabytes of text.

    A longer text stands alone in its part; texts are never cut.  Null counts
    as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
            yield (batch.slice(first, last - first),
                   Texts(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]))
            first = last


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    inverse = pow(_BASE, -1, _WORD)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def prefix_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums S and inverse powers R so that (S[e] - S[s]) * R[s] hashes the symbols s to e wherever they stand.

    Only for short runs: long ones of two symbols can be built to have equal sums.
    """
    size = 1 << max(21, int(len(hashes) + 1).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return sums, inverse


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each non-empty run data[start:end], from its bytes in groups of eight and their places in the run."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    groups = (end - start + 7) // 8
    first = np.cumsum(groups) - groups
    group = np.arange(groups.sum()) - np.repeat(first, groups)
    at = np.repeat(start, groups) + 8 * group
    unused = np.maximum(8 - (np.repeat(end, groups) - at), 0).astype(np.uint64)
    values = eight[at] << (unused * np.uint64(8))
    keys = mix(np.arange(1, int(groups.max(initial=0)) + 1, dtype=np.uint64))
    sums = np.add.reduceat(mix(mix(values) ^ keys[group]), first) if len(start) else np.zeros(0, np.uint64)
    return mix(sums + (end - start).astype(np.uint64))


def find_words(texts: Texts, lower: bool = False) -> Words:
    """All words of the texts; with lower=True, A-Z hash like a-z."""
    data, bounds = texts
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    solid = np.ones(256, bool)
    solid[list(SPACES)] = False
    inside = solid[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, np.searchsorted(bounds, start, "right") - 1, run_hashes(data, start, end))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive hashes."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for k in range(length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k:k + count]
    return mix(out)
