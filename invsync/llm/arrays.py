"""Word hashes of whole Arrow text columns, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Bytes of the same column are handled together, so
the cost per word is a few array operations, not a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a single longer text is handled alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: One random 64-bit value for each byte, the same in every process.
_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and low bits of them look random."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    bases = (_BASE, pow(_BASE, -1, 2**64))
    both = []
    for base in bases:
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors))
    return both[0], both[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; nulls count as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``most`` bytes each."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where the words of each text start (one entry more than texts)."""
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of 64-bit values, the same wherever the run stands."""
    size = 1 << int(len(values)).bit_length()
    powers, inverse = _powers(max(size, CHUNK_BYTES))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return run_hashes(_VALUES[_LOWER[data]], starts, ends)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, sorted; a shorter text is one shingle."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(words) - size + 1)
    joined = np.zeros(count, np.uint64)
    for place, factor in enumerate(factors):
        joined += words[place : place + count] * factor
    joined = mix(joined)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        length = last - first
        if length >= size:
            yield np.unique(joined[first : last - size + 1])
        elif length:
            yield mix((words[first:last] * factors[:length]).sum(keepdims=True) + np.uint64(length))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The distinct word shingles of every text of a column, in order."""
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, bounds = word_spans(part, own)
        yield from shingle_hashes(word_hashes(part, starts, ends), bounds, size)
