"""Hashes of words and word shingles over whole Arrow batches.

Tasks read texts as Arrow string arrays, whose bytes lie end to end in one
buffer.  Words are found and hashed there with numpy, so no Python object
is made per word.  A word is a run of bytes other than the ASCII white
space characters 0x20 and 0x09-0x0D, which is also right for UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array end to end, and each text's start (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts, given by their starts, into ranges of about ``size`` bytes."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word ends where its text ends
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each non-empty byte range; ranges are ascending and don't overlap."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum()))
    place = at - np.repeat(firsts, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(values * powers[place], firsts) + lengths.astype(np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; by sorting, which is faster here than numpy's hash table."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z folded to a-z."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (A-Z folded to a-z), and the number of words before each text."""
    starts, ends, before = word_bounds(data, offsets)
    return hash_spans(fold_case(data) if lower else data, starts, ends), before


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has an empty set.
    """
    data, offsets = text_bytes(texts)
    for a, b in groups(offsets):
        own = offsets[a : b + 1] - offsets[a]
        hashes, before = word_hashes(data[offsets[a] : offsets[b]], own)
        rolled = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
        for k in range(size):
            rolled = rolled * _BASE + hashes[k : k + len(rolled)]
        rolled = mix(rolled)
        for first, last in zip(before[:-1], before[1:]):
            if last - first >= size:
                yield distinct(rolled[first : last - size + 1])
            elif last > first:
                short = np.array([last - first], dtype=np.uint64)
                for k in range(first, last):
                    short = short * _BASE + hashes[k : k + 1]
                yield mix(short)
            else:
                yield np.empty(0, dtype=np.uint64)
