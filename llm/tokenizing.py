"""Fast exact encoding of whole Arrow batches with the tokenizers library.

Byte-level and word-end BPE tokenizers encode each pre-token by itself, and
running text repeats its words.  So a batch is cut where pre-tokens always
end (before a space that a visible character follows, and between a letter
or digit and ASCII punctuation), each distinct piece is encoded once, and
the ids are put together again with numpy.  The ids equal those of encoding
each whole text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from llm.word_hashes import groups, text_bytes

#: Texts are encoded in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2 << 20
#: A worker remembers the ids of at most this many distinct pieces.
REMEMBERED = 1_500_000
#: Distinct pieces are encoded this many at a time, as one running text.
JOINED = 256

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), 0x7B, 0x7D, 0x7E]] = True  # not |, which special tokens hold
_ALPHANUMERIC = np.zeros(256, dtype=bool)
_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# First bytes of characters that are never white space: ASCII graphic characters, and
# lead bytes other than C2, E1, E2 and E3, under which Unicode keeps its spaces.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as fh:
        return fh.read()


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[:-2] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    letter = _ALPHANUMERIC[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:-1] |= letter[:-1] & _PUNCTUATION[data[1:]]
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def _flat(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint32)


class PieceMemory:
    """Encodes Arrow string arrays piece by piece; keeps the ids of pieces seen before.

    Subclasses say where texts are cut and how new pieces are encoded.
    """

    def __init__(self):
        self._forget()

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First bytes of the pieces that texts are cut into."""
        raise NotImplementedError

    def _encode_pieces(self, pieces: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Parts of ``pieces`` in any order, with their ids end to end and the number of ids of each."""
        raise NotImplementedError

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.empty(0, dtype=np.uint32)
        self._lengths = np.empty(0, dtype=np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        for own, ids, lengths in self._encode_pieces(pieces):
            self._pieces = pa.concat_arrays([self._pieces, own])
            self._ids = np.concatenate([self._ids, ids])
            self._lengths = np.concatenate([self._lengths, lengths])

    def _encode_group(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._starts(data, offsets)
        if not len(starts):
            return np.empty(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        if len(self._pieces) > REMEMBERED:
            self._forget()
        known = pc.index_in(coded.dictionary, value_set=self._pieces)
        places = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        if known.null_count:
            new, before = coded.dictionary.filter(known.is_null()), len(self._pieces)
            self._learn(new)
            places[places < 0] = pc.index_in(new, value_set=self._pieces[before:]).to_numpy() + before
        codes = places[coded.indices.to_numpy()]
        firsts = np.cumsum(self._lengths) - self._lengths
        counts = self._lengths[codes]
        before = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(before[-1]) + np.repeat(firsts[codes] - before[:-1], counts)
        return self._ids[at], before[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[np.ndarray]:
        """The ids of each text (null: empty), with the end id if given, as unsigned 32-bit integers."""
        data, offsets = text_bytes(texts)
        end = np.array([] if end_id is None else [end_id], dtype=np.uint32)
        for a, b in groups(offsets, GROUP_BYTES):
            ids, before = self._encode_group(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            for first, last in zip(before[:-1], before[1:]):
                yield np.concatenate([ids[first:last], end])


class Encoder(PieceMemory):
    """Encodes with a tokenizer of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _piece_starts(data, offsets)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that each begin with a space, read as one running text."""
        data, offsets = text_bytes(pieces)
        ends = np.cumsum(pc.utf8_length(pieces).to_numpy())
        ids, owners = [], []
        for a in range(0, len(pieces), JOINED):
            b = min(a + JOINED, len(pieces))
            code = self._tokenizer.encode(data[offsets[a] : offsets[b]].tobytes().decode(), add_special_tokens=False)
            first = ends[a - 1] if a else 0
            begins = np.array([start for start, _ in code.offsets], dtype=np.int64) + first
            ids.append(np.array(code.ids, dtype=np.uint32))
            owners.append(np.searchsorted(ends, begins, side="right"))
        return _flat(ids), np.bincount(_flat(owners).astype(np.int64), minlength=len(pieces))

    def _encode_apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(c.ids, dtype=np.uint32) for c in self._tokenizer.encode_batch(pieces.to_pylist(), add_special_tokens=False)]
        return _flat(ids), np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))

    def _encode_pieces(self, pieces: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        data, offsets = text_bytes(pieces)
        joined = np.diff(offsets) > 1
        at = offsets[:-1][joined]
        joined[joined] = (data[at] == 0x20) & _VISIBLE[data[at + 1]]
        for part, encode in ((joined, self._encode_joined), (~joined, self._encode_apart)):
            if part.any():
                own = pieces.filter(pa.array(part))
                yield own, *encode(own)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """The worker's encoder of a tokenizer, kept between tasks."""
    return Encoder(tokenizer_json)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")
    offsets = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())
