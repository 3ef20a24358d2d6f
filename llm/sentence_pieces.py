"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are laid end to end and their suffixes sorted.
Binary search finds every piece's range of occurrences there, which gives all
edges (from byte, to byte, piece) of all words at once.  The edges are sorted
by position and relaxed: from each word start on, an edge extends the encoding
that ends where it begins.

The model is a byte-pair one, whose encoding is not the best-scoring path but
what its merges lead to.  A sequence is that encoding exactly if each two
neighbouring pieces are the encoding of their joined text, so an edge is
relaxed only if it goes with the piece before it, and each position is
reached by one edge at most.  Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from llm.tables import corpus_table, ship
from llm.tokenizing import PieceMemory
from llm.word_hashes import distinct, text_bytes

MODEL = "piece_bpe_32k.model"
#: Distinct words are matched in groups of about this many bytes.
MATCHED_BYTES = 1 << 19
#: Rows sent from a worker at a time.
BATCH_ROWS = 1000
_SPACE = "▁"
_SEPARATOR = 0xFF  # in no UTF-8 text


class Vocabulary:
    """Pieces of a byte-pair model with byte fallback, in merge order; spaces are written as spaces."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.texts = {i: sp.id_to_piece(i).replace(_SPACE, " ") for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        order = sorted(self.texts, key=lambda i: -sp.get_score(i))
        self.ranks = {self.texts[i]: rank for rank, i in enumerate(order)}
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.size = len(ids)

    def merges(self, text: str) -> tuple[list[tuple[str, str]], list[int]]:
        """Steps of encoding a text: join the neighbours that make up the earliest piece, again and again.

        Gives the first and last part before each step and after the last one,
        and the rank of the piece that each step makes.
        """
        parts, edges, ranks = list(text), [], []
        while True:
            edges.append((parts[0], parts[-1]))
            if len(parts) == 1:
                return edges, ranks
            rank, k = min((self.ranks.get(a + b, self.size), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.size:
                return edges, ranks
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            ranks.append(rank)


class Neighbours:
    """Tells whether two pieces stay apart when their joined text is encoded.

    Either side takes the steps it takes alone, until a step joins the parts
    that meet between them.  The earliest piece is made first, and of equal
    ones the left one, so the steps of both sides can be played side by side,
    for many pairs at once.
    """

    def __init__(self, vocabulary: Vocabulary, steps: dict[int, tuple]):
        self._never = vocabulary.size
        parts = {t for edges, _ in steps.values() for pair in edges for t in pair}
        number = {t: n for n, t in enumerate(sorted(parts))}
        width = max(len(edges) for edges, _ in steps.values())
        self._rank = np.full((vocabulary.size, width), self._never)
        self._first = np.zeros((vocabulary.size, width), dtype=np.int64)
        self._last = np.zeros((vocabulary.size, width), dtype=np.int64)
        for i, (edges, ranks) in steps.items():
            self._rank[i, : len(ranks)] = ranks
            self._first[i, : len(edges)] = [number[a] for a, _ in edges]
            self._last[i, : len(edges)] = [number[b] for _, b in edges]
        self._parts = len(number)
        joins = sorted(
            (number[t[:k]] * self._parts + number[t[k:]], rank)
            for t, rank in vocabulary.ranks.items()
            for k in range(1, len(t))
            if t[:k] in number and t[k:] in number
        )
        self._joins, self._join_ranks = np.array(joins, dtype=np.int64).reshape(-1, 2).T.copy()

    def stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        apart = np.ones(len(before), dtype=bool)
        open_, i, j = np.arange(len(before)), np.zeros(len(before), dtype=np.int64), np.zeros(len(before), dtype=np.int64)
        while len(open_) and len(self._joins):
            a, b = before[open_], after[open_]
            meeting = self._last[a, i] * self._parts + self._first[b, j]
            at = np.minimum(np.searchsorted(self._joins, meeting), len(self._joins) - 1)
            join = np.where(self._joins[at] == meeting, self._join_ranks[at], self._never)
            left, right = self._rank[a, i], self._rank[b, j]
            joined = (join < left) & (join <= right)
            apart[open_[joined]] = False
            going = ~joined & (np.minimum(left, right) < self._never)
            step_left = left <= right
            open_, i, j = open_[going], (i + step_left)[going], (j + ~step_left)[going]
        return apart


class SuffixEncoder(PieceMemory):
    """Encodes texts in which each word begins with its space."""

    def __init__(self, model: bytes):
        super().__init__()
        self.vocabulary = v = Vocabulary(model)
        steps = {i: v.merges(t) for i, t in v.texts.items()}
        steps = {i: s for i, s in steps.items() if s[0][-1] == (v.texts[i], v.texts[i])}
        self._neighbours = Neighbours(v, steps)
        reachable = sorted((v.texts[i].encode(), i) for i in steps)
        self._keys = np.array([t for t, _ in reachable])
        self._key_ids = np.array([i for _, i in reachable])
        self._key_lengths = np.array([len(t) for t, _ in reachable])
        self._width = int(self._key_lengths.max())
        self._single = np.array([len(t.decode()) == 1 for t, _ in reachable])
        self._pairs, self._fits = np.empty(0, dtype=np.int64), np.empty(0, dtype=bool)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, dtype=bool)
        space = data == 0x20
        cut[1:-1] = space[1:] & ~space[:-1]  # no piece holds a space after another character
        cut[offsets] = True
        cut[-1] = False
        return np.flatnonzero(cut)

    def _encode_pieces(self, pieces: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        sizes = pc.binary_length(pieces).to_numpy()
        group = np.cumsum(sizes) // MATCHED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(pieces)]
        for a, b in zip(cuts, cuts[1:]):
            own = pieces.slice(a, b - a)
            yield own, *self._match(own)

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, piece id and byte length of every occurrence of a piece, by a suffix array of ``text``."""
        padded = np.append(text, np.full(self._width, _SEPARATOR, dtype=np.uint8))
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self._width)[: len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{self._width}").reshape(-1)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        ends = np.array([k + b"\xff" * (self._width - len(k)) for k in self._keys.tolist()])
        first, last = np.searchsorted(suffixes, self._keys), np.searchsorted(suffixes, ends, side="right")
        counts = last - first
        at = np.arange(int(counts.sum())) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        start, key = order[at], np.repeat(np.arange(len(self._keys)), counts)
        covered = np.zeros(len(text), dtype=bool)
        covered[start[self._single[key]]] = True
        rest = np.flatnonzero(~covered & ((text & 0xC0) != 0x80) & (text != _SEPARATOR))
        lengths = 1 + (text[rest] >= 0xC0).astype(int) + (text[rest] >= 0xE0) + (text[rest] >= 0xF0)
        # a character outside the vocabulary is an edge without a piece
        return (
            np.concatenate([start, rest]),
            np.concatenate([self._key_ids[key], np.full(len(rest), self.vocabulary.size)]),
            np.concatenate([self._key_lengths[key], lengths]),
        )

    def _go_together(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """True where two pieces are the encoding of their joined text."""
        v = self.vocabulary
        pairs = before * (v.size + 1) + after
        free = (before == v.size) | (after == v.size)
        new = distinct(pairs[~free])
        new = new[np.searchsorted(self._pairs, new, side="right") == np.searchsorted(self._pairs, new)]
        if len(new):
            fits = self._neighbours.stay_apart(new // (v.size + 1), new % (v.size + 1))
            at = np.searchsorted(self._pairs, new)
            self._pairs, self._fits = np.insert(self._pairs, at, new), np.insert(self._fits, at, fits)
        if not len(self._pairs):
            return free
        return free | self._fits[np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)]

    def _match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(words)
        lengths = np.diff(offsets)
        text = np.insert(data, offsets[1:], _SEPARATOR)
        begins = offsets[:-1] + np.arange(len(words))
        start, piece, length = self._edges(text)
        place = start - np.repeat(begins, lengths + 1)[start]
        order = np.argsort(place, kind="stable")
        start, piece, length = start[order], piece[order], length[order]
        steps = np.searchsorted(place[order], np.arange(int(lengths.max()) + 1))

        last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, dtype=np.int64)
        for k, (a, b) in enumerate(zip(steps[:-1], steps[1:])):
            s, p, n = start[a:b], piece[a:b], length[a:b]
            if k:
                reached = last[s] >= 0
                s, p, n = s[reached], p[reached], n[reached]
                good = self._go_together(last[s], p)
                s, p, n = s[good], p[good], n[good]
            last[s + n], back[s + n] = p, n

        at, word = begins + lengths, np.arange(len(words))
        ids, owners = [], []
        while len(at):
            known = last[at] < self.vocabulary.size
            ids.append(last[at][known])
            owners.append(word[known])
            for b in range(4):  # the bytes of a character outside the vocabulary, last one first
                more = ~known & (back[at] > b)
                ids.append(self.vocabulary.bytes[text[(at - 1 - b)[more]]])
                owners.append(word[more])
            at = at - back[at]
            left = at > begins[word]
            at, word = at[left], word[left]
        ids, owners = np.concatenate(ids)[::-1], np.concatenate(owners)[::-1]
        order = np.argsort(owners, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(owners, minlength=len(words))


def read_model(file_name: str = MODEL, folder: str | None = None) -> bytes:
    """A model file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as fh:
        return fh.read()


@lru_cache(maxsize=1)
def suffix_encoder(model: bytes) -> SuffixEncoder:
    """The worker's encoder, kept between tasks."""
    return SuffixEncoder(model)


def spaced(texts: pa.Array) -> pa.Array:
    """Texts as the model reads them: a leading space, and its own space sign as a space."""
    texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), _SPACE, " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))


def decode(ids: list[np.ndarray], vocabulary: Vocabulary) -> list[str]:
    """Texts of id sequences."""
    table = {i: t.encode() for i, t in vocabulary.texts.items()}
    table |= {int(i): bytes([b]) for b, i in enumerate(vocabulary.bytes)}
    return [b"".join(map(table.get, x.tolist()))[1:].decode(errors="replace") for x in ids]


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, and the text decoded from them, one row per input row.

    A null or empty text has no ids and decodes to an empty text.  Decoding
    gives back each text, but for the model's own space sign, which it reads
    as a space.  Columns of ``docs`` other than doc_id and text are ignored.
    """
    ship(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = suffix_encoder(model)
        for batch in batches:
            encoded = encoder.encode(spaced(batch.column(1)))
            for a in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(a, BATCH_ROWS)
                ids = list(islice(encoded, len(part)))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                texts = pa.array(decode(ids, encoder.vocabulary), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], ["doc_id", "ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into pieces and decode them again."""
    return encode_and_decode(corpus_table(spark, tables_dir, "documents"), read_model())
