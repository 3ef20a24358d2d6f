"""Pack token sequences of documents into training windows of several lengths.

Hierarchical packing: every document is cut into whole windows of the
longest size, and its rest is routed to the shortest size tier that holds
it.  Tier by tier, from the longest, each rest opens a window of its tier's
size, and the gap is filled from shorter tiers: with the longest document
rests that fit, then with a piece cut off the next one.  So windows carry no
padding.  What is left when a task's input ends is laid out in windows whose
sizes are powers of two.  Finished windows are dealt to step groups from the
longest on, which fills every group to the same token count; only the last
group of a task can be smaller.

Each task packs the documents that it reads and holds at most
``buffer_tokens`` of them, so nothing is shuffled and memory stays bounded
whatever the size of a partition or a source.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from llm.tables import corpus_table, ship
from llm.tokenizing import encoder, ids_crc32, read_tokenizer

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
#: Window sizes in tokens that document rests are routed to, each a power of two.
TIERS = (4096, 2048, 1024, 512)
#: A task holds about this many tokens of not yet packed documents.
BUFFER_TOKENS = 8_000_000
#: Tokens of one optimiser step: as many windows of any mix of sizes as sum up to it.
STEP_TOKENS = 16 * WINDOW

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("window", pa.int64()),
        ("step_group", pa.int64()),
        ("ids", pa.list_(pa.int32())),
    ]
)
_SPARK_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, window long, step_group long, ids array<int>"
)


class _Packer:
    """Packs one task's documents; ``windows`` collects finished windows, each a list of pieces, for their step groups."""

    def __init__(self, task: int, tiers: tuple[int, ...]):
        self.tiers = sorted(tiers)
        self.next_sequence = task << 32
        self.step = task << 32
        self.rests: list[tuple[int, int, int]] = []  # (length, document, start), ascending
        self.documents: dict[int, tuple[int, np.ndarray, int]] = {}
        self.count = self.waiting = 0
        self.windows: list[tuple[int, list[tuple]]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        key, self.count = self.count, self.count + 1
        self.documents[key] = (doc_id, ids, len(ids))
        whole = len(ids) // self.tiers[-1] * self.tiers[-1]
        for start in range(0, whole, self.tiers[-1]):
            self._emit([(self.tiers[-1], key, start)])
        if whole < len(ids):
            self.rests.append((len(ids) - whole, key, whole))
            self.waiting += len(ids) - whole

    def _emit(self, pieces: list[tuple[int, int, int]]) -> None:
        """Lay pieces out as one window, which they fill."""
        window = sum(length for length, _, _ in pieces)
        offset, rows = 0, []
        for length, key, start in pieces:
            doc_id, ids, total = self.documents[key]
            rows.append((doc_id, start, length, total, self.next_sequence, offset, window, ids[start : start + length]))
            offset += length
        self.windows.append((window, rows))
        self.next_sequence += 1

    def _fill(self, gap: int) -> list[tuple[int, int, int]]:
        """Take rests for ``gap`` tokens: the longest that fit, at last a cut one."""
        taken = []
        while gap:
            k = bisect_right(self.rests, (gap, self.count, 0)) - 1
            length, key, start = self.rests.pop(max(k, 0))
            if length > gap:
                insort(self.rests, (length - gap, key, start + gap))
                length = gap
            taken.append((length, key, start))
            gap -= length
        return taken

    def pack(self, last: bool) -> None:
        """Pack what waits; unless it is the ``last`` call, leave less than one window."""
        self.rests.sort()
        while self.waiting >= self.tiers[-1] or last and self.waiting:
            if self.waiting >= self.tiers[-1]:
                longest = self.rests[-1][0]
                size = next(t for t in self.tiers if t >= longest)
            else:
                size = 1 << (self.waiting.bit_length() - 1)
            self.waiting -= size
            self._emit(self._fill(size))
        kept = {key for _, key, _ in self.rests}
        self.documents = {key: self.documents[key] for key in kept}

    def _grouped(self, last: bool) -> list[tuple]:
        """Pieces of full step groups; unless it is the ``last`` call, the windows left over wait for more."""
        rows, group, left = [], [], STEP_TOKENS
        for window, pieces in sorted(self.windows, key=lambda w: w[0], reverse=True):
            if group and window > left:
                rows += self._close(group)
                group, left = [], STEP_TOKENS
            group.append((window, pieces))
            left -= window
        if group and (last or left <= 0):
            rows += self._close(group)
            group = []
        self.windows = group
        return rows

    def _close(self, group: list[tuple[int, list[tuple]]]) -> list[tuple]:
        step, self.step = self.step, self.step + 1
        return [(*piece[:7], step, piece[7]) for _, pieces in group for piece in pieces]

    def take(self, last: bool) -> Iterator[pa.RecordBatch]:
        rows = self._grouped(last)
        for k in range(0, len(rows), 1000):
            columns = list(zip(*rows[k : k + 1000]))
            lengths = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
            ids = pa.array(np.concatenate(columns[8]).astype(np.int32))
            arrays = [pa.array(c, pa.int64()) for c in columns[:8]] + [pa.ListArray.from_arrays(lengths, ids)]
            yield pa.RecordBatch.from_arrays(arrays, schema=PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    tiers: tuple[int, ...] = TIERS,
    end_id: int = END_ID,
    buffer_tokens: int = BUFFER_TOKENS,
) -> DataFrame:
    """Pieces of packed windows, one row per piece, with their token ids.

    ``docs`` needs doc_id and text; other columns are ignored, whatever their
    names.  A null or empty text packs as its end id alone.  Equal rows are
    packed each on its own.  No rows give no pieces.  A window's pieces share
    sequence_id and follow each other from offset 0; ``window`` is its size,
    and windows of one ``step_group`` belong to one optimiser step.
    """
    ship(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        packer = _Packer(TaskContext.get().partitionId(), tiers)
        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1), end_id)):
                packer.add(doc_id, ids)
                held += len(ids)
                if held >= buffer_tokens:
                    packer.pack(last=False)
                    yield from packer.take(last=False)
                    held = 0
        packer.pack(last=True)
        yield from packer.take(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, _SPARK_PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into windows of at most 4096 tokens; checksums stand for the ids."""
    pieces = pack_documents(corpus_table(spark, tables_dir, "documents"), read_tokenizer(TOKENIZER))
    return pieces.withColumn("ids_crc32", ids_crc32("ids")).drop("ids")
