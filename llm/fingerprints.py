"""Compact fingerprints of documents by one-permutation MinHash.

Each word shingle is hashed once.  The hash's top bits choose a bin, and a
bin keeps its smallest hash.  An empty bin takes the value of the first full
bin in a random order of its own (optimal densification), the same order for
every document.  Eight low-order bits of each bin are stored; two different
values agree in them by chance once in 256 times, which the likeness corrects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import ship
from llm.word_hashes import mix, shingle_sets

BINS = 256
SHINGLE_WORDS = 5

_BOUNDS = np.arange(1, BINS, dtype=np.uint64) << np.uint64(56)
_ORDERS = np.random.default_rng(20_240_502).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def fingerprint(shingles: np.ndarray) -> bytes:
    """One byte per bin of a sorted shingle set; nothing for an empty set."""
    if not len(shingles):
        return b""
    cuts = np.concatenate([[0], np.searchsorted(shingles, _BOUNDS), [len(shingles)]])
    full = cuts[1:] > cuts[:-1]
    values = np.zeros(BINS, dtype=np.uint8)
    values[full] = mix(shingles[cuts[:-1][full]]) & np.uint64(255)
    empty = np.flatnonzero(~full)
    if len(empty):
        orders = _ORDERS[empty]
        values[empty] = values[orders[np.arange(len(empty)), full[orders].argmax(axis=1)]]
    return values.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles, 0 to 1; two sets without shingles are alike."""
    if not a or not b:
        return float(a == b)
    agree = np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))
    return float(max(0.0, (agree - 1 / 256) / (1 - 1 / 256)))


def _distinct_prints(columns: list[pa.Array], shingle_words: int) -> list[list[bytes]]:
    """Fingerprints of several columns of texts; a text that comes again is not hashed again."""
    texts = pa.chunked_array([c.cast(pa.large_string()) for c in columns]).dictionary_encode().combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    prints = [fingerprint(s) for s in shingle_sets(texts.dictionary, shingle_words)]
    found = [prints[k] for k in texts.indices.to_pylist()]
    size = len(columns[0])
    return [found[k * size : (k + 1) * size] for k in range(len(columns))]


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint each text and its edited version, and compare the text with that and with another document.

    ``docs`` needs doc_id, text, edited (the new version) and following (the
    text of the other document, such as the next one); other columns are
    ignored.  Null texts count as empty; texts without words have an empty
    fingerprint.  Equal texts have equal fingerprints.  Rows may repeat and
    doc_ids may be null: every row gives one row.
    """
    ship(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = _distinct_prints([batch.column(k) for k in (3, 4, 5)], shingle_words)
            columns = [
                *batch.columns[:3],
                *(pa.array([p.hex() for p in prints[k]], pa.string()) for k in (0, 1)),
                *(pa.array(map(likeness, prints[0], prints[k]), pa.float64()) for k in (1, 2)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _RESULT.split(", ")])

    text, edited, following = (F.coalesce(c, F.lit("")) for c in ("text", "edited", "following"))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.char_length(text).cast("long"), F.sha2(edited, 256), text, edited, following
    )
    return rows.toDF("doc_id", "n_chars", "edited_sha256", "text", "edited", "following").mapInArrow(run, _RESULT)
