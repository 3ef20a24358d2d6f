"""Remove passages that repeat across documents, by sliding runs of sentences.

From each sentence on, and back from each, the shortest run of at least two
sentences and 25 words is hashed; a sentence of 50 words or more is a run of
its own.  A run whose hash occurs more than once in the corpus is a repeat.
Its first occurrence, by doc_id and place, stays; the sentences that other
occurrences cover are removed.  A repeated passage of over 50 words in whole
sentences is thus removed to its last sentence.

A sentence ends with a word that ends in . ! or ?, or at a line break.  Case
(A-Z) and the kind and number of white space characters make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import corpus_table, ship, stored
from llm.word_hashes import fold_case, groups, hash_spans, mix, text_bytes, word_bounds

RUN_SENTENCES, RUN_WORDS = 2, 25
LONG_SENTENCE_WORDS = 50

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, text number, first and last byte of all runs of a group of texts."""
    starts, ends, before = word_bounds(data, offsets)
    n = len(starts)
    if not n:
        return (np.empty(0, dtype=np.int64),) * 4
    hashes = hash_spans(fold_case(data), starts, ends)
    closing = np.isin(data[ends - 1], [0x2E, 0x21, 0x3F])
    lines = np.cumsum(data == 0x0A)
    closing[:-1] |= lines[starts[1:]] > lines[ends[:-1] - 1]
    closing[before[1:][before[1:] > before[:-1]] - 1] = True
    bounds = np.append(0, np.flatnonzero(closing) + 1)  # sentences by their first word; the last one is the end
    text_of = np.searchsorted(before, bounds[:-1], side="right") - 1
    first_bound, end_bound = np.searchsorted(bounds, before[text_of]), np.searchsorted(bounds, before[text_of + 1])

    at = np.arange(len(bounds) - 1)
    ahead = np.maximum(np.searchsorted(bounds, bounds[:-1] + RUN_WORDS), at + RUN_SENTENCES)
    back = np.minimum(np.searchsorted(bounds, bounds[1:] - RUN_WORDS, side="right") - 1, at + 1 - RUN_SENTENCES)
    long = np.flatnonzero(np.diff(bounds) >= LONG_SENTENCE_WORDS)
    forward, backward = ahead <= end_bound, back >= first_bound
    firsts = np.concatenate([at[forward], back[backward], long])
    lasts = np.concatenate([ahead[forward], at[backward] + 1, long + 1])
    firsts, lasts = np.unique(np.stack([firsts, lasts]), axis=1)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n))])
    a, b = bounds[firsts], bounds[lasts]
    run = mix((sums[b] - sums[a]) * _powers(_INVERSE, n)[a] + (b - a).astype(np.uint64))
    owner = text_of[firsts]
    till = np.append(starts, len(data))[b]
    return run.astype(np.int64), owner, starts[a] - offsets[owner], np.minimum(till, offsets[owner + 1]) - offsets[owner]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        data, offsets = text_bytes(batch.column(1))
        for a, b in groups(offsets):
            run, owner, at, till = _runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (run, ids[a + owner], at, till)], ["run", "doc_id", "at", "till"])


def _cut(text: str, spans: list[dict] | None) -> str:
    raw, kept, end = text.encode(), [], 0
    for at, till in sorted((s["at"], s["till"]) for s in spans):
        if at > end:
            kept.append(raw[end:at])
        end = max(end, till)
    return b"".join([*kept, raw[end:]]).decode()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, spans = (batch.column(k).to_pylist() for k in range(3))
        left = [_cut(t, s) if s else t or "" for t, s in zip(texts, spans)]
        removed = [len(t or "") - len(x) for t, x in zip(texts, left)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(left, pa.string()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "removed_chars"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text without its repeated passages, and removed_chars, one row per input row.

    A null text counts as empty.  A text repeated whole is removed whole,
    but for its first occurrence.  Rows that repeat a doc_id count as one
    document, whose spans are removed from each; rows without a doc_id are
    left whole.  Columns of ``docs`` other
    than doc_id and text are ignored.
    """
    ship(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    runs = texts.filter("doc_id IS NOT NULL").mapInArrow(_find_runs, "run long, doc_id long, at long, till long")
    repeats = (
        runs.groupBy("run")
        .agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "at")).alias("first"))
        .filter("times > 1")
    )
    # written first, so that adaptive execution can split the join on a very frequent run
    later = runs.join(stored(repeats, "repeats"), "run").filter("struct(doc_id, at) != first")
    spans = later.groupBy("doc_id").agg(F.collect_set(F.struct("at", "till")).alias("spans"))
    return (
        texts.join(spans, "doc_id", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove, "doc_id long, text string, removed_chars long")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or place holds."""
    return remove_repeated_passages(corpus_table(spark, tables_dir, "documents"))
