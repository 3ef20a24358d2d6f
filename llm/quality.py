"""Quality classifier: logistic regression over hashed word n-grams.

Features are hashed words and word pairs.  A pair that repeats one word is
hashed as "repeats" besides, so that repetition counts in any vocabulary.
Training follows the regularised leader (FTRL-Proximal), which leaves most
weights at exactly zero.  A document's score is the logistic function of the
sparse dot product between the weights and its n-gram frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from llm.tables import corpus_table, ship
from llm.word_hashes import groups, mix, text_bytes, word_hashes

#: Hash buckets of the weight vector.
BUCKETS = 1 << 20
#: The model is fitted on at most this many labelled rows, those with the smallest id hashes.
TRAINING_ROWS = 4_000
EPOCHS = 3
#: FTRL-Proximal: learning rate, its smoothing, and the two regularisation strengths.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.1
#: Documents that score less are rejected.
THRESHOLD = 0.3

_REPEAT = np.uint64(0x5EA7)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of a group of texts, and the number before each text.

    Each text adds one constant feature, so that none is without.
    """
    data, offsets = text_bytes(texts)
    for a, b in groups(offsets):
        words, before = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower=False)
        firsts = np.zeros(len(words), dtype=bool)
        firsts[before[:-1][before[:-1] < before[1:]]] = True
        previous = np.roll(words, 1)
        pairs = mix(previous * _PAIR + words)
        repeats = previous == words
        pairs[repeats] = _REPEAT
        pairs[firsts] = mix(words[firsts])  # a text's first word pairs with its start
        own = np.stack([words, pairs], axis=1).reshape(-1)
        own = np.insert(own, 2 * before[:-1], np.uint64(0))
        yield (own % np.uint64(BUCKETS)).astype(np.int64), 2 * before + np.arange(len(before))


def _vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text with their values."""
    for buckets, before in features(texts):
        for a, b in zip(before[:-1], before[1:]):
            found, counts = np.unique(buckets[a:b], return_counts=True)
            yield found, counts / np.sqrt(b - a)


def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights by FTRL-Proximal, rows taken in the given order in each epoch."""
    vectors = [(i.astype(np.int32), v.astype(np.float32)) for i, v in _vectors(texts)]
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        own = z[at]
        return np.where(
            np.abs(own) <= L1, 0.0, (np.sign(own) * L1 - own) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        )

    for _ in range(EPOCHS):
        for (at, values), label in zip(vectors, labels):
            w = weights(at)
            g = (_logistic(w @ values) - label) * values
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(np.arange(BUCKETS)).astype(np.float32)


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Scores of whole texts, 0 to 1."""
    parts = []
    for buckets, before in features(texts):
        sums = np.add.reduceat(weights[buckets], before[:-1], dtype=np.float64)
        parts.append(_logistic(sums / np.sqrt(np.diff(before))))
    return np.concatenate(parts) if parts else np.empty(0)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all rows whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the weights on at most ``rows`` labelled documents.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1);
    rows with a null quality and held-out rows are left out.  The bound keeps
    the fit in one task small at any corpus size.  Without labelled rows all
    weights are 0, and every document scores 0.5.
    """
    ship(docs.sparkSession)
    order = F.xxhash64("doc_id")
    sample = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label"))
        .filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
        .orderBy(order, "doc_id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(order.alias("o"), "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if len(rows):
            weights = fit(rows["text"].combine_chunks(), rows["label"].to_numpy())
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(at), "weight": pa.array(weights[at], pa.float64())})

    found = texts.repartition(1).sortWithinPartitions("o", "text", "label").mapInArrow(run, "bucket long, weight double")
    found = found.toPandas()
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[found["bucket"].to_numpy(dtype=np.int64)] = found["weight"]
    return weights


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Score of a whole text from 0 to 1; a null text scores as an empty one."""
    at = np.flatnonzero(weights)
    values = weights[at]

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        dense = np.zeros(BUCKETS, dtype=np.float32)
        dense[at] = values
        return pa.array(scores(texts, dense), pa.float64())

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of the quality labels."""
    docs = corpus_table(spark, tables_dir, "documents")
    weights = train(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score("text", weights).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
