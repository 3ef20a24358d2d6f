"""From raw documents to packed training windows, in five stages.

Each stage works on all rows that the one before has kept.  Its result is
written as Parquet, and the next stage reads it from there:

1. quality: documents that the quality classifier rejects go.
2. exact_copies: of equal texts, the row with the largest doc_id stays.
3. near_copies: of linked near duplicates, the smallest doc_id stays.
4. private_data: personal data gives way to format-preserving pseudonyms.
5. windows: texts are tokenized and packed into training windows.

All stages but the last return the columns they are given; columns besides
doc_id, text and n_chars pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import exact_dedup, near_dedup, packing, pseudonyms, quality
from llm.tables import corpus_table, stored
from llm.tokenizing import read_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold; a null text scores as an empty one."""
    weights = quality.train(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score("text", weights) >= quality.THRESHOLD)


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``row`` of each ``key`` that ``kept`` holds; of rows that share a key, one."""
    return rows.join(kept.distinct(), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, also where doc_ids are null or repeated; null and empty texts are one text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.select(F.struct("doc_id", digest.alias("text_sha256")).alias("key"), F.struct("*").alias("row"))
    decisions = exact_dedup.deduplicate_alone(docs)
    return _keep(rows, decisions.filter("kept").select(F.struct("doc_id", "text_sha256").alias("key")))


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``key`` and ``row`` of each document: its doc_id, or a number above 2 ** 62 where that is null or another text's."""
    text = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg(F.min(text).alias("first"), F.max(text).alias("last"))
    shared = stored(ids.filter("first != last").select(F.col("doc_id").alias("shared_id"), "first"), "shared-ids")
    rows = docs.select("doc_id", text.alias("hash"), F.xxhash64("text", "doc_id").alias("other"), F.struct("*").alias("row"))
    own = "doc_id IS NOT NULL AND coalesce(hash = first, true)"
    key = F.expr(f"if({own}, doc_id, shiftrightunsigned(other, 2) | shiftleft(1L, 62))")
    return rows.join(shared, F.col("doc_id") == F.col("shared_id"), "left").select(key.alias("key"), "row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; null and repeated doc_ids count as the largest."""
    rows = _with_own_ids(docs)
    decisions = near_dedup.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    return _keep(rows, decisions.filter("kept").select(F.col("doc_id").alias("key")))


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data, and count the characters anew."""
    hidden = pseudonyms.pseudonymise(docs, pseudonyms.pipeline_key())
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of packed windows with their token ids."""
    return packing.pack_documents(docs, read_tokenizer(packing.TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("private_data", hide_private_data),
    ("windows", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
