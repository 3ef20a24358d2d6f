"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest, with one row per
distinct text ever admitted and the batch that brought it.  A batch is first
summed up to one row per digest, so a text with any number of copies moves as
one row.  An anti-join with the index, which its buckets keep free of a shuffle
on that side, finds the new digests, and these are appended.  Which rows stay is
then read from the index, so a batch that is run again gets the same answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import corpus_table, stored

#: Buckets of an index, if its table is made here.  Choose it for the digests the
#: index will hold in the end, at some ten million rows a bucket.
BUCKETS = 16


class DigestIndex:
    """The digests of all texts admitted so far, in a catalog table, which is made if there is none."""

    def __init__(self, spark: SparkSession, table_name: str, buckets: int = BUCKETS):
        self.spark, self.table_name, self.buckets = spark, table_name, buckets
        if not spark.catalog.tableExists(table_name):
            self._write(spark.createDataFrame([], "digest binary, keep_id long, batch string"))

    def _write(self, rows: DataFrame) -> None:
        writer = rows.write.mode("append").format("parquet")
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table_name)

    def rows(self) -> DataFrame:
        """digest, keep_id and batch of every admitted text."""
        return self.spark.table(self.table_name)

    def admit(self, digests: DataFrame, batch: str) -> None:
        """Append the ``digests`` (digest, keep_id) that the index doesn't hold yet."""
        new = digests.join(self.rows(), "digest", "left_anti").select("digest", "keep_id", F.lit(batch).alias("batch"))
        self._write(stored(new, "new-digests").repartition(self.buckets, "digest"))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Admit the new texts of ``docs`` to the index and tell which rows stay.

    Texts are equal when their bytes are; a null text counts as empty.  Of
    equal texts in a batch the row with the largest doc_id stays, unless an
    earlier batch has admitted the text: then keep_id names that batch's row
    and no row of this one stays.  ``batch`` is a name that only this batch
    has; give the same one when it is run again.  Returns doc_id, keep_id,
    group_size (rows of this batch with the text), kept and text_sha256, one
    row per input row.  Rows repeated whole, doc_id included, all carry the
    same answer.  A null doc_id counts as the smallest.  An empty table adds
    nothing and has no result.  Columns of ``docs`` other than doc_id and text
    are ignored.
    """
    hashed = stored(
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests"
    )
    groups = hashed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups, "digest-groups")
    index.admit(groups, batch)
    decided = stored(groups.drop("keep_id").join(index.rows(), "digest"), "decisions")
    return hashed.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_alone(docs: DataFrame) -> DataFrame:
    """``deduplicate`` against an index of its own, which is dropped again."""
    index = DigestIndex(docs.sparkSession, f"text_digests_{uuid.uuid4().hex}")
    decisions = deduplicate(docs, index, "only")  # what it reads of the index is written by now
    docs.sparkSession.sql(f"DROP TABLE {index.table_name}")
    return decisions


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicate all documents."""
    return deduplicate_alone(corpus_table(spark, tables_dir, "documents"))
