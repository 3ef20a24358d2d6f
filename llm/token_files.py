"""Token ids of a corpus as Parquet files for selective reads.

One row per document, in ascending doc_id order over all files: the ids lie
in a list column with dictionary encoding, the numbers beside them in delta
encoding.  Row groups have a fixed size and pages carry their minimum and
maximum, so a reader can fetch the metadata columns alone, or the ids of a
doc_id range without touching the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.tables import corpus_table, ship
from llm.tokenizing import encoder, ids_crc32, read_tokenizer
from roster.sources.storage import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 500
#: Rows sent from a worker at a time.
BATCH_ROWS = 500

_ROW = "doc_id long, part long, start_in_part long, n_tokens long, ids array<int>"
_ARROW_ROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "part", "start_in_part", "n_tokens")] + [("ids", pa.list_(pa.int32()))]
)


def _token_batch(doc_ids: list[int], part: int, start: int, ids: list[np.ndarray]) -> pa.RecordBatch:
    lengths = np.array([len(x) for x in ids], dtype=np.int64)
    ends = np.cumsum(lengths)
    column = pa.ListArray.from_arrays(
        np.concatenate([[0], ends]).astype(np.int32), pa.array(np.concatenate(ids).astype(np.int32))
    )
    numbers = [doc_ids, np.full(len(ids), part), start + ends - lengths, lengths]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), column], schema=_ARROW_ROW)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode each text, append ``end_id`` and write all ids under ``path``, a new folder.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or
    empty text is its end id alone, and repeated rows are written each on
    their own.  Without rows the folder holds an empty table.
    """
    ship(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, held = batch.column(0).to_pylist(), []
            for k, ids in enumerate(encode(batch.column(1), end_id), 1):
                held.append(ids)
                if len(held) == BATCH_ROWS or k == len(doc_ids):
                    yield _token_batch(doc_ids[k - len(held) : k], part, start, held)
                    start, held = start + sum(map(len, held)), []

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(run, _ROW)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.row.count.limit", str(PAGE_ROWS))
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids, from the files.

    The starts need one row per file part, taken from the number columns alone.
    """
    rows = spark.read.schema(_ROW).parquet(path)
    parts = rows.groupBy("part").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def token_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back; checksums stand for the ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(corpus_table(spark, tables_dir, "documents"), path, read_tokenizer(TOKENIZER))
    return read_token_files(spark, path).withColumn("ids_crc32", ids_crc32("ids")).drop("ids")
