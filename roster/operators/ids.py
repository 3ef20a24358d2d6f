"""Dense, ordered ids without a single-partition window.

A global ``row_number`` pulls every row into one task, and
``monotonically_increasing_id`` leaves gaps.  Here rows are range
partitioned by the order column and sorted inside each partition; the
position inside a partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, row position in the lower 33), and
the offset of each partition from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster.session import checkpoint

_POSITION_BITS = 33


def assign_dense_ids(df: DataFrame, order_col: str, first_id: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = first_id, first_id + 1, ... in ``order_col`` order.

    ``order_col`` must be unique.  The sorted rows are checkpointed so that
    a recomputation cannot move a row to another partition.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    ranged = ranged.withColumn("_part", part).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, F.lit(first_id).cast("bigint") + F.col("_offset") + F.col("_pos")
    )
    return out.drop("_mid", "_part", "_pos", "_offset")


def next_free_id(users: DataFrame) -> int:
    """max(id) + 1, or 1 for an empty table (one scalar to the driver)."""
    top = users.agg(F.max("id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1
