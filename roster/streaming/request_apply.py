"""Keep the account table current under a stream of change requests.

The request log is read as a stream, repeats are dropped by ``seq``
(keyed state in the checkpoint), and every micro-batch is answered in
``seq`` order as the service would have (``operators.replay``).  So the
table does not depend on how requests are grouped into micro-batches, as
long as they arrive in order.  Requests of other operations do not change
the table and are left to the report jobs.

Micro-batch ``n`` reads the newest snapshot numbered ``n`` or less (the
starting table before any) and writes snapshot ``n + 1`` plus its
outcomes in partition ``batch_id=n``; a batch left with no change
requests after de-duplication writes nothing.  A replayed batch reads the same immutable input and
overwrites only what it wrote before, so a restart neither loses nor
applies a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster import schemas
from roster.operators.ids import next_free_id
from roster.operators.replay import replay
from roster.session import checkpoint
from roster.sources.accounts import scan_users
from roster.sources.storage import latest_snapshot, list_snapshots, path_exists, snapshot_path
from roster.streaming.request_streams import drop_repeats, run_to_end

CHANGE_OPS = ("register", "update", "change_password", "delete")


def _first_new_id(spark: SparkSession, root: str, users: DataFrame, batch_id: int) -> int:
    """The id after every one that an account ever had, those deleted since included."""
    first_id = next_free_id(users)
    if path_exists(spark, f"{root.rstrip('/')}/outcomes"):
        earlier = stream_outcomes(spark, root).filter((F.col("batch_id") < batch_id) & (F.col("status") == 200))
        first_id = max(first_id, (earlier.agg(F.max("user_id")).first()[0] or 0) + 1)
    return first_id


def apply_request_stream(stream: DataFrame, start_path: str, root: str, checkpoint_dir: str, *, trigger=None):
    """Start the query; ``root`` receives ``snapshot=N`` folders and
    ``outcomes/batch_id=N``.  Returns the ``StreamingQuery``."""
    changes = drop_repeats(stream.filter(F.col("op").isin(*CHANGE_OPS)))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written once: several steps read the batch.
        batch = checkpoint(batch)
        if batch.isEmpty():
            return
        # The newest snapshot an earlier batch wrote; a replay of this
        # batch finds the same one, since it writes only batch_id + 1.
        earlier = [n for n in list_snapshots(spark, root) if n <= batch_id]
        source = snapshot_path(root, earlier[-1]) if earlier else start_path
        users = scan_users(spark, source)
        result = replay(users, batch, _first_new_id(spark, root, users, batch_id))
        (
            result.users.select(*[f.name for f in schemas.ACCOUNTS.fields])
            .sortWithinPartitions("id")
            .write.mode("overwrite")
            .parquet(snapshot_path(root, batch_id + 1))
        )
        (
            result.answers.drop("op")
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{root.rstrip('/')}/outcomes")
        )

    return (
        changes.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_users(spark: SparkSession, root: str, start_path: str) -> DataFrame:
    """The newest committed snapshot, or the starting table before any batch."""
    return scan_users(spark, latest_snapshot(spark, root) or start_path)


def stream_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every outcome the stream produced, one per change request."""
    schema = T.StructType([*schemas.OUTCOMES.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/outcomes")
