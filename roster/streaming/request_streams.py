"""Streaming jobs over the account service's request log.

The log arrives as Parquet files in a folder and is delivered at least
once: a request may come again, whole and with the same ``seq``, in a
later file.  Every job here drops such repeats with a keyed streaming
de-duplication whose state lives in the checkpoint, so a repeat is
dropped however late it comes and a restart neither repeats nor loses a
request.  That state holds one key per request; on a large log, run with
the RocksDB state store provider, or pass ``repeat_horizon`` when
repeats are known to arrive within a bounded delay, which lets the state
expire behind a watermark.

Windowed counts (``login_outcomes_hourly``, ``failed_login_bursts``)
run in update mode: each micro-batch writes the windows it changed into
a ``batch_id`` partition of the output folder (overwriting that partition
on a replay), and ``read_window_counts`` keeps, per window, the row of
the newest batch.  Counts never shrink, so that row is the final one, and
no window is ever closed early by a watermark.

Logins are checked against a static account table with a stream-static
join on email; the password hash is computed only for rows that reach
the test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster import schemas
from roster.operators.credentials import successful_logins
from roster.sources.request_log import decode_bodies

# Tumbling windows of the login reports.
HOUR = "1 hour"
BURST_WINDOW = "10 minutes"
# Failed logins inside one window that make a burst.
BURST_THRESHOLD = 5


def request_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log folder as a stream of requests, files in arrival order."""
    reader = spark.readStream.schema(schemas.REQUEST_LOG).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def drop_repeats(stream: DataFrame, repeat_horizon: str | None = None) -> DataFrame:
    """Each ``seq`` once.  Without a horizon every seen ``seq`` is kept in
    state; with one (e.g. ``"2 hours"``) state expires behind a watermark
    on ``received_at`` and repeats are assumed to arrive within it."""
    if repeat_horizon is None:
        return stream.dropDuplicates(["seq"])
    return stream.withWatermark("received_at", repeat_horizon).dropDuplicatesWithinWatermark(["seq"])


def dedupe_request_stream(
    stream: DataFrame, path: str, checkpoint: str, *, repeat_horizon: str | None = None, trigger=None
):
    """Append each request once to the Parquet table at ``path``; returns
    the started ``StreamingQuery``."""
    writer = (
        drop_repeats(stream, repeat_horizon)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The de-duplicated requests the stream appended (committed files only)."""
    return spark.read.schema(schemas.REQUEST_LOG).parquet(path)


def login_results(users: DataFrame, stream: DataFrame, repeat_horizon: str | None = None) -> DataFrame:
    """Each login of the stream once, with ``success`` and the sent ``email``."""
    logins = drop_repeats(stream.filter(F.col("op") == "login"), repeat_horizon)
    decoded = decode_bodies(logins, ("email", "password"))
    return successful_logins(users, decoded)


def _write_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_updates(counts: DataFrame, path: str, checkpoint: str, trigger=None):
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batches(path))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def hourly_login_counts(users: DataFrame, stream: DataFrame, repeat_horizon: str | None = None) -> DataFrame:
    """Running ``(hour, attempts, succeeded, failed)`` per tumbling UTC hour."""
    results = login_results(users, stream, repeat_horizon)
    return (
        results.groupBy(F.window("received_at", HOUR).getField("start").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("success")).alias("succeeded"),
        )
        .withColumn("failed", F.col("attempts") - F.col("succeeded"))
    )


def login_outcomes_hourly(
    users: DataFrame, stream: DataFrame, path: str, checkpoint: str, *, repeat_horizon: str | None = None, trigger=None
):
    """Keep per-hour login counts current at ``path``; returns the query."""
    return start_updates(hourly_login_counts(users, stream, repeat_horizon), path, checkpoint, trigger)


def burst_counts(users: DataFrame, stream: DataFrame, repeat_horizon: str | None = None) -> DataFrame:
    """Running failed-login counts per sent email and ten-minute window,
    only where they reach the burst threshold.  A failure is a login with
    a well-formed body and an email that does not succeed."""
    results = login_results(users, stream, repeat_horizon)
    failed = results.filter(F.col("valid") & F.col("email").isNotNull() & ~F.col("success"))
    return (
        failed.groupBy(F.window("received_at", BURST_WINDOW).getField("start").alias("window_start"), "email")
        .agg(F.count(F.lit(1)).alias("failures"))
        .filter(F.col("failures") >= BURST_THRESHOLD)
    )


def failed_login_bursts(
    users: DataFrame, stream: DataFrame, path: str, checkpoint: str, *, repeat_horizon: str | None = None, trigger=None
):
    """Keep the failed-login bursts current at ``path``; returns the query."""
    return start_updates(burst_counts(users, stream, repeat_horizon), path, checkpoint, trigger)


HOURLY_SCHEMA = "hour timestamp, attempts bigint, succeeded bigint, failed bigint, batch_id bigint"
BURSTS_SCHEMA = "window_start timestamp, email string, failures bigint, batch_id bigint"


def read_window_counts(spark: SparkSession, path: str, schema: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest row per window key from an update-mode output folder."""
    df = spark.read.schema(schema).parquet(path)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_hourly_logins(spark: SparkSession, path: str) -> DataFrame:
    return read_window_counts(spark, path, HOURLY_SCHEMA, ["hour"], ["attempts", "succeeded", "failed"])


def read_login_bursts(spark: SparkSession, path: str) -> DataFrame:
    return read_window_counts(spark, path, BURSTS_SCHEMA, ["window_start", "email"], ["failures"])


def run_to_end(query) -> None:
    """Wait for an available-now query and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
