"""Incremental daily ingestion of the removed-product feeds.

The ``rest_feed_daily`` stream source keeps, per feed, the last day it
offered; each run (``trigger(availableNow=True)``) reads every later day
up to ``until`` with one call per feed and day, decodes the answers and
appends the records to a Parquet table partitioned by feed and day.  The
file sink's commit log and the source offsets live in the checkpoint, so
a stopped or failed run resumes without repeating or skipping a day, and
a reader of the table sees each record exactly once.

With ``catchup=False`` a run loads only the latest day not yet loaded
and moves past the others, as a scheduler without catch-up would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster.functions import json_fields as J
from roster.functions.records import FEEDS
from roster.sources.rest_feed import register

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("record", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


def daily_records(stream: DataFrame) -> DataFrame:
    """One row per element of each day's answer."""
    return stream.select(
        "feed", "day", "attempts", F.explode(J.json_elements("body")).alias("_v")
    ).select(J.json_text("_v").alias("record"), "attempts", "feed", "day")


def ingest_feed_daily(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    options: dict | None = None,
    *,
    feeds=FEEDS,
    first_day: dt.date,
    until: dt.date | None = None,
    catchup: bool = True,
):
    """Run one incremental load and wait for it; returns the finished
    ``StreamingQuery``.  ``until`` defaults to yesterday (UTC)."""
    register(spark)
    reader = (
        spark.readStream.format("rest_feed_daily")
        .options(**{k: str(v) for k, v in (options or {}).items()})
        .option("feeds", ",".join(feeds))
        .option("start_date", first_day.isoformat())
        .option("catchup", str(catchup).lower())
    )
    if until is not None:
        reader = reader.option("until", until.isoformat())
    query = (
        daily_records(reader.load())
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("feed", "day")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested records ``(feed, day, record)``; the sink's log keeps
    only committed files."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).select("feed", "day", "record")
