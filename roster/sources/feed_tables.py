"""Stored tables of the removed-product feeds.

``feed_store`` holds what the remote service serves, one record per row;
``feed_responses`` holds the raw answers of earlier calls as they were
landed, delivered at least once (a repeated ``response_id`` is a copy).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.functions import json_fields as J


def feed_store_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "feed_store.parquet"))


def later_store_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the service came to hold after ``feed_store``, in the same columns."""
    return spark.read.parquet(os.path.join(tables_dir, "feed_store_later.parquet"))


def responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed answers, each ``response_id`` once."""
    raw = spark.read.parquet(os.path.join(tables_dir, "feed_responses.parquet"))
    return dedupe_responses(raw)


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; repeats of a landing are identical."""
    return responses.dropDuplicates(["response_id"])


def with_usable(responses: DataFrame) -> DataFrame:
    """Add ``elements`` (the body's records as VARIANTs, null when it is not
    strict JSON) and ``ok`` (status 200 with a strict JSON body)."""
    return responses.withColumn("elements", J.json_elements("body")).withColumn(
        "ok", F.coalesce((F.col("status") == 200) & F.col("elements").isNotNull(), F.lit(False))
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """Successful answers only: status 200 and a strict JSON body."""
    return with_usable(responses.filter(F.col("status") == 200)).filter("ok")
