"""The scheduled feed pulls: fetch both removed-product feeds and land them.

``scheduled_feed_pull`` is the daily job: log in once, call both feeds
for one range (one call per feed, retried 3 times 5 minutes apart), land
every successful answer's records under ``<path>`` partitioned by feed,
and raise ``FeedPullFailed`` afterwards if any feed still failed, so the
scheduler sees a failed run while good feeds stay landed.

``sequential_feed_pull`` fetches the feeds one after the other and keeps
a feed that still fails as an error row instead of stopping.

The calls are made once: the answers are checkpointed before anything is
counted or written, so a second action never calls the service again.

Run daily at 07:00 without catch-up, e.g. from cron::

    0 7 * * *  python -m roster.plans.feed_pulls --land s3://bucket/removed

with the service settings in ``ROSTER_FEED_*`` environment variables
(see ``options_from_env``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster.functions import json_fields as J
from roster.functions import records as R
from roster.functions.records import FEEDS
from roster.operators.feed_analytics import payload_records
from roster.session import checkpoint
from roster.sources import storage
from roster.sources.feed_reads import DAILY_RANGE, SECOND_RANGE
from roster.sources.rest_feed import read_responses, records_of

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("attempts", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("feed", T.StringType()),
    ]
)


class FeedPullFailed(RuntimeError):
    """Some feeds still failed after their retries."""

    def __init__(self, path: str, failures: list[tuple[str, str]]):
        self.path = path
        self.failures = failures
        text = "; ".join(f"{feed}: {error}" for feed, error in failures)
        super().__init__(f"feed pull failed for {text}")


def _fetch_once(spark: SparkSession, feeds, start, end, options, slice_days: int | None = None) -> DataFrame:
    """Call each feed once for the range, or for each ``slice_days`` of it
    (one login shared by all calls), keeping failures as rows, and
    materialise the answers."""
    responses = read_responses(spark, list(feeds), start, end, options, slice_days=slice_days, mode="PERMISSIVE")
    return checkpoint(responses)


def _failures(responses: DataFrame) -> list[tuple[str, str]]:
    """Feed and error of each failed call."""
    return [(r["feed"], r["error"]) for r in responses.filter(F.col("error").isNotNull()).select("feed", "error").collect()]


def read_landed_pull(spark: SparkSession, path: str) -> DataFrame:
    """The landed records of a pull: ``(feed, attempts, record)``."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path).select("feed", "attempts", "record")


def scheduled_feed_pull(
    spark: SparkSession,
    path: str,
    options: dict | None = None,
    *,
    start: dt.date = DAILY_RANGE[0],
    end: dt.date = DAILY_RANGE[1],
    feeds=FEEDS,
) -> DataFrame:
    """Fetch the feeds for ``start`` to ``end``, land the records of every
    successful answer at ``path`` (partitioned by feed, replacing only the
    feeds landed) and return them.  Raises ``FeedPullFailed`` after landing
    when any feed still failed; that feed lands nothing."""
    responses = _fetch_once(spark, feeds, start, end, options)
    failures = _failures(responses)
    landed = records_of(responses.filter(F.col("error").isNull())).select("attempts", "record", "feed")
    (
        landed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed")
        .parquet(path)
    )
    if failures:
        raise FeedPullFailed(path, failures)
    return read_landed_pull(spark, path)


def sequential_feed_pull(
    spark: SparkSession,
    options: dict | None = None,
    *,
    start: dt.date = SECOND_RANGE[0],
    end: dt.date = SECOND_RANGE[1],
    feeds=FEEDS,
) -> DataFrame:
    """Fetch the feeds one after the other for ``start`` to ``end``; a feed
    that still fails gives one row with its status and error, and the next
    feed is fetched anyway.  Rows: ``(feed, status, record, error)``."""
    parts = []
    for feed in feeds:
        answers = _fetch_once(spark, [feed], start, end, options)
        parts.append(records_of(answers).select("feed", "status", "record", "error"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _product_rows(records: DataFrame) -> DataFrame:
    """``(feed, product_id, removed_at)`` of records with a product id, given their VARIANT ``value``."""
    value = F.col("value")
    return records.select(
        "feed", R.product_id(value).alias("product_id"), R.removed_at(value).alias("removed_at")
    ).filter(F.col("product_id").isNotNull())


PRODUCTS_SCHEMA = "feed string, product_id long, records long, last_removed_at timestamp, revealed boolean"


def _products_root(root: str) -> str:
    return f"{root.rstrip('/')}/products"


def _pulled_products(spark: SparkSession, root: str, numbers: list[int]) -> DataFrame:
    """The products of the numbered pulls, one row per pull, feed and product."""
    paths = [storage.snapshot_path(_products_root(root), n) for n in numbers]
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(*paths)


def removals_report(spark: SparkSession, root: str, number: int | None = None) -> DataFrame:
    """The stored report of a landed pull under ``root``, the newest by default."""
    number = number or storage.list_snapshots(spark, root)[-1]
    return _pulled_products(spark, root, [number]).filter("revealed").drop("revealed")


def new_removals_report(
    spark: SparkSession,
    responses: DataFrame,
    root: str,
    options: dict | None = None,
    *,
    start: dt.date = DAILY_RANGE[0],
    end: dt.date = DAILY_RANGE[1],
    feeds=FEEDS,
) -> DataFrame:
    """Pull the feeds and report the products this pull is the first to reveal:
    ``(feed, product_id, records, last_removed_at)``.

    Each day of a feed is a call and a task of its own, so no answer grows
    with the range.  Known are, per feed, the products of the landed answers
    ``responses`` and of earlier pulls, so a second run over the same records
    reports none.

    A pull writes its products, with a mark on those it reveals, to
    ``products/snapshot=N`` under ``root``, and then lands its records in
    ``snapshot=N``.  Only then does it count.  If a call still fails
    (``FeedPullFailed``) or the job stops earlier, the next run reports what
    this one would have; once landed, ``removals_report`` reads the report
    again.  Later pulls read the products of earlier ones, not their records.
    """
    earlier = storage.list_snapshots(spark, root)
    number = storage.next_number(spark, root, _products_root(root))
    answers = _fetch_once(spark, feeds, start, end, options, slice_days=1)
    if failures := _failures(answers):
        raise FeedPullFailed(root, failures)
    records = records_of(answers).select("attempts", "record", "feed")
    known = _product_rows(payload_records(responses)).select("feed", "product_id")
    if earlier:
        known = known.unionByName(_pulled_products(spark, root, earlier).select("feed", "product_id"))
    products = (
        _product_rows(records.withColumn("value", J.strict_json("record")))
        .groupBy("feed", "product_id")
        .agg(F.count(F.lit(1)).alias("records"), F.max("removed_at").alias("last_removed_at"))
    )
    marked = products.join(known.distinct().withColumn("known", F.lit(True)), ["feed", "product_id"], "left")
    marked = marked.withColumn("revealed", F.col("known").isNull()).drop("known")
    marked.write.parquet(storage.snapshot_path(_products_root(root), number))
    _land(records, storage.snapshot_path(root, number))
    return removals_report(spark, root, number)


def _land(records: DataFrame, path: str) -> None:
    records.write.partitionBy("feed").parquet(path)


# Environment variables read by the command-line entry point; the values
# are passed on as reader options and never logged.
ENV_OPTIONS = {
    "ROSTER_FEED_BASE_URL": "base_url",
    "ROSTER_FEED_USERNAME": "username",
    "ROSTER_FEED_PASSWORD": "password",
    "ROSTER_FEED_METHOD": "method",
    "ROSTER_FEED_LOGIN_PATH": "login_path",
    "ROSTER_FEED_PATH_REMOVED_PRODUCTS": "path.removed_products",
    "ROSTER_FEED_PATH_REMOVED_SMALL_IMAGE": "path.removed_small_image",
    "ROSTER_FEED_AUTH_PREFIX": "auth_prefix",
    "ROSTER_FEED_TRANSPORT": "transport",
}


def options_from_env(environ=os.environ) -> dict[str, str]:
    return {opt: environ[var] for var, opt in ENV_OPTIONS.items() if var in environ}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Daily pull of both removed-product feeds.")
    parser.add_argument("--land", required=True, help="folder of the landed records")
    parser.add_argument("--start", type=dt.date.fromisoformat, default=DAILY_RANGE[0])
    parser.add_argument("--end", type=dt.date.fromisoformat, default=DAILY_RANGE[1])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("removed-product daily pull").getOrCreate()
    scheduled_feed_pull(spark, args.land, options_from_env(), start=args.start, end=args.end)


if __name__ == "__main__":
    main()
