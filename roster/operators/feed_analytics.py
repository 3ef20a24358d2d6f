"""Jobs over landed feed answers and the records the service holds.

Landed answers (``feed_responses``) are decoded in Spark with the strict
JSON parser and exploded into records; nothing passes through Python.
"Latest answer" choices are ``max_by`` aggregations over a struct of
(fetched_at, response_id), so each key keeps one winner without sorting
its group.  Per-day expansions are bounded by the length of a requested
range, and record explosions happen once per answer, before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster.functions import json_fields as J
from roster.functions import records as R
from roster.functions.timefns import day_at_offset
from roster.sources import storage
from roster.sources.feed_tables import (
    feed_store_table,
    responses_table,
    usable_responses,
    with_usable,
)

# Days the feeds are reported over, inclusive.
SPAN_START = dt.date(2024, 11, 1)
SPAN_END = dt.date(2025, 1, 31)
# The service files records under its own day, UTC+6.
SERVICE_OFFSET_HOURS = 6
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Sellers kept per feed by the seller ranking.
TOP_SELLERS = 10


def _newest(*cols: str) -> F.Column:
    """Ordering key for "latest fetched_at, ties to the larger response_id"."""
    return F.struct(*[F.col(c) for c in cols])


# ---------------------------------------------------------------- payloads


def payload_records(responses: DataFrame) -> DataFrame:
    """One row per record of every successful answer.

    An array yields its elements with their 0-based ``ordinal``; ``[]``
    yields nothing; any other value (an object included) yields itself
    with ordinal 0.  ``value`` is the record as a VARIANT.
    """
    ok = usable_responses(responses)
    return ok.select(
        "*", F.posexplode("elements").alias("ordinal", "value")
    ).drop("elements", "ok")


def undecodable_payloads(responses: DataFrame) -> DataFrame:
    """Answers with status 200 whose body is not strict JSON, with a reason."""
    checked = with_usable(responses.filter(F.col("status") == 200)).filter(~F.col("ok"))
    reason = (
        F.when(F.col("body").isNull(), F.lit("empty body"))
        .when(F.col("body").rlike(r"\A\s*\z"), F.lit("empty body"))
        .when(J.repeats_keys("body"), F.lit("repeated key"))
        .otherwise(F.lit("not JSON"))
    )
    return checked.select("response_id", "feed", "start_date", "end_date", reason.alias("reason"))


def parse_feed_payloads(responses: DataFrame) -> DataFrame:
    """``(response_id, feed, start_date, end_date, ordinal, record)``; record as JSON text."""
    recs = payload_records(responses)
    return recs.select(
        "response_id",
        "feed",
        "start_date",
        "end_date",
        F.col("ordinal").cast("int").alias("ordinal"),
        J.json_text("value").alias("record"),
    )


# ------------------------------------------------------------ call health


def feed_slice_health(responses: DataFrame) -> DataFrame:
    """Per feed and requested range: calls, successes, failures, the most
    attempts and the outcome of the latest call."""
    df = with_usable(responses)
    return df.groupBy("feed", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("ok").alias("succeeded"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.max("attempts").cast("int").alias("max_attempts"),
        F.max_by(F.struct("status", "ok"), _newest("fetched_at", "response_id")).alias("_last"),
    ).select(
        "feed",
        "start_date",
        "end_date",
        "calls",
        "succeeded",
        "failed",
        "max_attempts",
        F.col("_last.status").cast("int").alias("last_status"),
        F.col("_last.ok").alias("last_ok"),
    )


def covered_days(responses: DataFrame) -> DataFrame:
    """``(feed, day, response_id, fetched_at)`` for every day each
    successful answer covers (start_date to end_date inclusive); a range
    that ends before it starts covers none."""
    ok = usable_responses(responses).filter("start_date <= end_date").select("feed", "start_date", "end_date", "response_id", "fetched_at")
    return ok.select(
        "feed",
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
        "response_id",
        "fetched_at",
    )


def latest_feed_slices(responses: DataFrame) -> DataFrame:
    """Per feed and day, the newest successful answer covering it."""
    days = covered_days(responses)
    best = days.groupBy("feed", "day").agg(
        F.max_by(F.struct("response_id", "fetched_at"), _newest("fetched_at", "response_id")).alias("b")
    )
    return best.select("feed", "day", "b.response_id", "b.fetched_at")


def upsert_latest_slices(choices: DataFrame, root: str) -> DataFrame:
    """Merge new per-day choices into the slice table under ``root``.

    The table is a series of committed snapshots; the merge keeps, per
    feed and day, the newer of the stored and the new choice and writes
    the result as the next snapshot, which it returns read back.
    """
    spark = choices.sparkSession
    schema = T.StructType(
        [
            T.StructField("feed", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("response_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    )
    new = choices.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    current = storage.latest_snapshot(spark, root)
    merged = new
    if current is not None:
        merged = spark.read.schema(schema).parquet(current).unionByName(new)
    merged = merged.groupBy("feed", "day").agg(
        F.max_by(F.struct("response_id", "fetched_at"), _newest("fetched_at", "response_id")).alias("b")
    ).select("feed", "day", "b.response_id", "b.fetched_at")
    target = storage.next_snapshot(spark, root)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)


def feed_coverage_gaps(
    responses: DataFrame,
    feeds=R.FEEDS,
    start: dt.date = SPAN_START,
    end: dt.date = SPAN_END,
) -> DataFrame:
    """Days of the span for which a feed has no successful answer."""
    spark = responses.sparkSession
    calendar = spark.createDataFrame([(f,) for f in feeds], "feed string").select(
        "feed", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    covered = covered_days(responses).filter(F.col("day").between(F.lit(start), F.lit(end)))
    return calendar.join(covered, ["feed", "day"], "left_anti")


def land_feed(responses: DataFrame, path: str) -> DataFrame:
    """Land the newest successful answer per feed and first day at ``path``.

    Written as Parquet partitioned by feed and start_date with dynamic
    partition overwrite, so partitions not in this batch stay as they
    are.  Failed answers never land.  Returns the table read back.
    """
    spark = responses.sparkSession
    ok = usable_responses(responses)
    best = ok.groupBy("feed", "start_date").agg(
        F.max_by(
            F.struct("response_id", "end_date", "fetched_at", "body"), _newest("fetched_at", "response_id")
        ).alias("b")
    )
    rows = best.select("b.response_id", "b.end_date", "b.fetched_at", "b.body", "feed", "start_date")
    (
        rows.repartition("feed", "start_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "start_date")
        .parquet(path)
    )
    return read_landed(spark, path)


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path).select(
        "feed", "start_date", "response_id", "end_date", "fetched_at", "body"
    )


# ---------------------------------------------------------- removal history


def landed_removals(responses: DataFrame) -> DataFrame:
    """Records of successful answers keyed by (feed, product_id, removed_at),
    with the response's fetched_at and the record's position."""
    recs = payload_records(responses)
    keyed = recs.select(
        "feed",
        R.product_id(F.col("value")).alias("product_id"),
        R.removed_at(F.col("value")).alias("removed_at"),
        "response_id",
        "fetched_at",
        F.col("ordinal").cast("int").alias("ordinal"),
        J.json_text("value").alias("record"),
    )
    return keyed.filter(F.col("product_id").isNotNull() & F.col("removed_at").isNotNull())


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("removed_at", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)


def _pick_history(rows: DataFrame) -> DataFrame:
    # Latest fetched_at, then larger response_id, then the earlier position.
    order = F.struct("fetched_at", "response_id", (-F.col("ordinal")).alias("neg_ordinal"))
    best = rows.groupBy("feed", "product_id", "removed_at").agg(
        F.max_by(F.struct("response_id", "fetched_at", "ordinal", "record"), order).alias("b")
    )
    return best.select("feed", "product_id", "removed_at", "b.response_id", "b.fetched_at", "b.ordinal", "b.record")


def removal_history_upsert(responses: DataFrame, root: str) -> DataFrame:
    """Merge landed records into the removal history under ``root``.

    The history is keyed by feed, product_id and removed_at; a key keeps
    the record of its newest answer.  Merging the same answers again
    picks the same winners, so a re-run writes an identical snapshot.
    """
    spark = responses.sparkSession
    new = landed_removals(responses).select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])
    current = storage.latest_snapshot(spark, root)
    rows = new
    if current is not None:
        rows = spark.read.schema(HISTORY_SCHEMA).parquet(current).unionByName(new)
    merged = _pick_history(rows)
    target = storage.next_snapshot(spark, root)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(HISTORY_SCHEMA).parquet(target)


# ------------------------------------------------------ records the service holds


def store_records(store: DataFrame) -> DataFrame:
    """feed_store rows with the record as a VARIANT (``value``)."""
    return store.withColumn("value", J.strict_json("record"))


def removed_records_daily(store: DataFrame) -> DataFrame:
    """Records and distinct products per feed and removed_on."""
    recs = store_records(store).select("feed", "removed_on", R.product_id(F.col("value")).alias("product_id"))
    return recs.groupBy("feed", "removed_on").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("product_id").alias("products"),
    )


def product_removal_summary(store: DataFrame) -> DataFrame:
    """Per product: first and last removal day, removals and the feeds involved."""
    recs = store_records(store).select("feed", "removed_on", R.product_id(F.col("value")).alias("product_id"))
    return (
        recs.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("removed_on").alias("first_removed_on"),
            F.max("removed_on").alias("last_removed_on"),
            F.count(F.lit(1)).alias("removals"),
            # At most one entry per feed name, so the set stays tiny.
            F.sort_array(F.collect_set("feed")).alias("feeds"),
        )
    )


def products_in_both_feeds(store: DataFrame, feeds=R.FEEDS) -> DataFrame:
    """(removed_on, product_id) pairs removed by both feeds that day."""
    first, second = feeds
    recs = store_records(store.filter(F.col("feed").isin(first, second))).select(
        "feed", "removed_on", R.product_id(F.col("value")).alias("product_id")
    )
    pairs = (
        recs.filter(F.col("product_id").isNotNull())
        .groupBy("removed_on", "product_id")
        .agg(F.min("feed").alias("lo"), F.max("feed").alias("hi"))
    )
    return pairs.filter(F.col("lo") != F.col("hi")).select("removed_on", "product_id")


def top_sellers_by_removals(store: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """The ``k`` sellers with the most records per feed, ties to the smaller id.

    Counting is a partial aggregate; the per-feed rank filter lets Spark
    keep only the top ``k`` of each partition before the window shuffle.
    """
    recs = store_records(store).select("feed", R.seller_id(F.col("value")).alias("seller_id"))
    counts = recs.filter(F.col("seller_id").isNotNull()).groupBy("feed", "seller_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("feed").orderBy(F.col("records").desc(), F.col("seller_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "feed", F.col("rank").cast("int").alias("rank"), "seller_id", "records"
    )


def feed_field_profile(store: DataFrame) -> DataFrame:
    """Per feed and top-level key: records holding it, null values and the
    JSON types of its non-null values."""
    recs = store_records(store).filter(J.is_json_object("value"))
    fields = recs.select(
        "feed",
        F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("field", "v"),
    )
    kinds = fields.select("feed", "field", J.json_kind("v").alias("kind"))
    return kinds.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("kind") == "null").alias("nulls"),
        # Five JSON kinds at most, so the set stays tiny.
        F.sort_array(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("types"),
    )


def week_start(day: F.Column) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(day, ((F.dayofweek(day) + F.lit(5)) % F.lit(7)).cast("int"))


def distinct_removed_products_approx(store: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per feed and ISO week."""
    recs = store_records(store).select(
        "feed", week_start(F.col("removed_on")).alias("week_start"), R.product_id(F.col("value")).alias("product_id")
    )
    return recs.groupBy("feed", "week_start").agg(
        F.approx_count_distinct("product_id", rsd).alias("products")
    )


def landed_by_day(responses: DataFrame) -> DataFrame:
    """``(feed, day, value)``: the records of a day (by removedAt at UTC+6) in
    the answer chosen for that day.

    Each chosen answer's body is exploded once and its records are then
    matched to the days the answer was chosen for, so a 35-day answer is
    not re-read per day.
    """
    choices = latest_feed_slices(responses).select("feed", "day", "response_id")
    chosen_ids = choices.select("response_id").distinct()
    recs = payload_records(responses.join(chosen_ids, "response_id", "left_semi")).select(
        "response_id", "feed", day_at_offset(R.removed_at(F.col("value")), SERVICE_OFFSET_HOURS).alias("day"), "value"
    )
    return recs.join(choices, ["response_id", "feed", "day"]).select("feed", "day", "value")


def feed_reconciliation(store: DataFrame, responses: DataFrame) -> DataFrame:
    """Records the service holds per feed and day against records the
    chosen landed answers carry for that day."""
    served = store.groupBy("feed", F.col("removed_on").alias("day")).agg(F.count(F.lit(1)).alias("served"))
    landed = landed_by_day(responses).groupBy("feed", "day").agg(F.count(F.lit(1)).alias("landed"))
    out = served.join(landed, ["feed", "day"], "full_outer").select(
        "feed",
        "day",
        F.coalesce("served", F.lit(0)).cast("bigint").alias("served"),
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
    )
    return out.filter((F.col("served") > 0) | (F.col("landed") > 0))


# -------------------------------------------------------------- table jobs


def parse_feed_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feed_payloads(responses_table(spark, tables_dir))


def feed_slice_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_slice_health(responses_table(spark, tables_dir))


def latest_feed_slices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose per day and upsert the choice into a fresh slice table."""
    choices = latest_feed_slices(responses_table(spark, tables_dir))
    return upsert_latest_slices(choices, storage.scratch_path(spark, "latest_feed_slices"))


def feed_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_coverage_gaps(responses_table(spark, tables_dir))


def land_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_feed(responses_table(spark, tables_dir), storage.scratch_path(spark, "landed_feeds"))


def removal_history_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = removal_history_upsert(
        responses_table(spark, tables_dir), storage.scratch_path(spark, "removal_history")
    )
    return hist.select("feed", "product_id", "removed_at", "response_id", "record")


def removed_records_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return removed_records_daily(feed_store_table(spark, tables_dir))


def product_removal_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_removal_summary(feed_store_table(spark, tables_dir))


def products_in_both_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_in_both_feeds(feed_store_table(spark, tables_dir))


def top_sellers_by_removals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_sellers_by_removals(feed_store_table(spark, tables_dir))


def feed_field_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_field_profile(feed_store_table(spark, tables_dir))


def distinct_removed_products_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_removed_products_approx(feed_store_table(spark, tables_dir))


def feed_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reconciliation(feed_store_table(spark, tables_dir), responses_table(spark, tables_dir))
