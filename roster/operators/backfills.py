"""What is still to be fetched: open days of requested ranges, and records never landed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions import records as R
from roster.operators.feed_analytics import landed_by_day, store_records
from roster.sources.feed_tables import feed_store_table, responses_table, usable_responses
from roster.sources.storage import stored



def _by_day(rows: DataFrame, other: DataFrame) -> DataFrame:
    """One row per feed and day of ``rows``, from the first to the last day that ``other`` has of the feed."""
    span = other.groupBy("feed").agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
    shared = rows.join(span, "feed").withColumns(
        {"start_date": F.greatest("start_date", "first"), "end_date": F.least("end_date", "last")}
    )
    days = F.explode(F.sequence("start_date", "end_date")).alias("day")
    return shared.filter("start_date <= end_date").select(*rows.drop("start_date", "end_date").columns, days)


def backfill_progress(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """``(range_id, days, covered_days, completed_at)`` of each requested range.

    Only usable answers of exactly the range's feed that were fetched since it
    was asked for count.  On each day of a feed, requests and answers are put
    in order of time, and a request takes the next answer; so they are never
    paired with each other, and repeated answers change nothing.  A range is
    complete with the last of its days.  Ranges that no call can be made for
    have nulls.
    """
    valid = F.col("feed").isin(*R.FEEDS) & F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))
    wanted = ranges.filter(valid).select("range_id", "feed", "start_date", "end_date", F.col("requested_at").alias("at")).distinct()
    answers = usable_responses(responses).filter("start_date <= end_date").select("feed", "start_date", "end_date", F.col("fetched_at").alias("at"))
    answers = stored(answers.distinct(), "answered-days")
    landed = _by_day(answers, wanted).distinct().withColumn("fetched_at", F.col("at"))
    steps = _by_day(wanted, answers).unionByName(landed, allowMissingColumns=True)
    newest_first = Window.partitionBy("feed", "day").orderBy(F.desc("at"), F.desc_nulls_last("fetched_at"))
    next_answer = F.last("fetched_at", ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, 0))
    found = (
        steps.withColumn("next", next_answer)
        .filter("range_id IS NOT NULL")
        .groupBy("range_id")
        .agg(F.count("next").alias("covered"), F.max("next").alias("complete"))
    )
    days = F.when(valid, F.datediff("end_date", "start_date") + 1).cast("long")
    covered = F.when(valid, F.coalesce("covered", F.lit(0))).cast("long")
    return ranges.join(found, "range_id", "left").select(
        "range_id", days.alias("days"), covered.alias("covered_days"), F.when(covered == days, F.col("complete")).alias("completed_at")
    )


def unlanded_removals(store: DataFrame, responses: DataFrame) -> DataFrame:
    """``(feed, day, product_id, missing)``: removals that the service holds more often than they were landed."""
    product = R.product_id(F.col("value")).alias("product_id")
    served = store_records(store).select("feed", F.col("removed_on").alias("day"), product)
    landed = landed_by_day(responses).select("feed", "day", product)
    missing = served.filter("product_id IS NOT NULL").exceptAll(landed)
    return missing.groupBy("feed", "day", "product_id").agg(F.count("*").alias("missing"))


def backfill_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges = spark.read.parquet(os.path.join(tables_dir, "feed_ranges.parquet"))
    # Repeated answers change nothing, so their texts need not be compared.
    responses = spark.read.parquet(os.path.join(tables_dir, "feed_responses.parquet"))
    return backfill_progress(ranges, responses)


def unlanded_removals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unlanded_removals(feed_store_table(spark, tables_dir), responses_table(spark, tables_dir))
