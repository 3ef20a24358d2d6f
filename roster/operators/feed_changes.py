"""What changed in the removed-product feeds: between answers, in the
reasons given, and in products that come back under a new id.

All jobs reduce records to short typed keys before the first shuffle, so
no record text travels.  Where a key may be hot (a seller with a third of
all records), both join sides are written first, which lets adaptive
execution split the key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions import json_fields as J
from roster.functions import patterns
from roster.functions import records as R
from roster.operators.feed_analytics import store_records
from roster.sources.feed_tables import feed_store_table, later_store_table, responses_table, usable_responses
from roster.sources.storage import stored


def feed_answer_changes(responses: DataFrame) -> DataFrame:
    """Products that a usable answer holds and the one before it doesn't, or
    the other way round: ``(response_id, product_id, previous_id, change)``.

    Answers for the same feed and range are compared in order of
    ``fetched_at``, then ``response_id``; the first has nothing before it.
    """
    # An answer without records keeps one row with a null product.
    held = stored(
        usable_responses(responses)
        .select("response_id", "feed", "start_date", "end_date", "fetched_at", F.explode_outer("elements").alias("value"))
        .withColumn("product_id", R.product_id(F.col("value")))
        .drop("value")
        .distinct(),
        "answer_products",
    )
    series = Window.partitionBy("feed", "start_date", "end_date").orderBy("fetched_at", "response_id")
    neighbours = (
        held.select("response_id", "feed", "start_date", "end_date", "fetched_at")
        .distinct()
        .select(
            "response_id",
            F.lag("response_id").over(series).alias("previous_id"),
            F.lead("response_id").over(series).alias("next_id"),
        )
    )
    products = held.filter(F.col("product_id").isNotNull()).select("response_id", "product_id").join(neighbours, "response_id")
    # Each product takes part in two comparisons; one that both answers hold comes up twice.
    compared = products.filter(F.col("previous_id").isNotNull()).select(
        "response_id", "product_id", "previous_id", F.lit("added").alias("change")
    ).unionByName(
        products.filter(F.col("next_id").isNotNull()).select(
            F.col("next_id").alias("response_id"),
            "product_id",
            F.col("response_id").alias("previous_id"),
            F.lit("dropped").alias("change"),
        )
    )
    return (
        compared.groupBy("response_id", "product_id", "previous_id")
        .agg(F.count(F.lit(1)).alias("_answers"), F.first("change").alias("change"))
        .filter("_answers = 1")
        .drop("_answers")
    )


def feed_removal_reasons_daily(store: DataFrame) -> DataFrame:
    """Records per feed, day and reason text; ``first_seen`` marks the first
    day on which a feed gives a reason.  No readable reason is one reason, null."""
    value = F.col("value")
    reason = F.when(J.is_json_object(value), J.scalar_text(J.member(value, "reason")))
    daily = (
        store_records(store)
        .groupBy("feed", "removed_on", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    first = F.min("removed_on").over(Window.partitionBy("feed", "reason"))
    return daily.withColumn("first_seen", F.col("removed_on") == first)


def relisted_under_new_id(store: DataFrame) -> DataFrame:
    """Products removed later than another one of the same seller and folded
    name: ``original_id`` is the product removed first, ties to the smaller id."""
    value = F.col("value")
    seller = J.member(value, "sellerId")
    name = J.member(value, "productName")
    named = store_records(store).select(
        F.when(J.json_kind(seller) == "number", J.json_integer(seller)).alias("seller_id"),
        F.when(J.json_kind(name) == "string", patterns.fold_outer(J.json_string(name))).alias("product_name"),
        R.product_id(value).alias("product_id"),
        "removed_on",
    )
    key = ["seller_id", "product_name"]
    products = stored(
        named.dropna(subset=[*key, "product_id"])
        .filter(F.col("product_name") != "")
        .groupBy(*key, "product_id")
        .agg(F.min("removed_on").alias("first_removed_on")),
        "named_products",
    )
    originals = stored(
        products.groupBy(*key).agg(F.min(F.struct("first_removed_on", "product_id")).alias("original")),
        "original_products",
    )
    return (
        products.join(originals, key)
        .filter(F.col("first_removed_on") > F.col("original.first_removed_on"))
        .select(*key, "product_id", "first_removed_on", F.col("original.product_id").alias("original_id"))
    )


# Jobs over a folder of tables.


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["feed", "removed_on", "record"]
    return feed_store_table(spark, tables_dir).select(columns).unionByName(
        later_store_table(spark, tables_dir).select(columns)
    )


def feed_answer_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_answer_changes(responses_table(spark, tables_dir))


def feed_removal_reasons_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_removal_reasons_daily(_all_records(spark, tables_dir))


def relisted_under_new_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relisted_under_new_id(_all_records(spark, tables_dir))


def seller_removal_notices(store: DataFrame) -> DataFrame:
    """Per seller and day, the products that need a warranty card and those that need a larger image.

    Records count when they have a productId and an integer sellerId.  The
    lists are the notice itself, so their size is that of a seller's day.
    """
    value = F.col("value")
    seller = J.member(value, "sellerId")
    records = store_records(store.filter(F.col("feed").isin(*R.FEEDS))).filter(J.is_json_object("value")).select(
        F.when(J.json_kind(seller) == "number", J.json_integer(seller)).alias("seller_id"),
        F.col("removed_on").alias("day"),
        "feed",
        R.product_id(value).alias("product_id"),
    )
    products = lambda feed: F.sort_array(F.collect_set(F.when(F.col("feed") == feed, F.col("product_id"))))
    card, image = R.FEEDS
    return (
        records.filter("seller_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("seller_id", "day")
        .agg(products(card).alias("need_card"), products(image).alias("need_image"))
    )


def seller_removal_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_removal_notices(feed_store_table(spark, tables_dir))
