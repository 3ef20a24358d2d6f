"""Jobs over the raw request log: decoding, quarantine and traffic reports.

Every job first drops at-least-once repeats (one row per ``seq``).
Reports are grouped aggregations; per-key orderings (sessions, client
retries) are windows partitioned by the key, which spill to disk when a
key is very hot instead of holding its rows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster import schemas
from roster.functions import json_fields as J
from roster.functions.timefns import seconds_between, utc_date, utc_hour
from roster.sources.request_log import (
    BODY_KEYS,
    BODY_OPS,
    ID_OPS,
    decode_bodies,
    dedupe,
    dedupe_request_log,
    log_table,
    requests_of,
)
from roster.sources.accounts import accounts_table
from roster.session import ship_package
from roster.sources.storage import scratch_path

# Keys a body must hold before any table lookup, per operation.
REQUIRED_KEYS = {
    "register": ("username", "email"),
    "login": ("email",),
    "change_password": ("old_password",),
}
# Clock gaps reported by the late-request report, in seconds.
LATE_SECONDS = 3600
AHEAD_SECONDS = -60
# Idle gap that closes a session, and the window for client retries.
SESSION_GAP_SECONDS = 30 * 60
RETRY_SECONDS = 60
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Time buckets in which request chains are first cut, per key.
CHAIN_BUCKET_SECONDS = 3600


def parse_requests(log: DataFrame) -> DataFrame:
    """Decoded bodies of register, login, update and change_password requests."""
    reqs = requests_of(log, *BODY_OPS)
    out = decode_bodies(reqs, BODY_KEYS)
    cols = ["seq", "op", "valid"]
    for k in BODY_KEYS:
        cols += [f"has_{k}", k]
    return out.select(*cols)


def label_outcomes(log: DataFrame) -> DataFrame:
    """Status decided by the body alone: 400 malformed, 500 for a missing
    required key, null when later checks decide."""
    reqs = decode_bodies(requests_of(log, *BODY_OPS), tuple({k for v in REQUIRED_KEYS.values() for k in v}))
    missing = F.lit(False)
    for op, keys in REQUIRED_KEYS.items():
        lacks = F.lit(False)
        for k in keys:
            lacks = lacks | ~F.col(f"has_{k}")
        missing = missing | ((F.col("op") == op) & lacks)
    status = F.when(~F.col("valid"), F.lit(400)).when(missing, F.lit(500))
    message = F.when(~F.col("valid"), F.lit(schemas.MSG_MALFORMED)).when(missing, F.lit(schemas.MSG_INVALID))
    return reqs.select("seq", "op", status.cast("int").alias("status"), message.alias("message"))


def body_problem(body: F.Column, parsed: F.Column) -> F.Column:
    """Why a body that is not a strict JSON object cannot be decoded."""
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(body.rlike(r"\A\s*\z"), F.lit("empty_body"))
        .when(parsed.isNull() & J.repeats_keys(body), F.lit("duplicate_key"))
        .when(parsed.isNull(), F.lit("not_json"))
        .otherwise(F.lit("not_object"))
    )


def quarantine_malformed_requests(log: DataFrame, quarantine_path: str | None = None, passed_path: str | None = None):
    """Split body-carrying requests into undecodable ones ``(seq, op, body,
    reason)`` and decodable ones.  Returns ``(quarantined, passed)``; each
    is written to its own table when a path is given.

    Only bodies that fail the strict parse reach the Python re-read that
    tells repeated keys from other syntax errors.
    """
    spark = log.sparkSession
    ship_package(spark)
    reqs = requests_of(log, *BODY_OPS).withColumn("_v", J.strict_json("body"))
    decodable = J.is_json_object("_v")
    good = reqs.filter(decodable).drop("_v")
    bad = reqs.filter(~decodable).select(
        "seq", "op", "body", body_problem(F.col("body"), F.col("_v")).alias("reason")
    )
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)
        bad = spark.read.parquet(quarantine_path)
    if passed_path:
        good.write.mode("errorifexists").parquet(passed_path)
        good = spark.read.parquet(passed_path)
    return bad, good


def orphan_account_requests(users: DataFrame, log: DataFrame) -> DataFrame:
    """Id-addressed requests whose id is null or names no account."""
    ids = users.select(F.col("id").alias("user_id")).filter(F.col("user_id").isNotNull()).distinct()
    reqs = requests_of(log, *ID_OPS).select("seq", "op", "user_id")
    return reqs.join(ids, "user_id", "left_anti").select("seq", "op", "user_id")


def request_volume_hourly(log: DataFrame) -> DataFrame:
    """Requests and distinct non-null accounts per UTC hour and operation."""
    return (
        dedupe(log)
        .groupBy(utc_hour("received_at").alias("hour"), "op")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("accounts"))
    )


def late_request_report(log: DataFrame) -> DataFrame:
    """Requests whose client clock is over an hour behind ('late') or over a
    minute ahead ('ahead') of their arrival."""
    lag = seconds_between("received_at", "sent_at")
    df = dedupe(log).filter(F.col("sent_at").isNotNull()).select("seq", "op", lag.alias("lag_seconds"))
    kind = F.when(F.col("lag_seconds") > LATE_SECONDS, F.lit("late")).when(
        F.col("lag_seconds") < AHEAD_SECONDS, F.lit("ahead")
    )
    return df.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def gap_chains(
    df: DataFrame, keys: list[str], gap_seconds: int, bucket_seconds: int = CHAIN_BUCKET_SECONDS
) -> DataFrame:
    """Add ``chain_first_seq``: rows of one key, in seq order, form a chain
    while each arrives at most ``gap_seconds`` after the previous one.

    Keys compare null-safely.  A key can hold a large share of all rows
    (a monitoring account), so chains are first cut within time buckets of
    ``bucket_seconds`` per key, in parallel.  Each bucket is then summed up
    in one row (its first and last time, its first seq and the seq starting
    its last piece), and only these rows are ordered per key to carry a
    chain from one bucket into the next.  The per-key step thus grows with
    the time span a key covers, never with its number of rows or pieces.
    Rows are assumed to arrive in seq order, so seq order is time order.
    """
    gap_us = F.lit(gap_seconds * 1_000_000)
    t = F.unix_micros("received_at")
    rows = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    w1 = Window.partitionBy(*keys, "_b").orderBy("seq")
    upto = w1.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_new", F.coalesce(F.col("_t") - F.lag("_t").over(w1) > gap_us, F.lit(True)))
    rows = rows.withColumn("_piece", F.sum(F.col("_new").cast("int")).over(upto)).withColumn(
        "_piece_seq", F.last(F.when(F.col("_new"), F.col("seq")), ignorenulls=True).over(upto)
    )
    buckets = rows.groupBy(*keys, "_b").agg(
        F.min("seq").alias("_first_seq"),
        F.min_by("_t", "seq").alias("_first_t"),
        F.max_by("_t", "seq").alias("_last_t"),
        F.max("_piece").alias("_pieces"),
        F.max(F.when(F.col("_new"), F.col("seq"))).alias("_last_piece_seq"),
    )
    w2 = Window.partitionBy(*keys).orderBy("_b")
    joined = F.coalesce(F.col("_first_t") - F.lag("_last_t").over(w2) <= gap_us, F.lit(False))
    # The chain a bucket hands on: its last piece's own start when it has
    # several pieces, else its first piece's start unless that piece
    # continues the previous bucket's chain.
    buckets = buckets.withColumn("_joined", joined).withColumn(
        "_hands_on",
        F.coalesce(
            F.when(F.col("_pieces") > 1, F.col("_last_piece_seq")),
            F.when(~F.col("_joined"), F.col("_first_seq")),
        ),
    )
    carried = F.last("_hands_on", ignorenulls=True).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_b").alias("_k_b"),
        F.when(F.col("_joined"), carried).otherwise(F.col("_first_seq")).alias("_head_seq"),
    )
    cond = [rows[k].eqNullSafe(buckets[f"_k_{k}"]) for k in keys] + [rows["_b"].eqNullSafe(buckets["_k_b"])]
    out = rows.join(buckets, cond).withColumn(
        "chain_first_seq", F.when(F.col("_piece") == 1, F.col("_head_seq")).otherwise(F.col("_piece_seq"))
    )
    return out.drop(
        "_t", "_b", "_new", "_piece", "_piece_seq", "_head_seq", "_k_b", *[f"_k_{k}" for k in keys]
    )


def request_sessions(
    log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = CHAIN_BUCKET_SECONDS
) -> DataFrame:
    """Sessions of each account's requests, split where more than
    ``gap_seconds`` pass between consecutive requests (by seq)."""
    df = dedupe(log.filter(F.col("user_id").isNotNull())).select("seq", "user_id", "received_at", "op")
    chained = gap_chains(df, ["user_id"], gap_seconds, bucket_seconds)
    return chained.groupBy("user_id", "chain_first_seq").agg(
        F.min_by("received_at", "seq").alias("session_start"),
        F.max_by("received_at", "seq").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.array_sort(F.collect_set("op")).alias("ops"),
    ).drop("chain_first_seq")


def search_term_top(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent search texts (null as empty), ties by UTF-8 byte order."""
    counts = (
        requests_of(log, "search")
        .groupBy(F.coalesce(F.col("query"), F.lit("")).alias("query"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.orderBy(F.desc("requests"), F.encode("query", "UTF-8"))
    # A global top-k: Spark plans the limit as a per-partition top-k and a
    # final merge of k rows per partition.
    top = counts.orderBy(F.desc("requests"), F.encode("query", "UTF-8")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "query", "requests")


def top_requested_accounts(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` user ids with the most requests, ties to the smaller id."""
    counts = (
        dedupe(log.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    top = counts.orderBy(F.desc("requests"), "user_id").limit(k)
    w = Window.orderBy(F.desc("requests"), "user_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "requests")


def client_retry_requests(
    log: DataFrame, within_seconds: int = RETRY_SECONDS, bucket_seconds: int = CHAIN_BUCKET_SECONDS
) -> DataFrame:
    """Requests repeating an earlier one's op, user_id, query and body (nulls
    equal) within ``within_seconds``; ``first_seq`` starts their chain.

    Requests are told apart by a digest, so no body is shuffled.
    """
    content = F.sha2(F.to_json(F.struct("user_id", "query", "body")), 256).alias("content")
    df = dedupe(log.select("seq", "op", "received_at", content))
    chained = gap_chains(df, ["op", "content"], within_seconds, bucket_seconds)
    return chained.filter(F.col("seq") != F.col("chain_first_seq")).select(
        "seq", "op", F.col("chain_first_seq").alias("first_seq")
    )


def distinct_active_accounts_daily_approx(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct user ids per UTC day (HyperLogLog++)."""
    return (
        log.filter(F.col("user_id").isNotNull())
        .groupBy(utc_date("received_at").alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("accounts"))
    )


def body_size_quantiles_approx(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and estimated median, 95th and 99th percentile of body
    length (code points) per operation."""
    df = dedupe(log.filter(F.col("body").isNotNull())).select("op", F.char_length("body").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.95, 0.99], accuracy)
    return df.groupBy("op").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "op",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# Jobs over a folder of tables.


def parse_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(log_table(spark, tables_dir))


def label_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_outcomes(log_table(spark, tables_dir))


def dedupe_request_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_request_log(log_table(spark, tables_dir), scratch_path(spark, "request-log"))


def quarantine_malformed_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad, _good = quarantine_malformed_requests(
        log_table(spark, tables_dir), scratch_path(spark, "quarantine"), scratch_path(spark, "decodable")
    )
    return bad


def orphan_account_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_account_requests(accounts_table(spark, tables_dir), log_table(spark, tables_dir))


def request_volume_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_volume_hourly(log_table(spark, tables_dir))


def late_request_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_request_report(log_table(spark, tables_dir))


def request_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_sessions(log_table(spark, tables_dir))


def search_term_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_term_top(log_table(spark, tables_dir))


def top_requested_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_requested_accounts(log_table(spark, tables_dir))


def client_retry_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_retry_requests(log_table(spark, tables_dir))


def distinct_active_accounts_daily_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_active_accounts_daily_approx(log_table(spark, tables_dir))


def body_size_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return body_size_quantiles_approx(log_table(spark, tables_dir))
