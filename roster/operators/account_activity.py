"""Who comes back, who is new, and whose password was probably guessed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions.timefns import utc_date
from roster.operators import changes
from roster.operators.credentials import decoded_logins, verify_logins
from roster.sources import storage
from roster.sources.accounts import accounts_table
from roster.sources.request_log import log_table

#: Binary logarithm of the ids that a week's sketch keeps: 16,384, for a standard error below 1 %.
SKETCH_SIZE = 14
#: Failed logins in a row that look like guessing.
MIN_FAILURES = 3


def add_weekly_activity(log: DataFrame, root: str) -> DataFrame:
    """Add the accounts that requests of ``log`` name to the weekly sketches under ``root``.

    Each week is one row with a theta sketch of its accounts, so later parts
    of a log are added without reading the earlier ones again; adding a part
    twice changes nothing.  Returns ``(week_start, accounts)`` as stored.
    """
    spark = log.sparkSession
    week = F.trunc(utc_date("received_at"), "week").alias("week_start")
    weeks = log.filter("user_id IS NOT NULL").groupBy(week).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("accounts"))
    current = storage.latest_snapshot(spark, root)
    if current is not None:
        weeks = spark.read.parquet(current).unionByName(weeks).groupBy("week_start").agg(F.theta_union_agg("accounts", SKETCH_SIZE).alias("accounts"))
    target = storage.next_snapshot(spark, root)
    weeks.write.parquet(target)
    return spark.read.parquet(target)


def newly_active_accounts_weekly(weeks: DataFrame) -> DataFrame:
    """Estimated accounts that are active in a week but were not in the one before."""
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("accounts").alias("before"))
    new = F.when(F.col("before").isNull(), F.col("accounts")).otherwise(F.theta_difference("accounts", "before"))
    return weeks.join(before, "week_start", "left").select("week_start", F.theta_sketch_estimate(new).alias("newly_active"))


def login_retention_daily(logins: DataFrame) -> DataFrame:
    """How many accounts of each first day log in again how many days later.

    ``logins`` has ``user_id`` and ``day`` of successful logins.
    """
    days = logins.select("user_id", "day").distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    return (
        days.join(first, "user_id")
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after"))
        .agg(F.count("*").alias("accounts"))
    )


def takeover_trails(steps: DataFrame, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Runs of failed logins that end in a successful one and a change to the account.

    ``steps`` has ``user_id``, ``seq`` and ``kind``: fail, enter or change.  A
    trail is at least ``min_failures`` fails, one enter and one change, with no
    other step of the account between them.
    """
    steps_of = Window.partitionBy("user_id").orderBy("seq")
    earlier = steps_of.rowsBetween(Window.unboundedPreceding, -1)
    placed = steps.select(
        "*",
        F.row_number().over(steps_of).alias("place"),
        F.lead(F.struct("seq", "kind")).over(steps_of).alias("then"),
        F.lead("seq").over(steps_of).alias("next_seq"),
        F.first("seq").over(steps_of).alias("first_seq"),
    )
    last_other = F.max(F.when(F.col("kind") != "fail", F.struct("place", "next_seq"))).over(earlier)
    placed = placed.withColumn("last_other", last_other)
    failures = F.col("place") - 1 - F.coalesce("last_other.place", F.lit(0))
    return (
        placed.withColumn("failures", failures.cast("long"))
        .filter((F.col("kind") == "enter") & (F.col("then.kind") == "change") & (F.col("failures") >= min_failures))
        .select(
            "user_id",
            F.coalesce("last_other.next_seq", "first_seq").alias("first_seq"),
            "failures",
            F.col("seq").alias("login_seq"),
            F.col("then.seq").alias("change_seq"),
        )
    )


# Jobs over a folder of tables.


def newly_active_accounts_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newly_active_accounts_weekly(add_weekly_activity(log_table(spark, tables_dir), storage.scratch_path(spark, "weekly-activity")))


def login_retention_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    logins = decoded_logins(spark, tables_dir)
    days = logins.select("seq", utc_date("received_at").alias("day"))
    succeeded = verify_logins(accounts_table(spark, tables_dir), logins).filter("status = 200")
    return login_retention_daily(succeeded.join(days, "seq"))


def account_takeover_trails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = accounts_table(spark, tables_dir)
    logins = decoded_logins(spark, tables_dir)
    # Written once, so that filtering by status does not check every password again.
    judged = storage.stored(verify_logins(users, logins, "acct_id").select("seq", "status", "acct_id"), "judged-logins")
    kind = F.when(F.col("status") == 200, "enter").otherwise("fail").alias("kind")
    steps = judged.filter("status IN (200, 401) AND acct_id IS NOT NULL").select(F.col("acct_id").alias("user_id"), "seq", kind)
    for result in (
        changes.update_users(users, changes.update_requests(spark, tables_dir)),
        changes.change_passwords(users, changes.password_requests(spark, tables_dir)),
    ):
        steps = steps.unionByName(result.outcomes.filter("status = 200").select("user_id", "seq", F.lit("change").alias("kind")))
    return takeover_trails(steps)
