"""Reports that replay whole operations of the log against the table.

Each operation's requests are applied as one batch to the unchanged
starting table (the change jobs give the serial answer per batch); the
reports only count the outcomes, so nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.functions.timefns import utc_date
from roster.operators import changes, credentials, lookups
from roster.sources.accounts import accounts_table
from roster.sources.request_log import log_table, requests_of


def operation_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(op, seq, status)`` for register, update, delete, change_password,
    login and get, each applied alone to the starting table."""
    users = accounts_table(spark, tables_dir)
    log = log_table(spark, tables_dir)
    parts = {
        "register": changes.register_users(users, changes.register_requests(spark, tables_dir)).outcomes,
        "update": changes.update_users(users, changes.update_requests(spark, tables_dir)).outcomes,
        "delete": changes.delete_users(users, changes.delete_requests(spark, tables_dir)).outcomes,
        "change_password": changes.change_passwords(users, changes.password_requests(spark, tables_dir)).outcomes,
        "login": credentials.verify_logins(users, credentials.decoded_logins(spark, tables_dir)),
        "get": lookups.lookup_users(users, requests_of(log, "get")),
    }
    out = None
    for op, df in parts.items():
        part = df.select(F.lit(op).alias("op"), "seq", F.col("status").cast("int").alias("status"))
        out = part if out is None else out.unionByName(part)
    return out


def request_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rows per operation and status."""
    return operation_outcomes(spark, tables_dir).groupBy("op", "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


def accepted_registrations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations accepted (200), rejected (400) and invalid (500) per UTC
    day of arrival, all of the log's registrations applied in one batch."""
    users = accounts_table(spark, tables_dir)
    reqs = changes.register_requests(spark, tables_dir)
    outcomes = changes.register_users(users, reqs).outcomes
    days = reqs.select("seq", utc_date("received_at").alias("day"))
    return (
        outcomes.join(days, "seq")
        .groupBy("day")
        .agg(
            F.count_if(F.col("status") == 200).alias("accepted"),
            F.count_if(F.col("status") == 400).alias("rejected"),
            F.count_if(F.col("status") == 500).alias("invalid"),
        )
    )
