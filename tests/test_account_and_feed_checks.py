"""Constraint enforcement, login patterns and feed changes against their SQL
statements and small made-up tables."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from roster.operators import changes, credentials, feed_changes, quality, sql
from roster.sources.accounts import accounts_table

from compare import assert_same

JOBS = [
    ("enforce_account_constraints", quality.enforce_account_constraints_job),
    ("login_lockout_candidates", credentials.login_lockout_candidates_job),
    ("feed_answer_changes", feed_changes.feed_answer_changes_job),
    ("feed_removal_reasons_daily", feed_changes.feed_removal_reasons_daily_job),
    ("relisted_under_new_id", feed_changes.relisted_under_new_id_job),
]


@pytest.mark.parametrize("name,job", JOBS)
def test_jobs_match_sql(spark, tables, name, job):
    assert_same(job(spark, tables), tables, sql.load(name))


def test_accepted_accounts_pass_again(spark, tables, tmp_path):
    first = str(tmp_path / "accepted")
    quality.enforce_account_constraints(accounts_table(spark, tables), first, str(tmp_path / "rejected"))
    again = quality.enforce_account_constraints(
        spark.read.parquet(first), str(tmp_path / "accepted2"), str(tmp_path / "rejected2")
    )
    assert again.filter("NOT accepted").isEmpty()


def test_sprayed_password(spark):
    # Made-up accounts and logins: one password tried on three emails, twice on the first.
    users = credentials.hash_passwords(
        spark.createDataFrame(
            [(1, "a", "a@x", "spring", "s1"), (2, "b", "b@x", "other", "s2"), (3, "c", "c@x", "third", "s3")],
            "id bigint, username string, email string, password string, salt string",
        ),
        salt="salt", out="stored",
    ).withColumnRenamed("stored", "password")
    day = dt.datetime(2024, 12, 1, 12)
    tries = ["b@x", "b@x", "c@x", "nobody@x", "a@x"]
    logins = spark.createDataFrame(
        [(i, day, True, True, email, "spring") for i, email in enumerate(tries)]
        + [(10, day, True, True, "b@x", "rare"), (11, day, True, True, "b@x", None)],
        "seq bigint, received_at timestamp, valid boolean, has_email boolean, email string, password string",
    )
    got = [tuple(r) for r in credentials.password_spraying_daily(users, logins, min_emails=3).collect()]
    assert got == [(day.date(), hashlib.sha256(b"spring").hexdigest(), 3, 4, 1)]


def test_latest_value_is_carried_over_spans(spark, monkeypatch):
    monkeypatch.setattr(changes, "SPAN", 3)
    rows = [(1, seq, f"v{seq}" if seq in (2, 7) else None) for seq in range(12)] + [(None, 20, "n")]
    df = spark.createDataFrame(rows, "user_id bigint, seq bigint, v string")
    got = {r.seq: r.out for r in changes.latest_before(df, "user_id", "seq", df.v, "out").collect()}
    assert got == {seq: None if seq <= 2 else "v2" if seq <= 7 else "v7" for seq in range(12)} | {20: None}


def test_password_hashes_are_read_from_storage(spark, tables):
    assert credentials.hash_passwords_job(spark, tables).inputFiles()
