"""Backfills, notices, activity reports and the redacted log, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest

import serial_model as M
from roster.operators import account_activity as A
from roster.operators import backfills as B
from roster.operators import feed_changes as FC
from roster.operators import redaction, sql
from roster.sources.request_log import log_table, read_log

from compare import assert_same


@pytest.mark.parametrize("job", [B.backfill_progress_job, B.unlanded_removals_job, FC.seller_removal_notices_job])
def test_feed_jobs_match_sql(spark, tables, job):
    assert_same(job(spark, tables), tables, sql.load(job.__name__.removesuffix("_job")))


def _rows(tables, columns, where="true"):
    return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{tables}/account_requests.parquet' WHERE {where} ORDER BY seq").fetchall()


def _users(tables):
    return {r[0]: r[1:] for r in duckdb.sql(f"SELECT id, username, email, password FROM '{tables}/accounts.parquet'").fetchall()}


def test_new_accounts_of_a_week_are_estimated_from_stored_sketches(spark, tables, scratch_dir):
    log = log_table(spark, tables)
    A.add_weekly_activity(log.filter("seq % 2 = 0"), scratch_dir)
    A.add_weekly_activity(log.filter("seq % 3 = 0"), scratch_dir)
    got = {r.week_start: r.newly_active for r in A.newly_active_accounts_weekly(A.add_weekly_activity(log, scratch_dir)).collect()}
    weeks = defaultdict(set)
    for _, at, user_id in _rows(tables, "seq, received_at, user_id", "user_id IS NOT NULL"):
        weeks[at.date() - dt.timedelta(at.weekday())].add(user_id)
    assert got.keys() == weeks.keys()
    for week, accounts in weeks.items():
        before = weeks.get(week - dt.timedelta(7), set())
        assert abs(got[week] - len(accounts - before)) <= 0.05 * len(accounts | before)


def test_retention_matches_plain_counts(spark, tables):
    logins = _rows(tables, "seq, received_at, body", "op = 'login'")
    outcomes = M.login(_users(tables), [(seq, body) for seq, _, body in logins])
    days = defaultdict(set)
    for seq, at, _ in logins:
        if outcomes[seq][0] == 200:
            days[outcomes[seq][2]].add(at.date())
    expected = Counter((min(d), (x - min(d)).days) for d in days.values() for x in d)
    assert {(r.cohort_day, r.days_after): r.accounts for r in A.login_retention_daily_job(spark, tables).collect()} == expected


def test_takeover_trails_match_a_walk_through_the_steps(spark, tables):
    users, steps, owner = _users(tables), defaultdict(list), {}
    for uid in sorted(users):
        owner.setdefault(users[uid][1], uid)
    logins = _rows(tables, "seq, body", "op = 'login'")
    for seq, (status, _, uid) in M.login(users, logins).items():
        email = M.text((M.decode(dict(logins)[seq]) or {}).get("email"))
        if status == 200:
            steps[uid].append((seq, "enter"))
        elif status == 401 and email in owner:
            steps[owner[email]].append((seq, "fail"))
    for op, job in (("update", M.update), ("change_password", M.change_password)):
        for seq, (status, _, uid) in job(_users(tables), _rows(tables, "seq, user_id, body", f"op = '{op}'")).items():
            if status == 200:
                steps[uid].append((seq, "change"))
    expected = set()
    for uid, taken in steps.items():
        fails = []
        for (seq, kind), following in zip(sorted(taken), [*sorted(taken)[1:], (None, None)]):
            if kind == "enter" and len(fails) >= 3 and following[1] == "change":
                expected.add((uid, fails[0], len(fails), seq, following[0]))
            fails = [*fails, seq] if kind == "fail" else []
    got = A.account_takeover_trails_job(spark, tables).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_redacted_log_keeps_all_but_passwords(spark, tables, scratch_dir):
    def hidden(value):
        if isinstance(value, dict):
            secret = ("password", "old_password", "new_password")
            return {k: "***" if k.lower() in secret and v is not None else hidden(v) for k, v in value.items()}
        return [hidden(v) for v in value] if isinstance(value, list) else value

    copy = redaction.redact_request_log(log_table(spark, tables), os.path.join(scratch_dir, "copy"))
    rows = copy.collect()
    bodies = dict(_rows(tables, "seq, body"))
    assert len(rows) == len(bodies)
    for row in rows:
        body = bodies[row.seq]
        if body is None or M.decode(body) is None:
            assert row.body == (None if body is None else "")
        else:
            assert json.loads(row.body) == hidden(json.loads(body))
    again = redaction.redact_request_log(copy, os.path.join(scratch_dir, "again"))
    assert again.exceptAll(copy).isEmpty() and again.count() == len(rows)


def test_passwords_are_found_at_any_depth_and_in_any_spelling(spark, scratch_dir):
    # made-up bodies with secrets in odd places
    bodies = ['{"a":[{"PassWord":["x"]}]}', '{"\\u0070assword":"x"}', '{"password":null,"b":1.50}', '["password"]', "password=x", None]
    spark.createDataFrame([(k, "login", b) for k, b in enumerate(bodies)], "seq long, op string, body string").write.parquet(scratch_dir + "/log")
    out = redaction.redact_request_log(read_log(spark, scratch_dir + "/log"), scratch_dir + "/copy").orderBy("seq").collect()
    assert [r.body and json.loads(r.body) for r in out[:3]] == [{"a": [{"PassWord": "***"}]}, {"password": "***"}, {"password": None, "b": 1.5}]
    assert [r.body for r in out[3:]] == ["", "", None]


def test_backfills_are_not_paired_with_answers(spark):
    """Many requests and answers for one day: each request takes the next answer in time."""
    day = ["DATE'2024-12-01' AS start_date", "DATE'2024-12-01' AS end_date", "'removed_products' AS feed"]
    ranges = spark.range(50).selectExpr("id AS range_id", *day, "timestamp_seconds(id * 10) AS requested_at")
    answers = spark.range(45).selectExpr(*day, "timestamp_seconds(id * 10 + 5) AS fetched_at", "200 AS status", "'[]' AS body")
    out = B.backfill_progress(ranges, answers)
    joins = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("fetched_at" in line for line in joins)
    found = out.selectExpr("range_id", "covered_days", "unix_seconds(completed_at)").collect()
    assert sorted(map(tuple, found)) == [(i, int(i < 45), i * 10 + 5 if i < 45 else None) for i in range(50)]
