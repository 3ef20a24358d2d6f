"""Live watches over a log that arrives in parts and again, against a walk through the whole log."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

import serial_model as M
from roster import schemas
from roster.sources.accounts import accounts_table
from roster.sources.request_log import log_table
from roster.streaming import account_watch as W
from roster.streaming.request_streams import request_stream, run_to_end

MINUTES = lambda n: dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def known(tables):
    """Requests once, in order, with the outcome of each login; and the accounts."""
    log = duckdb.sql(f"SELECT DISTINCT seq, received_at AT TIME ZONE 'UTC', op, user_id, body FROM '{tables}/account_requests.parquet' ORDER BY seq").fetchall()
    users = {r[0]: r[1:] for r in duckdb.sql(f"SELECT id, username, email, password FROM '{tables}/accounts.parquet'").fetchall()}
    logins = M.login(users, [(r[0], r[4]) for r in log if r[2] == "login"])
    return log, users, logins


def run_in_parts(spark, tables, folder, watch, read):
    """Deliver the log in two parts and then whole, restarting the stream from its checkpoint each time."""
    log = log_table(spark, tables)
    middle = log.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    for part in (f"seq <= {middle}", f"seq > {middle}", "true"):
        log.filter(part).write.mode("append").parquet(folder + "/log")
        run_to_end(watch(accounts_table(spark, tables), request_stream(spark, folder + "/log"), folder + "/out", folder + "/checkpoint"))
    rows = [tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in read(spark, folder + "/out").collect()]
    assert len(rows) == len(set(rows)) > 0
    return set(rows)


def sent_email(body):
    return M.text((M.decode(body) or {}).get("email"))


def test_changes_without_login(spark, tables, known, scratch_dir):
    log, users, logins = known
    visits = defaultdict(list)
    for seq, at, op, user_id, _ in log:
        if op == "login":
            user_id = logins[seq][2]
        if op not in ("login", "get", "update", "delete", "change_password") or user_id not in users:
            continue
        if not visits[user_id] or at - visits[user_id][-1][-1][0] > MINUTES(30):
            visits[user_id].append([])
        visits[user_id][-1].append((at, op))
    expected = set()
    for user_id, found in visits.items():
        for visit in found:
            ops = [op for _, op in visit]
            if "login" not in ops and {"update", "delete"} & set(ops):
                expected.add((user_id, visit[0][0], visit[-1][0], ops.count("update"), ops.count("delete")))
    assert run_in_parts(spark, tables, scratch_dir, W.changes_without_login, W.read_changes_without_login) == expected


def test_password_changes_after_failed_logins(spark, tables, known, scratch_dir):
    log, users, logins = known
    owner = {}
    for uid in sorted(users):
        owner.setdefault(users[uid][1], uid)
    statuses = M.change_password(dict(users), [(r[0], r[3], r[4]) for r in log if r[2] == "change_password"])
    failed, expected = defaultdict(list), set()
    for seq, at, op, user_id, body in log:
        if op == "login" and logins[seq][0] == 401:
            failed[owner.get(sent_email(body))].append(at)
        elif op == "change_password" and user_id is not None:
            recent = [x for x in failed[user_id] if at - x <= MINUTES(10)]
            if recent:
                expected.add((seq, user_id, statuses[seq][0], len(recent), max(recent)))
    assert run_in_parts(spark, tables, scratch_dir, W.password_change_after_failed_login, W.read_password_changes) == expected


def test_lockouts(spark, tables, known, scratch_dir):
    log, _, logins = known
    attempts = defaultdict(list)
    for seq, at, op, _, body in log:
        if op == "login" and sent_email(body) is not None:
            attempts[sent_email(body)].append((at, logins[seq][0]))
    expected = set()
    for email, tries in attempts.items():
        failures = 0
        while tries:
            at, status = tries.pop(0)
            failures = failures + 1 if status == 401 else 0 if status == 200 else failures
            if failures == 5:
                refused = [status for later, status in tries if later < at + MINUTES(10)]
                expected.add((email, at, len(refused), refused.count(200)))
                tries, failures = tries[len(refused) :], 0
    assert run_in_parts(spark, tables, scratch_dir, W.login_lockouts, W.read_lockouts) == expected


def test_accounts_of_one_group_keep_their_own_visits(spark, scratch_dir, monkeypatch):
    """Made-up requests of two accounts, delivered one after the other and then again."""
    monkeypatch.setattr(W, "GROUPS", 1)
    users = spark.createDataFrame([(1, "a", "a@example", None), (2, "b", "b@example", None)], schemas.ACCOUNTS)
    start = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    steps = [(1, 0, "get", 1), (2, 1, "delete", 2), (3, 20, "update", 1), (4, 60, "update", 2), (5, 45, "update", 1)]
    log = [(seq, start + MINUTES(after), None, op, user_id, None, None) for seq, after, op, user_id in steps]
    for part in (log[:2], log[2:], log):
        spark.createDataFrame(part, schemas.REQUEST_LOG).write.mode("append").parquet(scratch_dir + "/log")
        run_to_end(W.changes_without_login(users, request_stream(spark, scratch_dir + "/log"), scratch_dir + "/out", scratch_dir + "/checkpoint"))
    visits = W.read_changes_without_login(spark, scratch_dir + "/out").selectExpr("user_id", "minute(visit_start)", "timestampdiff(MINUTE, visit_start, visit_end)", "updates", "deletes")
    assert sorted(tuple(r) for r in visits.collect()) == [(1, 0, 45, 2, 0), (2, 0, 0, 1, 0), (2, 1, 0, 0, 1)]
