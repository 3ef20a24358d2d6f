"""Approximate reports within their stated error, and outcome reports
against the one-request-at-a-time model."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

import serial_model as M
from roster.operators import feed_analytics as FA
from roster.operators import request_analytics as R
from roster.plans import outcome_reports as O

from compare import duck


def _exact(tables, sql):
    return duck(tables).sql(sql).fetchall()


def test_distinct_active_accounts_within_five_percent(spark, tables):
    exact = dict(
        _exact(
            tables,
            "SELECT CAST(received_at AS DATE), count(DISTINCT user_id) FROM account_requests "
            "WHERE user_id IS NOT NULL GROUP BY 1",
        )
    )
    got = {r["day"]: r["accounts"] for r in R.distinct_active_accounts_daily_approx_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_distinct_removed_products_within_five_percent(spark, tables):
    exact = {
        (f, w): n
        for f, w, n in _exact(
            tables,
            "SELECT feed, CAST(date_trunc('week', removed_on) AS DATE), count(DISTINCT "
            "CASE WHEN json_type(record, '$.productId') IN ('UBIGINT', 'BIGINT') "
            "THEN TRY_CAST(json_extract_string(record, '$.productId') AS BIGINT) "
            "WHEN regexp_full_match(json_extract_string(record, '$.productId'), '[0-9]+') "
            "THEN TRY_CAST(json_extract_string(record, '$.productId') AS BIGINT) END) "
            "FROM feed_store GROUP BY 1, 2",
        )
    }
    got = {(r["feed"], r["week_start"]): r["products"] for r in FA.distinct_removed_products_approx_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_body_size_quantiles_within_one_percent_rank(spark, tables):
    rows = _exact(
        tables,
        "SELECT op, length(body) FROM (SELECT DISTINCT seq, op, body FROM account_requests) WHERE body IS NOT NULL",
    )
    by_op: dict[str, list[int]] = {}
    for op, n in rows:
        by_op.setdefault(op, []).append(n)
    got = {r["op"]: r for r in R.body_size_quantiles_approx_job(spark, tables).collect()}
    assert got.keys() == by_op.keys()
    for op, lengths in by_op.items():
        lengths.sort()
        n = len(lengths)
        assert got[op]["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = got[op][name]
            assert value in lengths
            lo = lengths.index(value)
            hi = n - 1 - lengths[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (op, name, value)


def _log(tables):
    path = os.path.join(tables, "account_requests.parquet")
    return duckdb.sql(
        f"SELECT DISTINCT seq, received_at, op, user_id, body FROM read_parquet('{path}')"
    ).fetchall()


def _accounts(tables):
    path = os.path.join(tables, "accounts.parquet")
    return {r[0]: (r[1], r[2], r[3]) for r in duckdb.sql(f"SELECT * FROM read_parquet('{path}')").fetchall()}


def test_request_outcome_counts_match_serial(spark, tables):
    log = _log(tables)
    start = _accounts(tables)

    def of(op):
        return [r for r in log if r[2] == op]

    outcomes = {
        "register": M.register(dict(start), [(r[0], r[4]) for r in of("register")]),
        "update": M.update(dict(start), [(r[0], r[3], r[4]) for r in of("update")]),
        "delete": M.delete(dict(start), [(r[0], r[3]) for r in of("delete")]),
        "change_password": M.change_password(dict(start), [(r[0], r[3], r[4]) for r in of("change_password")]),
        "login": M.login(dict(start), [(r[0], r[4]) for r in of("login")]),
        "get": {r[0]: (200 if r[3] in start else 404,) for r in of("get")},
    }
    expected = Counter()
    for op, out in outcomes.items():
        for o in out.values():
            expected[(op, o[0])] += 1
    got = {(r["op"], r["status"]): r["requests"] for r in O.request_outcome_counts(spark, tables).collect()}
    assert got == dict(expected)


def test_accepted_registrations_daily_match_serial(spark, tables):
    log = _log(tables)
    regs = [r for r in log if r[2] == "register"]
    out = M.register(_accounts(tables), [(r[0], r[4]) for r in regs])
    expected: dict = {}
    for seq, received_at, *_ in regs:
        day = received_at.date()
        row = expected.setdefault(day, [0, 0, 0])
        row[{200: 0, 400: 1, 500: 2}[out[seq][0]]] += 1
    got = {r["day"]: [r["accepted"], r["rejected"], r["invalid"]] for r in O.accepted_registrations_daily(spark, tables).collect()}
    assert got == expected
