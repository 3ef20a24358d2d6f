"""Request-log jobs against their SQL statements."""

from __future__ import annotations

import pytest

from roster.operators import request_analytics as R
from roster.operators import sql

from compare import assert_same

JOBS = [
    "parse_requests",
    "label_outcomes",
    "dedupe_request_log",
    "quarantine_malformed_requests",
    "orphan_account_requests",
    "request_volume_hourly",
    "late_request_report",
    "request_sessions",
    "search_term_top",
    "top_requested_accounts",
    "client_retry_requests",
]


@pytest.mark.parametrize("name,job", [("request_sessions", R.request_sessions), ("client_retry_requests", R.client_retry_requests)])
def test_chains_do_not_depend_on_bucket_size(spark, tables, name, job):
    # Tiny buckets cut most chains into pieces that must be joined up again.
    assert_same(job(R.log_table(spark, tables), bucket_seconds=7), tables, sql.load(name))


def _serial_chains(rows, gap_seconds):
    """One pass per key in seq order: the plain definition of a chain."""
    out, last = {}, {}
    for seq, key, t in sorted(rows):
        prev = last.get(key)
        if prev is not None and (t - prev[1]).total_seconds() <= gap_seconds:
            out[seq] = prev[0]
        else:
            out[seq] = seq
        last[key] = (out[seq], t)
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 5, 60, 3600])
def test_gap_chains_match_a_serial_pass(spark, bucket_seconds):
    import datetime as dt
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows, seq = [], 0
    # A hot key with sparse requests (every gap wider than the limit), a hot
    # key with dense bursts that run across many buckets, a null key, and a
    # few quiet keys; equal times and gaps of exactly the limit included.
    clocks = {"sparse": 0.0, "dense": 0.0, None: 0.0, "a": 0.0, "b": 0.0}
    for _ in range(600):
        key = rng.choice(["sparse", "sparse", "dense", "dense", "dense", None, "a", "b"])
        step = {"sparse": rng.choice([4, 9, 30])}.get(key, rng.choice([0, 0.5, 1, 3, 3, 12]))
        clocks[key] += step
        seq += 1
        rows.append((seq, key, base + dt.timedelta(seconds=clocks[key])))
    rows.sort(key=lambda r: (r[2], r[0]))
    rows = [(i + 1, k, t) for i, (_, k, t) in enumerate(rows)]
    df = spark.createDataFrame(rows, "seq long, k string, received_at timestamp")
    got = {r["seq"]: r["chain_first_seq"] for r in R.gap_chains(df, ["k"], 3, bucket_seconds).collect()}
    assert got == _serial_chains(rows, 3)
