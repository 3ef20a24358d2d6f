"""Answers to whole logs, against a model that takes one request at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import duckdb
import pytest

import serial_model as M
from roster import schemas
from roster.operators import conflicts, replay
from roster.sources.accounts import accounts_table
from roster.sources.request_log import dedupe, log_table
from roster.streaming import request_apply, request_streams


def answers_of(result):
    return {r.seq: (r.status, r.message, r.user_id) for r in result.answers.collect()}


def assert_table(result, users):
    """The table after the replay; changed passwords verify against the last one accepted."""
    new = {r.id: (r.username, r.email, r.password) for r in result.users.collect()}
    assert new.keys() == users.keys()
    for uid, (name, email, password) in users.items():
        assert new[uid][:2] == (name, email)
        assert M.matches(new[uid][2], password[1]) if isinstance(password, tuple) else new[uid][2] == password


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_log_is_answered_as_if_one_at_a_time(spark, data_root, name):
    folder = os.path.join(data_root, name)
    read = lambda table, columns: duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()
    users = {r[0]: r[1:] for r in read("accounts", "id, username, email, password")}
    expected = M.replay(users, read("account_requests", "seq, op, user_id, body"))
    result = replay.replay(accounts_table(spark, folder), dedupe(log_table(spark, folder)))
    assert answers_of(result) == expected
    assert_table(result, users)


def made_up_log(seed: int) -> tuple[dict, list]:
    """A made-up table and log with few names, so that most requests meet, new accounts included."""
    rng = random.Random(seed)
    users = {k: (rng.choice("pqrs"), f"{k}@x", None) for k in range(1, 6)}
    log = []
    for seq in range(1, 260):
        op = rng.choice(["register", "register", "login", "update", "update", "change_password", "delete", "get", "logout"])
        email, word = f"{rng.randrange(12)}@x", lambda: rng.choice(["one", "two", None])
        body = {
            "register": {"username": rng.choice("pqrstuvwxyz"), "email": email, "password": rng.choice(["one", "two", "one", None])},
            "login": {"email": email, "password": word()},
            "update": rng.choice([{"email": email}, {"username": rng.choice("pqrst"), "email": email}, {"username": "t"}, {}, {"email": None}]),
            "change_password": {"old_password": word(), "new_password": word()},
        }.get(op)
        log.append((seq, op, rng.randrange(14) if op in ("update", "change_password", "delete", "get") else None, None if body is None else json.dumps(body)))
    return users, log


@pytest.mark.parametrize("seed,serial_rows", [(1, 1_000_000), (2, 0)])
def test_accounts_of_the_log_are_changed_by_it(spark, monkeypatch, seed, serial_rows):
    monkeypatch.setattr(conflicts, "SERIAL_ROWS", serial_rows)  # 0: rounds alone
    users, log = made_up_log(seed)
    table = spark.createDataFrame([(k, *v) for k, v in users.items()], "id long, username string, email string, password string")
    result = replay.replay(table, spark.createDataFrame(log, "seq long, op string, user_id long, body string"))
    expected = M.replay(users, log)
    assert answers_of(result) == expected
    assert_table(result, users)


def test_long_chains_of_conflicts_need_no_more_rounds(spark, monkeypatch):
    rounds = []
    verdicts = conflicts._verdicts
    monkeypatch.setattr(conflicts, "_verdicts", lambda *args: rounds.append(1) or verdicts(*args))
    asks = [(k, f"+{k}", kind, f"{(k + shift) // 2}", True, f"{(k + shift) // 2}", False) for k in range(3000) for kind, shift in (("username", 0), ("email", 1))]
    found = conflicts.settle(spark.createDataFrame(asks, conflicts.MOVES)).collect()
    assert {r.seq: r.accepted for r in found} == {k: k % 2 == 0 for k in range(3000)} and len(rounds) == 1


def test_live_table_does_not_depend_on_micro_batches(spark, scratch_dir):
    users, log = made_up_log(3)
    spark.createDataFrame([(k, *v) for k, v in users.items()], schemas.ACCOUNTS).write.parquet(scratch_dir + "/start")
    for seqs in (range(1, 100), range(90, 200), range(200, 260)):  # the second delivery repeats some requests
        rows = [(r[0], dt.datetime(2024, 11, 1), None, r[1], r[2], None, r[3]) for r in log if r[0] in seqs]
        spark.createDataFrame(rows, schemas.REQUEST_LOG).write.mode("append").parquet(scratch_dir + "/log")
        stream = request_streams.request_stream(spark, scratch_dir + "/log")
        request_streams.run_to_end(request_apply.apply_request_stream(stream, scratch_dir + "/start", scratch_dir + "/live", scratch_dir + "/checkpoint"))
    expected = M.replay(users, log)
    changes = {seq for seq, op, *_ in log if op in request_apply.CHANGE_OPS}
    outcomes = request_apply.stream_outcomes(spark, scratch_dir + "/live").collect()
    assert {r.seq: (r.status, r.message, r.user_id) for r in outcomes} == {seq: expected[seq] for seq in changes}
    live = request_apply.current_users(spark, scratch_dir + "/live", scratch_dir + "/start").collect()
    assert {r.id: (r.username, r.email) for r in live} == {k: v[:2] for k, v in users.items()}
