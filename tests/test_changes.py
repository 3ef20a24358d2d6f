"""Batch table changes against a one-request-at-a-time model.

Each job must give, for a whole batch, the outcomes and the final table
that applying the requests one by one in seq order gives.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import os

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import serial_model as M
from roster import schemas
from roster.operators import changes as C
from roster.operators import conflicts
from roster.sources.request_log import decode_bodies


def _users(tables):
    rows = duckdb.sql(
        f"SELECT id, username, email, password FROM read_parquet('{os.path.join(tables, 'accounts.parquet')}')"
    ).fetchall()
    return {r[0]: (r[1], r[2], r[3]) for r in rows}


def _requests(tables, op):
    return duckdb.sql(
        f"SELECT DISTINCT seq, user_id, body FROM read_parquet('{os.path.join(tables, 'account_requests.parquet')}') "
        f"WHERE op = '{op}'"
    ).fetchall()


def _outcomes(df):
    return {r["seq"]: (r["status"], r["message"], r["user_id"]) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_register_matches_serial(spark, folder):
    users = _users(folder)
    expected = M.register(users, [(s, b) for s, _, b in _requests(folder, "register")])
    result = C.register_users(C.accounts_table(spark, folder), C.register_requests(spark, folder))
    assert _outcomes(result.outcomes) == expected
    new = {r["id"]: (r["username"], r["email"], r["password"]) for r in result.users.collect()}
    assert new.keys() == users.keys()
    for uid, (name, email, pw) in users.items():
        assert new[uid][:2] == (name, email)
        if uid in {o[2] for o in expected.values() if o[0] == 200}:
            assert M.matches(new[uid][2], pw)
        else:
            assert new[uid][2] == pw


def test_update_matches_serial(spark, folder):
    users = _users(folder)
    expected = M.update(users, _requests(folder, "update"))
    result = C.update_users(C.accounts_table(spark, folder), C.update_requests(spark, folder))
    assert _outcomes(result.outcomes) == expected
    new = {r["id"]: (r["username"], r["email"], r["password"]) for r in result.users.collect()}
    assert new == users


def test_delete_matches_serial(spark, folder):
    users = _users(folder)
    expected = M.delete(users, [(s, u) for s, u, _ in _requests(folder, "delete")])
    result = C.delete_users(C.accounts_table(spark, folder), C.delete_requests(spark, folder))
    assert _outcomes(result.outcomes) == expected
    assert {r["id"] for r in result.users.collect()} == set(users)


def test_change_passwords_matches_serial(spark, folder):
    users = _users(folder)
    expected = M.change_password(users, _requests(folder, "change_password"))
    result = C.change_passwords(C.accounts_table(spark, folder), C.password_requests(spark, folder))
    assert _outcomes(result.outcomes) == expected
    new = {r["id"]: r["password"] for r in result.users.collect()}
    assert new.keys() == users.keys()
    for uid, (_, _, pw) in users.items():
        if isinstance(pw, tuple):
            assert M.matches(new[uid], pw[1])
        else:
            assert new[uid] == pw


# Small random batches over few distinct keys, so that requests collide.

NAMES = st.sampled_from(["ann", "bob", "Ann", "cy", "é", "é"])
EMAILS = st.sampled_from(["a@x", "b@x", "A@x", "c@x ", "d@x"])
PASSWORDS = st.sampled_from(["p", "q", "", "pw"])


@st.composite
def register_batches(draw):
    n = draw(st.integers(1, 12))
    out = []
    for seq in range(1, n + 1):
        kind = draw(st.integers(0, 9))
        if kind == 0:
            out.append((seq, "{'username': 'x'}"))
            continue
        body = {}
        if kind != 1:
            body["username"] = draw(st.one_of(NAMES, st.none()) if kind == 2 else NAMES)
        body["email"] = draw(EMAILS)
        if kind != 3:
            body["password"] = draw(PASSWORDS)
        out.append((seq, json.dumps(body)))
    return draw(st.permutations(out))


@st.composite
def update_batches(draw):
    n = draw(st.integers(1, 12))
    out = []
    for seq in range(1, n + 1):
        uid = draw(st.integers(1, 4))
        body = {}
        if draw(st.booleans()):
            body["username"] = draw(NAMES)
        if draw(st.integers(0, 3)) > 0:
            body["email"] = draw(st.one_of(EMAILS, st.none()) if seq % 5 == 0 else EMAILS)
        out.append((seq, uid, json.dumps(body)))
    return out


@st.composite
def password_batches(draw):
    n = draw(st.integers(1, 12))
    return [
        (seq, draw(st.integers(1, 4)), json.dumps({"old_password": draw(PASSWORDS), "new_password": draw(PASSWORDS)}))
        for seq in range(1, n + 1)
    ]


def _hash(salt, password):
    return f"sha256${salt}${hmac.new(salt.encode(), password.encode(), hashlib.sha256).hexdigest()}"


# A made-up starting table: three accounts with known passwords.
START = {
    1: ("ann", "a@x", _hash("S1saltsaltsalt01", "p")),
    2: ("bob", "b@x", _hash("S2saltsaltsalt02", "q")),
    3: ("ann", "d@x", None),
}


def _users_df(spark, users):
    return spark.createDataFrame([(k, *v) for k, v in users.items()], schemas.ACCOUNTS)


def _requests_df(spark, rows, keys):
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, body string")
    return decode_bodies(df, keys)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=register_batches())
def test_register_random_batches(spark, batch):
    users = dict(START)
    expected = M.register(users, list(batch))
    reqs = _requests_df(spark, [(s, None, b) for s, b in batch], ("username", "email", "password"))
    result = C.register_users(_users_df(spark, START), reqs)
    assert _outcomes(result.outcomes) == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=update_batches())
def test_update_random_batches(spark, batch):
    users = dict(START)
    expected = M.update(users, list(batch))
    result = C.update_users(_users_df(spark, START), _requests_df(spark, batch, ("username", "email")))
    assert _outcomes(result.outcomes) == expected
    assert {r["id"]: (r["username"], r["email"], r["password"]) for r in result.users.collect()} == users


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=password_batches())
def test_change_passwords_random_batches(spark, batch):
    users = dict(START)
    expected = M.change_password(users, list(batch))
    reqs = _requests_df(spark, batch, ("old_password", "new_password"))
    result = C.change_passwords(_users_df(spark, START), reqs)
    assert _outcomes(result.outcomes) == expected


def test_a_busy_account_is_not_gone_through_for_every_request(spark):
    """No window reads on to its last row, which would take the square of an account's requests."""
    moves = spark.createDataFrame([], conflicts.MOVES)
    users = spark.createDataFrame([(1, "a", "a@example", None)], schemas.ACCOUNTS)
    columns = "seq long, user_id long, valid boolean, has_old_password boolean, old_password string, has_new_password boolean, new_password string"
    frames = []
    keep = C._chain_members
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(C, "_chain_members", lambda starts, links: frames.append(links) or keep(starts, links))
        C.change_passwords(users, spark.createDataFrame([], columns))
    analyzed = [rows._jdf.queryExecution().analyzed().toString().lower() for rows in (conflicts._verdicts(moves, 1), *frames)]
    assert len(analyzed) == 2 and all("unboundedpreceding" in plan and "unboundedfollowing" not in plan for plan in analyzed)
