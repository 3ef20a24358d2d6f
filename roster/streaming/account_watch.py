"""Watches over single accounts and emails, kept current from the request log as a stream.

Each watch is a small state machine per key.  A micro-batch hands a key's
requests over in ``seq`` order, the machine's state lies in the streaming
checkpoint, and the findings that changed are written to a ``batch_id``
partition of the output folder.  The newest version of a finding counts, so
open visits and locks are reported at once and corrected later, and none waits
for a watermark.

A state holds the last ``seq`` it has seen, which drops repeated deliveries.
So it does not grow with the log; new requests of a key have to arrive in
order, over micro-batches, as the log gives them.

Keys are dealt into a fixed number of groups, and a group's states are stored
together.  Calling Python for a group takes far longer than a request does, so
millions of accounts with a few requests each are followed quickly.  A
checkpoint belongs to its number of groups.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.functions import passwords as P
from roster.operators.credentials import successful_logins
from roster.session import ship_package
from roster.sources.request_log import decode_bodies
from roster.streaming.request_streams import read_window_counts, start_updates

SECOND = 1_000_000
#: Groups that the watched keys are dealt into.
GROUPS = 1 << 12
#: A visit ends when an account has been idle for longer.
IDLE = 30 * 60 * SECOND
#: How long before a password change a failed login still counts.
GUESSING = 600 * SECOND
#: Failed logins that lock an email, and how long it stays locked.
MAX_FAILURES, PAUSE = 5, 10 * 60 * SECOND


class Watch:
    """One key's state; ``take`` reads a request and notes findings by their own key."""

    #: Columns of a finding; the first identifies it.
    columns = ""
    start: dict = {}

    def __init__(self, saved: dict | None):
        self.state = saved or {"seq": None, **self.start}
        self.findings: dict = {}

    def take(self, row) -> None:
        raise NotImplementedError


class Visits(Watch):
    """Visits of an account, with the changes made and whether anybody logged in."""

    columns = "visit_start long, visit_end long, updates long, deletes long, logins long"
    start = {"visit": None}

    def take(self, row) -> None:
        visit = self.state["visit"]
        if visit is None or row.at - visit[1] > IDLE:
            visit = self.state["visit"] = [row.at, row.at, 0, 0, 0]
        visit[1] = row.at
        for place, kind in enumerate(("update", "delete", "login"), 2):
            visit[place] += row.kind == kind
        if visit[2] or visit[3]:
            self.findings[visit[0]] = list(visit)


class Guesses(Watch):
    """Password changes of an account that follow failed logins, with their outcome."""

    columns = "seq long, status long, failures long, last_failed_at long"
    start = {"failed": [], "password": None}

    def take(self, row) -> None:
        failed = self.state["failed"] = [at for at in self.state["failed"] if row.at - at <= GUESSING]
        if row.kind == "login":
            failed.append(row.at)
            return
        password = self.state["password"]
        right = row.stored_ok if password is None else row.old_digest == password
        if not row.valid:
            status = 400
        elif row.old_digest is None:
            status = 500
        elif not right:
            status = 401
        elif row.new_digest is None:
            status = 500
        else:
            status, self.state["password"] = 200, row.new_digest
        if failed:
            self.findings[row.seq] = [row.seq, status, len(failed), max(failed)]


class Lockouts(Watch):
    """Locks of an email after repeated failed logins, with the logins refused meanwhile."""

    columns = "locked_at long, refused long, refused_valid long"
    start = {"failures": 0, "lock": None}

    def take(self, row) -> None:
        lock = self.state["lock"]
        if lock is not None and row.at < lock[0] + PAUSE:
            lock[1] += 1
            lock[2] += row.status == 200
            self.findings[lock[0]] = list(lock)
            return
        if lock is not None:
            self.state |= self.start
        if row.status == 401:
            self.state["failures"] += 1
        elif row.status == 200:
            self.state["failures"] = 0
        if self.state["failures"] >= MAX_FAILURES:
            lock = self.state["lock"] = [row.at, 0, 0]
            self.findings[row.at] = list(lock)


def _followed(steps: DataFrame, key: str, watch: type[Watch]) -> DataFrame:
    """The findings that change with each micro-batch of ``steps``, which need ``seq`` and ``at``."""
    names = [c.split()[0] for c in watch.columns.split(", ")]

    def run(_group: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        states = dict(json.loads(state.get[0])) if state.exists else {}
        follows: dict = {}
        rows = [row for frame in frames for row in frame.itertuples(index=False)]
        for row in sorted(rows, key=lambda row: row.seq):
            of = getattr(row, key)
            if of in states and row.seq <= states[of]["seq"]:
                continue
            if of not in follows:
                follows[of] = watch(states.get(of))
                states[of] = follows[of].state
            states[of]["seq"] = row.seq
            follows[of].take(row)
        if follows:
            state.update((json.dumps(list(states.items())),))
        found = [(of, *finding) for of, follow in follows.items() for finding in follow.findings.values()]
        if found:
            yield pd.DataFrame(found, columns=[key, *names])

    ship_package(steps.sparkSession)
    schema = f"{key} {dict(steps.dtypes)[key]}, {watch.columns}"
    grouped = steps.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("key_group")
    return grouped.applyInPandasWithState(run, schema, "state string", "update", "NoTimeout")


def _at(column: str = "received_at") -> F.Column:
    return F.unix_micros(column).alias("at")


def _judged_logins(users: DataFrame, stream: DataFrame) -> DataFrame:
    """Logins with a readable email, their account and status."""
    logins = decode_bodies(stream.filter("op = 'login'"), ("email", "password"))
    judged = successful_logins(users, logins).filter("email IS NOT NULL")
    failed = F.col("acct_id").isNull() | F.col("password").isNotNull()
    return judged.withColumn("status", F.when(F.col("success"), 200).when(failed, 401).otherwise(500))


def changes_without_login(users: DataFrame, stream: DataFrame, path: str, checkpoint: str, *, trigger=None):
    """Keep visits with changes but no login current at ``path``; returns the query."""
    logins = _judged_logins(users, stream).filter("success").select(F.col("acct_id").alias("user_id"), "seq", _at(), F.lit("login").alias("kind"))
    paths = stream.filter("op IN ('get', 'update', 'delete', 'change_password')").join(users.select(F.col("id").alias("user_id")).distinct(), "user_id")
    steps = logins.unionByName(paths.select("user_id", "seq", _at(), F.col("op").alias("kind")))
    return start_updates(_followed(steps, "user_id", Visits), path, checkpoint, trigger)


def read_changes_without_login(spark: SparkSession, path: str) -> DataFrame:
    rows = _newest(spark, path, "user_id long", Visits).filter("logins = 0")
    return rows.select("user_id", *(F.timestamp_micros(c).alias(c) for c in ("visit_start", "visit_end")), "updates", "deletes")


def password_change_after_failed_login(users: DataFrame, stream: DataFrame, path: str, checkpoint: str, *, trigger=None):
    """Keep password changes soon after failed logins current at ``path``; returns the query."""
    failed = _judged_logins(users, stream).filter("status = 401 AND acct_id IS NOT NULL")
    stored = users.select(F.col("id").alias("user_id"), F.col("password").alias("stored"))
    changes = decode_bodies(stream.filter("op = 'change_password'"), ("old_password", "new_password")).join(stored, "user_id")
    changes = changes.select(
        "user_id", "seq", _at(), F.lit("change").alias("kind"), "valid",
        P.password_matches("stored", "old_password").alias("stored_ok"),
        F.sha2("old_password", 256).alias("old_digest"), F.sha2("new_password", 256).alias("new_digest"),
    )
    steps = changes.unionByName(failed.select(F.col("acct_id").alias("user_id"), "seq", _at(), F.lit("login").alias("kind")), allowMissingColumns=True)
    return start_updates(_followed(steps, "user_id", Guesses), path, checkpoint, trigger)


def read_password_changes(spark: SparkSession, path: str) -> DataFrame:
    rows = _newest(spark, path, "user_id long", Guesses)
    return rows.select("seq", "user_id", F.col("status").cast("int"), "failures", F.timestamp_micros("last_failed_at").alias("last_failed_at"))


def login_lockouts(users: DataFrame, stream: DataFrame, path: str, checkpoint: str, *, trigger=None):
    """Keep the locks of emails current at ``path``; returns the query."""
    steps = _judged_logins(users, stream).select("email", "seq", _at(), "status")
    return start_updates(_followed(steps, "email", Lockouts), path, checkpoint, trigger)


def read_lockouts(spark: SparkSession, path: str) -> DataFrame:
    rows = _newest(spark, path, "email string", Lockouts)
    return rows.select("email", F.timestamp_micros("locked_at").alias("locked_at"), "refused", "refused_valid")


def _newest(spark: SparkSession, path: str, key: str, watch: type[Watch]) -> DataFrame:
    """The newest version of each finding, identified by the watched key and its first column."""
    first, *rest = (c.split()[0] for c in watch.columns.split(", "))
    return read_window_counts(spark, path, f"{key}, {watch.columns}, batch_id long", [key.split()[0], first], rest)
