"""Batch changes to the account table with one outcome per request.

The service applies requests one at a time.  Each job here returns the
same outcomes and the same final table for a whole batch, in ``seq``
order, with joins and aggregations instead of a loop over requests:

* registrations and updates: who holds which username and email at what
  moment is settled by ``conflicts.settle``, since an accepted request
  takes or frees them for later ones;
* deletions: the first request per existing id wins;
* password changes: the accepted requests of a user form a chain (each
  one's old password is the previous one's new password), found by
  pointer doubling in a logarithmic number of joins.

Rounds checkpoint their state so lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster import schemas
from roster.functions import passwords as P
from roster.operators.conflicts import START, move, settle
from roster.operators.ids import assign_dense_ids, next_free_id
from roster.operators.lookups import registration_conflicts
from roster.session import checkpoint
from roster.sources.accounts import accounts_table, scan_users, write_users
from roster.sources.request_log import decode_bodies, log_table, requests_of
from roster.sources.storage import scratch_path

# Requests of one account are ordered within spans of this many seqs.
SPAN = 100_000


@dataclass
class ChangeResult:
    """Outcomes ``(seq, status, message, user_id)`` and the new account table."""

    outcomes: DataFrame
    users: DataFrame


def _outcomes(df: DataFrame, status: F.Column, message: F.Column, user_id: F.Column) -> DataFrame:
    return df.select(
        "seq",
        status.cast("int").alias("status"),
        message.alias("message"),
        user_id.cast("bigint").alias("user_id"),
    )


def _existing_ids(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("_acct")).filter(F.col("_acct").isNotNull()).distinct()


# Registrations.


def accept_registrations(pool: DataFrame) -> DataFrame:
    """Requests ``(seq, username, email)`` accepted by the one-at-a-time rule
    when none clashes with the table: a request is accepted unless an
    earlier accepted one has its username or its email."""
    pool = pool.select("seq", "username", "email")
    new_account = F.concat(F.lit("+"), "seq")
    asks = (pool.select(*move(new_account, c, F.col(c), F.lit(True), F.col(c), F.lit(False))) for c in ("username", "email"))
    return pool.join(settle(next(asks).unionByName(next(asks))).filter("accepted"), "seq", "left_semi")


def register_users(users: DataFrame, requests: DataFrame, *, salt: str | None = None) -> ChangeResult:
    """Apply decoded registrations (``valid``, ``has_*`` and values of username,
    email, password) in ``seq`` order.

    Outcomes: 400 malformed; 500 without a username or email key; 400 when
    the username or email is held by the table or an earlier accepted
    request; 500 without a password or with a null value; else 200 with
    the new id, numbered from max(id) + 1 in ``seq`` order.
    """
    req = requests
    shaped = F.col("valid") & F.col("has_username") & F.col("has_email")
    complete = (
        F.col("has_password")
        & F.col("username").isNotNull()
        & F.col("email").isNotNull()
        & F.col("password").isNotNull()
    )
    cand = req.filter(shaped)
    flagged = cand.join(
        registration_conflicts(users, cand.select("seq", "username", "email")), "seq"
    )
    pool = flagged.filter(complete & ~F.col("taken"))
    accepted = accept_registrations(pool)
    first_id = next_free_id(users)
    accepted = assign_dense_ids(accepted, "seq", first_id, "new_id")

    by_name = accepted.select(F.col("username").alias("_an"), F.col("seq").alias("_an_seq"))
    by_email = accepted.select(F.col("email").alias("_ae"), F.col("seq").alias("_ae_seq"))
    judged = (
        req.join(flagged.select("seq", "taken"), "seq", "left")
        .join(accepted.select("seq", "new_id"), "seq", "left")
        .join(by_name, F.col("username") == F.col("_an"), "left")
        .join(by_email, F.col("email") == F.col("_ae"), "left")
    )
    clash = (
        F.coalesce(F.col("taken"), F.lit(False))
        | F.coalesce(F.col("_an_seq") < F.col("seq"), F.lit(False))
        | F.coalesce(F.col("_ae_seq") < F.col("seq"), F.lit(False))
    )
    status = (
        F.when(~F.col("valid"), F.lit(400))
        .when(~(F.col("has_username") & F.col("has_email")), F.lit(500))
        .when(F.col("new_id").isNotNull(), F.lit(200))
        .when(clash, F.lit(400))
        .otherwise(F.lit(500))
    )
    message = (
        F.when(~F.col("valid"), F.lit(schemas.MSG_MALFORMED))
        .when(status == 200, F.lit(schemas.MSG_REGISTERED))
        .when(status == 400, F.lit(schemas.MSG_TAKEN))
        .otherwise(F.lit(schemas.MSG_INVALID))
    )
    outcomes = _outcomes(judged, status, message, F.col("new_id"))

    new_rows = accepted.join(req.select("seq", "password"), "seq").select(
        F.col("new_id").alias("id"), "username", "email", "password", *([salt] if salt else [])
    )
    if not salt:
        new_rows, salt = P.with_new_salt(new_rows), "_salt"
    new_rows = new_rows.select(
        "id", "username", "email", P.format_hash(F.col(salt), F.col("password")).alias("password")
    )
    return ChangeResult(outcomes, users.unionByName(new_rows))


def assign_ids(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids for well-formed registrations holding all three non-null fields,
    numbered densely after the table's highest id in ``seq`` order;
    conflicts are not checked."""
    rows = requests.filter(
        F.col("valid")
        & F.col("username").isNotNull()
        & F.col("email").isNotNull()
        & F.col("password").isNotNull()
    ).select("seq")
    return assign_dense_ids(rows, "seq", next_free_id(users)).select("seq", "id")


# Updates.


def update_users(users: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply decoded updates (``seq``, ``user_id``, ``valid``, ``has_username``,
    ``username``, ``has_email``, ``email``) in ``seq`` order.

    Outcomes: 400 malformed; 404 unknown id; 500 when a supplied field is
    null; 400 when another account holds the email at that moment; else
    200 and the supplied fields are set.
    """
    req = requests.join(_existing_ids(users), F.col("user_id") == F.col("_acct"), "left").withColumn(
        "_exists", F.col("_acct").isNotNull()
    ).drop("_acct")
    null_field = (F.col("has_username") & F.col("username").isNull()) | (
        F.col("has_email") & F.col("email").isNull()
    )
    passes = F.col("valid") & F.col("_exists") & ~null_field
    req = checkpoint(req.withColumn("_passes", passes))
    candidates = checkpoint(
        req.filter(F.col("_passes") & F.col("has_email")).select("seq", "user_id", "email")
    )

    # Only an account whose stored email is asked for can stand in the way.
    holders = users.select("id", "email").join(candidates.select("email"), "email", "left_semi")
    held = holders.select(F.lit(START).alias("seq"), "id", "email")
    none, yes, no = F.lit(None).cast("string"), F.lit(True), F.lit(False)
    moves = held.select(*move(F.col("id"), "email", none, yes, F.col("email"), yes)).unionByName(
        candidates.select(*move(F.col("user_id"), "email", F.col("email"), yes, F.col("email"), no))
    )
    refused = settle(moves).filter("NOT accepted")

    judged = req.join(refused.select("seq", F.lit(True).alias("_in_use")), "seq", "left")
    status = (
        F.when(~F.col("valid"), F.lit(400))
        .when(~F.col("_exists"), F.lit(404))
        .when(null_field, F.lit(500))
        .when(F.coalesce(F.col("_in_use"), F.lit(False)), F.lit(400))
        .otherwise(F.lit(200))
    )
    message = (
        F.when(status == 400, F.when(~F.col("valid"), F.lit(schemas.MSG_MALFORMED)).otherwise(F.lit(schemas.MSG_EMAIL_IN_USE)))
        .when(status == 404, F.lit(schemas.MSG_NOT_FOUND))
        .when(status == 500, F.lit(schemas.MSG_INVALID))
        .otherwise(F.lit(schemas.MSG_UPDATED))
    )
    outcomes = _outcomes(judged, status, message, F.col("user_id"))

    ok = judged.filter(status == 200)
    names = ok.filter("has_username").groupBy("user_id").agg(F.max_by("username", "seq").alias("_name"))
    emails = ok.filter("has_email").groupBy("user_id").agg(F.max_by("email", "seq").alias("_mail"))
    changes = names.join(emails, "user_id", "full").withColumnRenamed("user_id", "id")
    new_users = users.join(changes, "id", "left").select(
        "id",
        F.coalesce(F.col("_name"), F.col("username")).alias("username"),
        F.when(F.col("_mail").isNotNull(), F.col("_mail")).otherwise(F.col("email")).alias("email"),
        "password",
    )
    return ChangeResult(outcomes, new_users)


# Deletions.


def delete_users(users: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply ``(seq, user_id)`` deletions: the first request for an existing id
    gets 200 and removes it, every other request 404."""
    first = requests.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("seq").alias("_first"))
    first = first.join(_existing_ids(users), F.col("user_id") == F.col("_acct"), "left_semi")
    judged = requests.join(first, "user_id", "left")
    won = F.coalesce(F.col("seq") == F.col("_first"), F.lit(False))
    status = F.when(won, F.lit(200)).otherwise(F.lit(404))
    message = F.when(won, F.lit(schemas.MSG_DELETED)).otherwise(F.lit(schemas.MSG_NOT_FOUND))
    outcomes = _outcomes(judged, status, message, F.col("user_id"))
    gone = first.select(F.col("user_id").alias("id"))
    return ChangeResult(outcomes, users.join(gone, "id", "left_anti"))


# Password changes.


def _chain_members(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Seqs reachable from ``starts`` (``seq``) along ``links`` (``seq``, ``jump``),
    by pointer doubling: after round i the set holds the first 2**(i+1)
    members of every chain."""
    members = checkpoint(starts.select("seq").distinct())
    jumps = checkpoint(links.select("seq", "jump"))
    for _ in range(64):
        reached = (
            members.join(jumps, "seq")
            .filter(F.col("jump").isNotNull())
            .select(F.col("jump").alias("seq"))
            .join(members, "seq", "left_anti")
            .distinct()
        )
        reached = checkpoint(reached)
        if reached.isEmpty():
            return members
        members = checkpoint(members.unionByName(reached))
        nxt = jumps.select(F.col("seq").alias("_via"), F.col("jump").alias("_next"))
        jumps = checkpoint(
            jumps.join(nxt, F.col("jump") == F.col("_via"), "left").select("seq", F.col("_next").alias("jump"))
        )
    raise RuntimeError("password chains longer than 2**64")


def latest_before(rows: DataFrame, key: str, order: str, value: F.Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same key.

    Rows are cut into spans of ``order`` first and each span is summed up in
    one row, so a hot key spreads over its spans.
    """
    rows = rows.withColumn("_span", F.floor(F.col(order) / SPAN)).withColumn("_value", value)
    spans = rows.groupBy(key, "_span").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order))).alias("_last")
    )
    earlier_spans = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", F.last("_last", ignorenulls=True).over(earlier_spans).alias("_carried"))
    earlier_rows = Window.partitionBy(key, "_span").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.last("_value", ignorenulls=True).over(earlier_rows))
        .join(carried, [key, "_span"], "left")
        .withColumn(out, F.coalesce("_within", "_carried"))
        .drop("_span", "_value", "_within", "_carried")
    )


def change_passwords(users: DataFrame, requests: DataFrame, *, salt: str | None = None) -> ChangeResult:
    """Apply decoded password changes (``seq``, ``user_id``, ``valid``,
    ``has_old_password``, ``old_password``, ``has_new_password``,
    ``new_password``) in ``seq`` order per user.

    Outcomes: 400 malformed; 404 unknown id; 500 without an old password;
    401 when it does not match the current password (the stored hash, or
    the new password of the user's last accepted change); 500 without a
    new password; else 200 and the password is replaced.
    """
    stored = users.select(F.col("id").alias("_acct"), F.col("password").alias("_stored")).dropDuplicates(["_acct"])
    req = requests.join(stored, F.col("user_id") == F.col("_acct"), "left").withColumn(
        "_exists", F.col("_acct").isNotNull()
    )
    reach = F.col("valid") & F.col("_exists") & F.col("old_password").isNotNull()
    req = req.withColumn(
        "_stored_ok",
        F.when(reach, P.password_matches(F.col("_stored"), F.col("old_password"))).otherwise(F.lit(False)),
    )
    req = checkpoint(req)
    cand = req.filter(reach)
    nodes = cand.filter(F.col("new_password").isNotNull())

    starts = nodes.filter("_stored_ok").groupBy("user_id").agg(F.min("seq").alias("seq"))
    produced = nodes.select("user_id", F.col("new_password").alias("_v"), "seq", F.lit(False).alias("_consumer"))
    consumed = nodes.select("user_id", F.col("old_password").alias("_v"), "seq", F.lit(True).alias("_consumer"))
    # Later requests, read backwards: a frame that ends at the last row is gone through again for every row.
    w = Window.partitionBy("user_id", "_v").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)
    links = (
        produced.unionByName(consumed)
        .withColumn("jump", F.min(F.when(F.col("_consumer"), F.col("seq"))).over(w))
        .filter(~F.col("_consumer"))
        .select("seq", "jump")
    )
    accepted = _chain_members(starts, links).withColumn("_accepted", F.lit(True))

    judged = req.join(accepted, "seq", "left").withColumn("_accepted", F.coalesce(F.col("_accepted"), F.lit(False)))
    judged = latest_before(judged, "user_id", "seq", F.when(F.col("_accepted"), F.col("new_password")), "_current")
    matched = F.when(F.col("_current").isNull(), F.col("_stored_ok")).otherwise(
        F.col("old_password") == F.col("_current")
    )
    status = (
        F.when(~F.col("valid"), F.lit(400))
        .when(~F.col("_exists"), F.lit(404))
        .when(F.col("old_password").isNull(), F.lit(500))
        .when(F.col("_accepted"), F.lit(200))
        .when(~matched, F.lit(401))
        .otherwise(F.lit(500))
    )
    message = (
        F.when(status == 400, F.lit(schemas.MSG_MALFORMED))
        .when(status == 404, F.lit(schemas.MSG_NOT_FOUND))
        .when(status == 500, F.lit(schemas.MSG_INVALID))
        .when(status == 401, F.lit(schemas.MSG_BAD_OLD_PASSWORD))
        .otherwise(F.lit(schemas.MSG_PASSWORD_CHANGED))
    )
    outcomes = _outcomes(judged, status, message, F.col("user_id"))

    last = (
        judged.filter("_accepted")
        .groupBy("user_id")
        .agg(F.max_by(F.struct(*(["new_password"] + ([salt] if salt else []))), "seq").alias("_last"))
        .select(F.col("user_id").alias("id"), "_last.*")
    )
    if not salt:
        last, salt = P.with_new_salt(last), "_salt"
    last = last.select("id", P.format_hash(F.col(salt), F.col("new_password")).alias("_hash"))
    new_users = users.join(last, "id", "left").select(
        "id", "username", "email", F.coalesce(F.col("_hash"), F.col("password")).alias("password")
    )
    return ChangeResult(outcomes, new_users)


# Reading decoded requests of the log.


def decoded_requests(spark: SparkSession, tables_dir: str, op: str, keys) -> DataFrame:
    return decode_bodies(requests_of(log_table(spark, tables_dir), op), keys)


def persist(result: ChangeResult, users_path: str, outcomes_path: str) -> ChangeResult:
    """Write the new snapshot and the outcomes, and return both read back.

    Random salts are drawn once: the new table is written first and the
    outcomes do not depend on salts.
    """
    spark = result.users.sparkSession
    new_users = write_users(result.users, users_path)
    result.outcomes.write.mode("errorifexists").parquet(outcomes_path)
    outcomes = spark.read.schema(schemas.OUTCOMES).parquet(outcomes_path)
    return ChangeResult(outcomes, scan_users(spark, users_path) if new_users is not None else None)


def _run(spark: SparkSession, name: str, result: ChangeResult) -> DataFrame:
    stored = persist(result, scratch_path(spark, f"{name}-accounts"), scratch_path(spark, f"{name}-outcomes"))
    return stored.outcomes


def register_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_requests(spark, tables_dir, "register", ("username", "email", "password"))


def update_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_requests(spark, tables_dir, "update", ("username", "email"))


def password_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_requests(spark, tables_dir, "change_password", ("old_password", "new_password"))


def delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_of(log_table(spark, tables_dir), "delete").select("seq", "user_id", "received_at")


# Jobs over a folder of tables.


def register_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = accounts_table(spark, tables_dir)
    return _run(spark, "register", register_users(users, register_requests(spark, tables_dir)))


def update_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = accounts_table(spark, tables_dir)
    return _run(spark, "update", update_users(users, update_requests(spark, tables_dir)))


def delete_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = accounts_table(spark, tables_dir)
    return _run(spark, "delete", delete_users(users, delete_requests(spark, tables_dir)))


def change_passwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = accounts_table(spark, tables_dir)
    return _run(spark, "passwords", change_passwords(users, password_requests(spark, tables_dir)))


def assign_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_ids(accounts_table(spark, tables_dir), register_requests(spark, tables_dir))
