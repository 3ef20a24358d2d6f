"""The answers of the running service to a log of requests, one after the other.

The service answers every request from the account table as all earlier ones
left it.  Here that order is kept without going through the log: who may
register and who may take an email is settled first, and accounts then have a
first and a last moment, emails have spans in which an account holds them, and
passwords have the moment since when they count.  Each answer is a join with
these.

New accounts get the ids after the highest one, in the order of their
registrations; an id is never used again, also after its account is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster import schemas
from roster.functions import passwords as P
from roster.functions.timefns import utc_date
from roster.operators import changes
from roster.operators.conflicts import START, move, settle
from roster.operators.credentials import login_outcome
from roster.operators.ids import assign_dense_ids, next_free_id
from roster.sources.accounts import accounts_table
from roster.sources.request_log import ID_OPS, decode_bodies, dedupe, log_table
from roster.sources.storage import stored

#: Operations that only read, and what they always answer.
FIXED_ANSWERS = {"search": None, "list": None, "logout": schemas.MSG_LOGGED_OUT}


@dataclass
class Replay:
    """Answers ``(seq, op, status, message, user_id)``, and the table after the last request."""

    answers: DataFrame
    users: DataFrame


def _lives(users: DataFrame, requests: DataFrame, born: DataFrame | None) -> DataFrame:
    """First and last moment (``born``, ``died``) of each account that requests name by its id."""
    ids = users.select("id", F.lit(START).alias("born"))
    if born is not None:
        ids = ids.unionByName(born.select("id", F.col("seq").alias("born")))
    named = requests.filter("user_id IS NOT NULL").select(F.col("user_id").alias("id"))
    ids = ids.join(named, "id", "left_semi")
    deletes = requests.filter("op = 'delete'").select(F.col("user_id").alias("id"), "seq")
    died = deletes.join(ids, "id").filter("seq > born").groupBy("id").agg(F.min("seq").alias("died"))
    return stored(ids.join(died, "id", "left"), "lives")


def _settled(users: DataFrame, requests: DataFrame, lives: DataFrame, born: DataFrame | None) -> DataFrame:
    """Which registrations and updates may take the username and email they ask for."""
    none, yes, no = F.lit(None).cast("string"), F.lit(True), F.lit(False)
    registers = requests.filter("op = 'register' AND has_username AND has_email")
    complete = F.expr("username IS NOT NULL AND email IS NOT NULL AND password IS NOT NULL")
    account = F.col("account")
    ids = lives.select(F.col("id").alias("user_id"), "died", F.col("id").cast("string").alias("account"))
    if born is not None:
        new = born.select(F.col("id").alias("user_id"), F.concat(F.lit("+"), "seq").alias("new_account"))
        ids = ids.join(new, "user_id", "left").select("user_id", "died", F.coalesce("new_account", "account").alias("account"))
    updates = requests.filter("op = 'update' AND alive AND sound").join(ids, "user_id")
    moves = None
    for kind in ("username", "email"):
        value = F.col(kind)
        asked = registers.filter(value.isNotNull()).select(kind).unionByName(requests.filter(f"op = 'update' AND alive AND sound AND has_{kind}").select(kind))
        held = users.join(asked, kind, "left_semi").select(F.lit(START).alias("seq"), F.col("id").alias("account"), kind)
        asks = value if kind == "email" else none  # an update may repeat a username
        for part in (
            held.select(*move(account, kind, none, yes, value, yes)),
            registers.select(*move(F.concat(F.lit("+"), "seq"), kind, value, complete, value, no)),
            updates.filter(f"has_{kind}").select(*move(account, kind, asks, yes, value, ~F.col("has_email"))),
            ids.filter("died IS NOT NULL").select(*move(account, kind, none, yes, none, yes, seq="died")),
        ):
            moves = part if moves is None else moves.unionByName(part)
    return settle(moves)


def _with_life(requests: DataFrame, lives: DataFrame) -> DataFrame:
    """Add ``alive``: whether the account named by its id exists at that moment."""
    named = lives.select(F.col("id").alias("user_id"), "born", "died")
    alive = F.expr("coalesce(seq > born AND (died IS NULL OR seq <= died), false)")  # its deletion still finds it
    return requests.join(named, "user_id", "left").withColumn("alive", alive).drop("born", "died")


def _email_holders(users: DataFrame, accepted: DataFrame, lives: DataFrame, emails: DataFrame) -> DataFrame:
    """Spans (``since``, ``until``) in which an account ``id`` holds an ``email`` that is asked for."""
    start = users.join(emails, "email", "left_semi").select("id", F.lit(START).alias("since"), "email")
    taken = accepted.filter("has_email").select(F.col("account_id").alias("id"), F.col("seq").alias("since"), "email")
    given_up = lives.filter("died IS NOT NULL").select("id", F.col("died").alias("since"), F.lit(None).cast("string").alias("email"))
    later = Window.partitionBy("id").orderBy("since")
    spans = start.unionByName(taken).unionByName(given_up).withColumn("until", F.lead("since").over(later))
    return spans.filter("email IS NOT NULL")


def replay(users: DataFrame, requests: DataFrame, first_id: int | None = None) -> Replay:
    """Answer de-duplicated ``requests`` of the log in the order of ``seq``.

    Rules per operation are those of the batch jobs in ``changes``,
    ``credentials`` and ``lookups``, but each request meets the table as it is
    at its moment.  ``first_id`` is the id of the first new account; by
    default it follows the highest in ``users``.
    """
    users = users.select("id", "username", "email", "password")
    first_id = first_id or next_free_id(users)
    rows = decode_bodies(requests.select("seq", "op", "user_id", "body"))
    sound = F.expr("valid AND NOT (has_username AND username IS NULL) AND NOT (has_email AND email IS NULL)")
    rows = stored(rows.drop("body").withColumn("sound", sound), "decoded-requests")
    by_id = rows.filter(F.col("op").isin(*ID_OPS))

    born, names_new = None, not by_id.filter(F.col("user_id") >= first_id).isEmpty()
    while True:
        lives = _lives(users, by_id, born)
        known = stored(_with_life(rows, lives), "requests")
        verdicts = _settled(users, known, lives, born)
        known = known.join(verdicts, "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(True)))
        new = known.filter("op = 'register' AND accepted AND sound AND has_username AND has_email AND password IS NOT NULL")
        before, born = born, stored(assign_dense_ids(new.select("seq"), "seq", first_id), "new-ids")
        # A request that names a new account needs its number, and may change which later ones exist.
        if not names_new or (before is not None and before.exceptAll(born).isEmpty() and born.exceptAll(before).isEmpty()):
            break
    known = stored(known.join(born.withColumnRenamed("id", "new_id"), "seq", "left"), "requests")

    new = known.filter("new_id IS NOT NULL").select(F.col("new_id").alias("id"), "username", "email", "password")
    new = P.with_new_salt(new).withColumn("password", P.format_hash("_salt", "password")).drop("_salt")
    everyone = stored(users.unionByName(new), "accounts")
    attempts = known.filter("op = 'change_password'").withColumn("path_id", F.col("user_id"))
    attempts = attempts.withColumn("user_id", F.when(F.col("alive"), F.col("user_id")))
    changed = changes.change_passwords(everyone, attempts)
    passwords = stored(changed.outcomes, "password-changes")

    accepted = known.filter("new_id IS NOT NULL OR (op = 'update' AND alive AND sound AND accepted)")
    accepted = accepted.withColumn("account_id", F.coalesce("new_id", "user_id"))
    answers = (
        _change_answers(known, lives)
        .unionByName(passwords.join(attempts.select("seq", "path_id"), "seq").select("seq", F.lit("change_password").alias("op"), "status", "message", F.col("path_id").alias("user_id")))
        .unionByName(_login_answers(known.filter("op = 'login'"), users, everyone, accepted, lives, passwords, attempts))
    )

    updated = accepted.filter("op = 'update'").groupBy(F.col("account_id").alias("id")).agg(
        *(F.max_by(c, F.when(F.col(f"has_{c}"), F.col("seq"))).alias(f"last_{c}") for c in ("username", "email"))
    )
    left = changed.users.join(lives.filter("died IS NOT NULL"), "id", "left_anti").join(updated, "id", "left")
    left = left.select("id", *(F.coalesce(f"last_{c}", c).alias(c) for c in ("username", "email")), "password")
    return Replay(answers, left)


def _change_answers(known: DataFrame, lives: DataFrame) -> DataFrame:
    """Answers to everything but logins and password changes."""
    deleted = lives.filter("died IS NOT NULL").select(F.col("died").alias("seq"), F.lit(True).alias("deletes"))
    rows = known.filter("op NOT IN ('login', 'change_password')").join(deleted, "seq", "left")
    not_found = (F.lit(404), F.lit(schemas.MSG_NOT_FOUND))
    invalid, malformed = (F.lit(500), F.lit(schemas.MSG_INVALID)), (F.lit(400), F.lit(schemas.MSG_MALFORMED))
    register, update, delete, get = (F.col("op") == op for op in ("register", "update", "delete", "get"))
    rules = [
        ((register | update) & ~F.col("valid"), malformed),
        (register & ~(F.col("has_username") & F.col("has_email")), invalid),
        (register & ~F.col("accepted"), (F.lit(400), F.lit(schemas.MSG_TAKEN))),
        (register & F.col("new_id").isNull(), invalid),
        (register, (F.lit(200), F.lit(schemas.MSG_REGISTERED))),
        (delete & F.col("deletes"), (F.lit(200), F.lit(schemas.MSG_DELETED))),
        (delete | ((update | get) & ~F.col("alive")), not_found),
        (update & ~F.col("sound"), invalid),
        (update & ~F.col("accepted"), (F.lit(400), F.lit(schemas.MSG_EMAIL_IN_USE))),
        (update, (F.lit(200), F.lit(schemas.MSG_UPDATED))),
    ]
    rules += [(F.col("op") == op, (F.lit(200), F.lit(message))) for op, message in FIXED_ANSWERS.items()]
    status, message = F.when(get & F.col("alive"), 200), F.when(get & F.col("alive"), F.lit(None).cast("string"))
    for condition, (code, text) in rules:
        status, message = status.when(condition, code), message.when(condition, text)
    user_id = F.when(register, F.col("new_id")).when(F.col("op").isin(*ID_OPS), F.col("user_id"))
    return rows.select("seq", "op", status.cast("int").alias("status"), message.alias("message"), user_id.alias("user_id"))


def _login_answers(logins, users, everyone, accepted, lives, passwords, attempts) -> DataFrame:
    """Answers to logins, from who holds the email and which password counts at that moment."""
    spans = _email_holders(users, accepted, lives, logins.select("email")).withColumnRenamed("id", "holder")
    asked = logins.select("seq", "email").join(spans, "email").filter("since < seq AND (until IS NULL OR seq < until)")
    holder = asked.groupBy("seq").agg(F.min("holder").alias("acct_id"))
    logins = logins.select("seq", "valid", "has_email", "email", "password").join(holder, "seq", "left")
    new_passwords = passwords.filter("status = 200").select("seq").join(attempts, "seq")
    new_passwords = new_passwords.select("seq", F.col("user_id").alias("acct_id"), "new_password")
    timeline = changes.latest_before(logins.unionByName(new_passwords, allowMissingColumns=True), "acct_id", "seq", F.col("new_password"), "current")
    stored_hash = everyone.select(F.col("id").alias("acct_id"), F.col("password").alias("stored"))
    judged = timeline.filter("valid IS NOT NULL").join(stored_hash, "acct_id", "left")
    plain = F.col("current") == F.col("password")
    matches = F.when(F.col("password").isNull() | F.col("acct_id").isNull(), False).when(F.col("current").isNotNull(), plain)
    judged = judged.withColumn("_ok", matches.otherwise(P.password_matches("stored", "password")))
    return login_outcome(judged).withColumn("op", F.lit("login")).select("seq", "op", "status", "message", "user_id")


def replay_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to every request of the log."""
    return replay(accounts_table(spark, tables_dir), dedupe(log_table(spark, tables_dir))).answers


def request_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers by day, operation and status, with all subtotals and the grand total.

    In a subtotal the columns that it sums over are null.
    """
    days = dedupe(log_table(spark, tables_dir)).select("seq", utc_date("received_at").alias("day"))
    answers = stored(replay_request_log(spark, tables_dir).join(days, "seq"), "answers")
    return answers.cube("day", "op", "status").agg(F.count("*").alias("requests"), F.countDistinct("user_id").alias("accounts"))
