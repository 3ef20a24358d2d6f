"""Password hashing and login checks over tables of requests.

Logins find their account with an equi-join on email against one row per
email (its lowest id), so repeated emails in the table cannot multiply
requests.  Hashes are computed only for rows that reach the password
test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster import schemas
from roster.functions import passwords as P
from roster.functions import patterns
from roster.functions.timefns import utc_date
from roster.sources.accounts import accounts_table
from roster.sources.request_log import decode_bodies, log_table, requests_of
from roster.sources.storage import stored


def hash_passwords(df: DataFrame, column: str = "password", salt: str | None = None, out: str = "password_hash") -> DataFrame:
    """Replace a plain-text column with its stored hash ``sha256$salt$hex``.

    ``salt`` names a column of salts; without one each row gets a fresh
    random 16-character salt (materialise the result before reusing it).
    The plain-text column is dropped.
    """
    if not salt:
        df, salt = P.with_new_salt(df), "_salt"
        return df.withColumn(out, P.format_hash(F.col(salt), F.col(column))).drop(column, salt)
    return df.withColumn(out, P.format_hash(F.col(salt), F.col(column))).drop(column)


def check_passwords(df: DataFrame, stored: str, candidate: str, out: str = "matches") -> DataFrame:
    """Add a boolean ``out``: does ``candidate`` verify against ``stored``."""
    return df.withColumn(out, P.password_matches(F.col(stored), F.col(candidate)))


def login_accounts(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attach to each decoded login the lowest-id account holding its email
    (``acct_id``, ``stored``); null when no account has it."""
    held = users.filter("email IS NOT NULL AND id IS NOT NULL").groupBy(F.col("email").alias("_email"))
    owners = held.agg(F.min(F.struct("id", "password")).alias("_owner"))
    owners = owners.select("_email", F.col("_owner.id").alias("acct_id"), F.col("_owner.password").alias("stored"))
    return attempts.join(owners, F.col("email") == F.col("_email"), "left").drop("_email")


def verify_logins(users: DataFrame, attempts: DataFrame, *more: str) -> DataFrame:
    """Outcome ``(seq, status, message, user_id)`` of each decoded login.

    ``more`` names columns to keep besides, such as ``acct_id``, the account
    that holds the email whether or not the login succeeds.

    400 malformed, 500 without an email key, 401 for an unknown email,
    500 without a password, 401 for a wrong one, else 200 with the
    account id.  The table does not change.
    """
    df = login_accounts(users, attempts)
    reach_hash = (
        F.col("valid") & F.col("has_email") & F.col("acct_id").isNotNull() & F.col("password").isNotNull()
    )
    # The hash gets its own projection: status, message and user_id all
    # read it, and a shared column keeps it from being computed three times.
    df = df.withColumn(
        "_ok", F.when(reach_hash, P.password_matches(F.col("stored"), F.col("password"))).otherwise(F.lit(False))
    )
    return login_outcome(df, *more)


def login_outcome(df: DataFrame, *more: str) -> DataFrame:
    """Outcomes of decoded logins with their account ``acct_id`` and whether the password is right (``_ok``)."""
    ok = F.col("_ok")
    status = (
        F.when(~F.col("valid"), F.lit(400))
        .when(~F.col("has_email"), F.lit(500))
        .when(F.col("acct_id").isNull(), F.lit(401))
        .when(F.col("password").isNull(), F.lit(500))
        .when(~ok, F.lit(401))
        .otherwise(F.lit(200))
    )
    return df.select("seq", status.cast("int").alias("status"), *_rest(status), *more)


def _rest(status):
    message = (
        F.when(status == 400, F.lit(schemas.MSG_MALFORMED))
        .when(status == 500, F.lit(schemas.MSG_INVALID))
        .when(status == 401, F.lit(schemas.MSG_BAD_LOGIN))
        .otherwise(F.lit(schemas.MSG_LOGGED_IN))
    )
    return [message.alias("message"), F.when(status == 200, F.col("acct_id")).alias("user_id")]


def decoded_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_bodies(requests_of(log_table(spark, tables_dir), "login"), ("email", "password"))


def successful_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Decoded logins with a boolean ``success`` and the account ``acct_id``."""
    df = login_accounts(users, logins)
    reach = F.col("valid") & F.col("acct_id").isNotNull() & F.col("password").isNotNull()
    return df.withColumn(
        "success",
        F.when(reach, P.password_matches(F.col("stored"), F.col("password"))).otherwise(F.lit(False)),
    )


def inactive_accounts(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Accounts that are not the account of any successful login."""
    ok = successful_logins(users, logins).filter("success").select(F.col("acct_id").alias("id")).distinct()
    return users.join(ok, "id", "left_anti").select("id", "username", "email")


def login_lockout_candidates(users: DataFrame, logins: DataFrame, min_forms: int = 2) -> DataFrame:
    """Accounts missed under ``min_forms`` or more spellings of their email:
    ``(id, email, forms, failures)``.

    A spelling misses when no account has it exactly, but this account has
    it once outer white space and the case of A-Z are ignored.
    """
    sent = logins.filter(F.col("valid") & F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    missed = (
        sent.join(users.select("email"), "email", "left_anti")
        .groupBy(patterns.fold_outer("email").alias("_folded"))
        .agg(F.count(F.lit(1)).alias("forms"), F.sum("n").alias("failures"))
        .filter(F.col("forms") >= min_forms)
    )
    folded = users.select("id", "email", patterns.fold_outer("email").alias("_folded"))
    return folded.join(missed, "_folded").select("id", "email", "forms", "failures")


def password_spraying_daily(users: DataFrame, logins: DataFrame, min_emails: int = 10) -> DataFrame:
    """Passwords that failed with ``min_emails`` or more emails on one UTC day:
    ``(day, password_sha256, emails, failures, entered)``.

    Each email names one account, so accounts entered are counted by email.
    """
    tried = successful_logins(users, logins).filter(
        F.col("valid") & F.col("email").isNotNull() & F.col("password").isNotNull()
    )
    by_email = tried.groupBy(
        utc_date("received_at").alias("day"), F.sha2("password", 256).alias("password_sha256"), "email"
    ).agg(F.count_if(~F.col("success")).alias("failed"), F.count_if("success").alias("passed"))
    return (
        by_email.groupBy("day", "password_sha256")
        .agg(
            F.count_if(F.col("failed") > 0).alias("emails"),
            F.sum("failed").alias("failures"),
            F.count_if(F.col("passed") > 0).alias("entered"),
        )
        .filter(F.col("emails") >= min_emails)
    )


# Jobs over a folder of tables.


def login_lockout_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_lockout_candidates(accounts_table(spark, tables_dir), decoded_logins(spark, tables_dir))


def password_spraying_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return password_spraying_daily(accounts_table(spark, tables_dir), decoded_logins(spark, tables_dir))


def verify_logins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verify_logins(accounts_table(spark, tables_dir), decoded_logins(spark, tables_dir))


def check_passwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = login_accounts(accounts_table(spark, tables_dir), decoded_logins(spark, tables_dir))
    df = df.filter(F.col("valid") & F.col("acct_id").isNotNull())
    return df.select(
        "seq",
        F.col("acct_id").alias("id"),
        F.when(F.col("password").isNotNull(), P.password_matches(F.col("stored"), F.col("password")))
        .otherwise(F.lit(False))
        .alias("matches"),
    )


def hash_passwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = decode_bodies(requests_of(log_table(spark, tables_dir), "register"), ("password",))
    reqs = reqs.filter(F.col("valid") & F.col("password").isNotNull()).select("seq", "password")
    # Written once, so that reading the result again does not draw new salts.
    return stored(hash_passwords(reqs), "password_hashes")


def inactive_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactive_accounts(accounts_table(spark, tables_dir), decoded_logins(spark, tables_dir))
