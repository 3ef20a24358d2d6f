"""Checks of the account table that Parquet does not enforce.

The table declares a primary key, a unique email, non-null columns and
maximum lengths; a Parquet snapshot keeps none of these.  The checks are
aggregations with map-side partial steps, so a value shared by many rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster import schemas
from roster.functions import passwords as P
from roster.functions import patterns
from roster.session import checkpoint
from roster.sources.accounts import accounts_table, write_users
from roster.sources.storage import scratch_path, stored


def _repeated_rows(users: DataFrame, column: str) -> F.Column:
    counts = users.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))


def check_constraints(users: DataFrame) -> DataFrame:
    """Nine rows ``(rule, severity, violations)``: repeated ids and exact
    emails, nulls per column (errors) and over-long values (warnings)."""
    spark = users.sparkSession
    single = users.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_not_null") for c in schemas.NOT_NULL_COLUMNS],
        *[
            F.count_if(F.char_length(F.col(c)) > F.lit(n)).alias(f"{c}_length")
            for c, n in schemas.MAX_LENGTHS.items()
        ],
    )
    ids = _repeated_rows(users, "id").withColumnRenamed("v", "id_unique")
    emails = _repeated_rows(users, "email").withColumnRenamed("v", "email_unique")
    rules = (
        [("id_unique", "error"), ("email_unique", "error")]
        + [(f"{c}_not_null", "error") for c in schemas.NOT_NULL_COLUMNS]
        + [(f"{c}_length", "warning") for c in schemas.MAX_LENGTHS]
    )
    stacked = (
        single.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                        for r, _ in rules
                        if r not in ("id_unique", "email_unique")
                    ]
                )
            ).alias("x")
        )
        .select("x.*")
        .unionByName(ids.select(F.lit("id_unique").alias("rule"), F.col("id_unique").cast("bigint").alias("violations")))
        .unionByName(
            emails.select(F.lit("email_unique").alias("rule"), F.col("email_unique").cast("bigint").alias("violations"))
        )
    )
    severity = spark.createDataFrame(rules, "rule string, severity string")
    return stacked.join(F.broadcast(severity), "rule").select("rule", "severity", "violations")


def enforce_account_constraints(users: DataFrame, accepted_path: str, rejected_path: str) -> DataFrame:
    """Split accounts by the declared rules and write both parts to new folders.

    An account without username, email or password is rejected; of the
    others with one exact email, the lowest id is accepted.  Returns
    ``(id, accepted, reason, holder_id)`` for every account, from the
    tables written.
    """
    spark = users.sparkSession
    complete = F.col("username").isNotNull() & F.col("email").isNotNull() & F.col("password").isNotNull()
    holders = stored(users.filter(complete).groupBy("email").agg(F.min("id").alias("_holder")), "email_holders")
    reason = F.when(~complete, F.lit("null_value")).when(F.col("id") != F.col("_holder"), F.lit("email_taken"))
    judged = users.join(holders, "email", "left").withColumn("reason", reason)
    accepted = write_users(judged.filter(F.col("reason").isNull()), accepted_path)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        *schemas.ACCOUNTS.names, "reason", F.when(F.col("reason") == "email_taken", F.col("_holder")).alias("holder_id")
    )
    rejected.write.mode("errorifexists").parquet(rejected_path)
    rejected = spark.read.schema(rejected.schema).parquet(rejected_path)
    return accepted.select(
        "id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast("bigint").alias("holder_id")
    ).unionByName(rejected.select("id", F.lit(False).alias("accepted"), "reason", "holder_id"))


def invalid_password_hashes(users: DataFrame) -> DataFrame:
    """Accounts whose stored password can never verify: ``(id, reason)``."""
    reason = F.when(F.col("password").isNull(), F.lit("null")).when(
        ~P.valid_hash_format("password"), F.lit("format")
    )
    return users.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _shared(users: DataFrame, key: F.Column, name: str) -> DataFrame:
    keyed = users.select("id", key.alias(name)).filter(F.col(name).isNotNull())
    return (
        keyed.groupBy(name)
        .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("accounts") >= 2)
    )


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Usernames held by two or more accounts, with the account ids ascending.

    The id list is the result itself, so its size is that of the group.
    """
    return _shared(users, F.col("username"), "username")


def folded_email(col: str = "email") -> F.Column:
    """Email with surrounding white space trimmed and A-Z folded to a-z."""
    return patterns.fold_ascii(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Folded emails shared by two or more accounts, with their ids ascending."""
    return _shared(users, folded_email(), "folded_email")


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Accounts per email domain: after the last '@', trailing space removed, A-Z folded."""
    email = F.col("email")
    domain = F.when(
        email.contains("@"),
        patterns.fold_ascii(F.regexp_replace(F.substring_index(email, "@", -1), r"\s+$", "")),
    )
    return users.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("accounts"))


def _with_lowest(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``low``: the smallest ``label`` under the same ``key``, or their own without a key."""
    lowest = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("label").alias("low"))
    return rows.join(lowest, key, "left").withColumn("low", F.coalesce("low", "label"))


def _roots(links: DataFrame) -> DataFrame:
    """``(label, root)`` of each linked label but the roots, the smallest of their components.

    ``links`` are pairs ``(label, low)`` with ``low < label``.  In each round a
    label hands its larger neighbours to its smallest one, and then its smaller
    ones; it ends when every component is a star.
    """
    links = checkpoint(links.distinct())
    while True:
        several = links.groupBy("label").count().filter("count > 1").select("label")
        if several.union(links.join(links.select(F.col("low").alias("label")), "label", "left_semi").select("label")).isEmpty():
            return links.withColumnRenamed("low", "root")
        both = links.union(links.select("low", "label")).toDF("label", "other")
        lowest = both.groupBy("label").agg(F.least("label", F.min("other")).alias("low"))
        larger = both.join(lowest, "label").filter("other > label").select(F.col("other").alias("label"), "low").distinct()
        larger = checkpoint(larger)
        lowest = larger.groupBy("label").agg(F.min("low").alias("root"))
        smaller = larger.join(lowest, "label").filter("low > root").select("low", "root")
        links = checkpoint(lowest.union(smaller).toDF("label", "low").distinct())


def identity_clusters(users: DataFrame) -> DataFrame:
    """Connected components of accounts linked by folded email or by an
    exact non-empty username: ``(id, cluster_id, size)`` for components of
    two or more accounts.

    Accounts with one username become one label, their smallest id.  So only
    emails that link different labels are left to follow, as pairs of ids.
    All steps are grouped minimums and equi-joins, so a key shared by very
    many accounts is combined map-side.
    """
    rows = users.filter("id IS NOT NULL").select(
        "id", F.nullif("username", F.lit("")).alias("username"), folded_email().alias("email"), F.col("id").alias("label")
    )
    named = checkpoint(_with_lowest(rows, "username").select("id", "email", F.col("low").alias("label")))
    # Rows that repeat an id are one account as well.
    links = [_with_lowest(named, key).filter("low < label").select("label", "low") for key in ("id", "email")]
    roots = _roots(links[0].union(links[1]))
    labels = named.join(roots, "label", "left").select("id", F.coalesce("root", "label").alias("cluster_id"))
    labels = checkpoint(labels.distinct())
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "size")


# Jobs over a folder of tables.


def check_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_constraints(accounts_table(spark, tables_dir))


def enforce_account_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforce_account_constraints(
        accounts_table(spark, tables_dir), scratch_path(spark, "accepted_accounts"), scratch_path(spark, "rejected_accounts")
    )


def invalid_password_hashes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_password_hashes(accounts_table(spark, tables_dir))


def duplicate_usernames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_usernames(accounts_table(spark, tables_dir))


def email_case_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return email_case_collisions(accounts_table(spark, tables_dir))


def email_domain_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return email_domain_counts(accounts_table(spark, tables_dir))


def identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_clusters(accounts_table(spark, tables_dir))
