"""The account table: create, scan, write and export snapshots.

Parquet has no row-level updates, so every change produces a new
DataFrame and ``write_users`` stores it in a new folder.  A job never
writes into the folder it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster import schemas
from roster.sources.storage import holds_table, path_exists, scratch_path


def create_users(spark: SparkSession, path: str) -> bool:
    """Create an empty account table at ``path`` unless one is there.

    Returns True when a table was created.  An existing table is never
    touched (write mode ``ignore``), so running twice changes nothing.
    """
    if holds_table(spark, path):
        return False
    spark.createDataFrame([], schemas.ACCOUNTS).write.mode("ignore").parquet(path)
    return True


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """Every stored account with the declared schema, exactly as stored."""
    return spark.read.schema(schemas.ACCOUNTS).parquet(path)


def write_users(users: DataFrame, path: str, *, source: str | None = None) -> DataFrame:
    """Write an account table to a new snapshot folder and return it read back.

    Refuses a folder that already exists, and the folder being read
    (``source``), so a snapshot is never overwritten while in use.
    Output files are sorted by id so that id lookups skip row groups.
    """
    spark = users.sparkSession
    if source is not None and os.path.normpath(source) == os.path.normpath(path):
        raise ValueError(f"refusing to overwrite the snapshot being read: {path}")
    if path_exists(spark, path):
        raise ValueError(f"snapshot folder already exists: {path}")
    (
        users.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ACCOUNTS.fields])
        .sortWithinPartitions("id")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return scan_users(spark, path)


def public_users(users: DataFrame) -> DataFrame:
    """The public projection: id, username and email, never the password."""
    return users.select(*schemas.PUBLIC_COLUMNS)


def export_users_json(users: DataFrame, path: str | None = None) -> DataFrame:
    """Each public account as ``(id, json)``; optionally also JSON-lines files.

    ``to_json`` keeps null members (``ignoreNullFields`` off) so every
    object has exactly the keys id, username and email.
    """
    out = users.select(
        "id",
        F.to_json(
            F.struct("id", "username", "email"), {"ignoreNullFields": "false"}
        ).alias("json"),
    )
    if path is not None:
        users.select(*schemas.PUBLIC_COLUMNS).write.mode("errorifexists").option(
            "ignoreNullFields", "false"
        ).json(path)
    return out


def accounts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_users(spark, os.path.join(tables_dir, "accounts.parquet"))


# Jobs over a folder of tables.


def create_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the table at a path that already holds the accounts; it must stay as it is."""
    target = scratch_path(spark, "accounts")
    accounts_table(spark, tables_dir).write.parquet(target)
    create_users(spark, target)
    create_users(spark, target)
    return scan_users(spark, target)


def scan_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts_table(spark, tables_dir)


def write_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = os.path.join(tables_dir, "accounts.parquet")
    return write_users(scan_users(spark, source), scratch_path(spark, "accounts"), source=source)


def export_users_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_users_json(accounts_table(spark, tables_dir))
