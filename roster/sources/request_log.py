"""The raw request log of the account service.

The log is delivered at least once: a request can appear several times,
always with the same ``seq`` and identical columns.  ``requests_of``
filters by operation first (pushed into the Parquet scan) and then keeps
one row per ``seq``; the de-duplication is a hash aggregate with a
map-side partial step, so repeats are dropped before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster import schemas
from roster.functions import json_fields as J

# Operations whose requests carry a JSON body.
BODY_OPS = ("register", "login", "update", "change_password")
# Operations addressed to an account id in the path.
ID_OPS = ("get", "update", "delete", "change_password")
# Every key any operation reads from a body.
BODY_KEYS = ("username", "email", "password", "old_password", "new_password")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REQUEST_LOG).parquet(path)


def log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, os.path.join(tables_dir, "account_requests.parquet"))


def dedupe(log: DataFrame) -> DataFrame:
    """One row per ``seq``; repeats of a request are identical."""
    return log.dropDuplicates(["seq"])


def requests_of(log: DataFrame, *ops: str) -> DataFrame:
    """De-duplicated requests of the given operations."""
    return dedupe(log.filter(F.col("op").isin(*ops)))


def decode_bodies(requests: DataFrame, keys=BODY_KEYS, *, keep_variant: bool = False) -> DataFrame:
    """Add ``valid`` and, per key, ``has_<key>`` and ``<key>`` columns.

    ``valid`` is true when the body is a strict JSON object without
    repeated keys.  ``has_<key>`` tells a present key (even a null one)
    from an absent one.  Values are text: strings as sent, other values
    as their JSON text, null for JSON null.  An invalid body has all
    flags false and all values null.
    """
    df = requests.withColumn("_v", J.strict_json("body"))
    df = df.withColumn("valid", J.is_json_object("_v"))
    cols = []
    for key in keys:
        cols.append((F.col("valid") & J.has_key("_v", key)).alias(f"has_{key}"))
        cols.append(F.when(F.col("valid"), J.field_text("_v", key)).alias(key))
    out = df.select(*requests.columns, "valid", *cols, *(["_v"] if keep_variant else []))
    return out


def dedupe_request_log(log: DataFrame, path: str | None = None) -> DataFrame:
    """The log with each request once; written as a table when ``path`` is given."""
    out = dedupe(log)
    if path is None:
        return out
    out.write.mode("errorifexists").parquet(path)
    return read_log(log.sparkSession, path)
