"""A copy of the request log that holds no passwords."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster.functions import json_fields as J
from roster.functions.patterns import fold_ascii
from roster.session import ship_package
from roster.sources.request_log import dedupe, log_table, read_log
from roster.sources.storage import scratch_path

#: Keys whose values are secret, in lower case.
SECRET_KEYS = ("password", "old_password", "new_password")
MASK = "***"


def _masked(value):
    if isinstance(value, dict):
        secret = lambda key, item: item is not None and key.isascii() and key.lower() in SECRET_KEYS
        return {key: MASK if secret(key, item) else _masked(item) for key, item in value.items()}
    return [_masked(item) for item in value] if isinstance(value, list) else value


@F.pandas_udf(T.StringType())
def _mask_secrets(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: json.dumps(_masked(json.loads(body))), na_action="ignore")


def redact_request_log(log: DataFrame, path: str) -> DataFrame:
    """Write each request once to a new table at ``path``, without its passwords, and read it back.

    A body that is a strict JSON object keeps its keys and values, but a
    secret one that is not null becomes ``***``, at any depth.  Any other body
    may hold a password in a form that can't be told, so it becomes empty; a
    null one stays null.  Only objects that may name a secret key are rewritten.
    """
    spark = log.sparkSession
    ship_package(spark)
    body, strict = F.col("body"), J.is_json_object(J.strict_json("body"))
    # A key can be written with escapes, so every body with a backslash is looked at.
    suspect = fold_ascii(body).contains("password") | body.contains("\\")
    rows = dedupe(log).withColumn("_strict", strict).withColumn("_suspect", strict & suspect)
    masked = _mask_secrets(F.when(F.col("_suspect"), body))
    new_body = F.when(body.isNull(), body).when(~F.col("_strict"), "").when(F.col("_suspect"), masked).otherwise(body)
    rows.withColumn("body", new_body).select(*log.columns).write.parquet(path)
    return read_log(spark, path)


def redact_request_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redact_request_log(log_table(spark, tables_dir), scratch_path(spark, "redacted-requests"))
