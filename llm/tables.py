"""Reading the text tables, and storing results between the steps of a job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import roster
from roster.session import ship_package, table
from roster.sources.storage import scratch_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``; also makes this package importable by Python workers."""
    ship(spark)
    return table(spark, tables_dir, name)


def ship(spark: SparkSession) -> None:
    ship_package(spark, os.path.dirname(os.path.abspath(roster.__file__)))
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    What follows then starts from files that outlive any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
