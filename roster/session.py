"""Session helpers shared by the jobs.

Iterative jobs cut their lineage with written tables.  The folder
comes from ``spark.checkpoint.dir``; only a local session without one
gets a fresh private folder, since a machine-local folder is useless to
a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED_KEY = "roster.shipped"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "iterative jobs checkpoint there"
        )
    folder = tempfile.mkdtemp(prefix="roster-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint folder and read it back.

    Unlike ``DataFrame.checkpoint`` this computes ``df`` only once, and later
    plans start from the real size of the files.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/roster-tables/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers.

    Pandas functions and the feed data source run in Python workers, which
    import this package (or a transport package named in an option) by
    name.  The package is zipped once per session and sent with
    ``addPyFile``, which copies it to every executor.
    """
    package_dir = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    key = f"{_SHIPPED_KEY}.{os.path.basename(package_dir)}"
    if spark.conf.get(key, "false") == "true":
        return
    folder = tempfile.mkdtemp(prefix="roster-ship-")
    archive = os.path.join(folder, os.path.basename(package_dir) + ".zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(key, "true")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
