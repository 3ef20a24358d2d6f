"""Folder-level helpers on the Hadoop file system of the session.

Paths may be local, HDFS or object-store URIs; listing goes through the
Hadoop ``FileSystem`` that Spark itself uses.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from roster.session import ensure_checkpoint_dir

_SNAPSHOT_RE = re.compile(r"^snapshot=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def holds_table(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one data file or a commit marker."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name == "_SUCCESS" or not name.startswith(("_", ".")):
            return True
    return False


def _snapshot_folders(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Number of each ``snapshot=N`` folder under ``root``, and whether its write was finished."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _SNAPSHOT_RE.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found.append((int(m.group(1)), bool(fs.exists(marker))))
    return found


def list_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed ``snapshot=N`` folders under ``root``, ascending."""
    return sorted(number for number, finished in _snapshot_folders(spark, root) if finished)


def snapshot_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/snapshot={number:06d}"


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    numbers = list_snapshots(spark, root)
    return snapshot_path(root, numbers[-1]) if numbers else None


def next_number(spark: SparkSession, *roots: str) -> int:
    """The next number unused under every root; that of a write which never finished is not used again."""
    return max((number for root in roots for number, _ in _snapshot_folders(spark, root)), default=0) + 1


def next_snapshot(spark: SparkSession, root: str) -> str:
    return snapshot_path(root, next_number(spark, root))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/roster-tables/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back, so later steps do not compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
