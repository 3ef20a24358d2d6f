"""The removed-product service as a Spark data source (``rest_feed``).

Batch reads log in once while the read is planned, cut the requested
days into slices and make every (feed, slice) one input partition, so
calls run in parallel across executors, one task per call.  A task
retries its call a bounded number of times; in ``FAILFAST`` mode a slice
that still fails fails the task (and so the load, writing nothing), in
``PERMISSIVE`` mode it becomes a row carrying its status and error.

Each call gives rows ``(feed, start_date, end_date, status, attempts,
body, error)``: one with the answer text as received, or several with parts of
a long answer, each a JSON array of some of its elements.  So no row and no
task grows with an answer.  Records are decoded afterwards in Spark
(``records_of``), so large answers are parsed by the JVM's JSON reader rather
than row by row in Python.

The streaming reader (``rest_feed_daily``) keeps, per feed, the last day
offered: each micro-batch reads the days after it, and the streaming
checkpoint keeps that position, so a restart neither repeats nor skips a
day.

Options: ``feeds`` (comma list) or ``feed``, ``start_date``, ``end_date``
(ISO dates, inclusive), ``slice_days``, ``mode``, ``retries``,
``retry_delay``, ``timeout``, ``base_url``, ``login_path``,
``path.<feed>``, ``method`` (GET or POST), ``auth_prefix`` (before the token), ``username``, ``password``,
``transport`` and ``transport.<name>``.  Spark redacts options named like
``password`` in plans; the token lives only in the pickled reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from roster.functions import json_fields as J
from roster.functions import records as R
from roster.session import ship_package
from roster.sources import feed_client as C

RESPONSE_SCHEMA = (
    "feed string, start_date date, end_date date, status int, attempts int, body string, error string"
)
DAILY_SCHEMA = "feed string, day date, status int, attempts int, body string, error string"
RESPONSE_COLUMNS, DAILY_COLUMNS = (tuple(c.split()[0] for c in s.split(", ")) for s in (RESPONSE_SCHEMA, DAILY_SCHEMA))


class Slice(InputPartition):
    def __init__(self, feed: str, start: dt.date, end: dt.date, token: str | None = None):
        super().__init__((feed, start.isoformat(), end.isoformat()))
        self.feed = feed
        self.start = start
        self.end = end
        # Stream readers are shipped before they log in, so their slices
        # carry the token; batch readers keep it on the reader.
        self._token = token


def _feeds(options) -> list[str]:
    raw = options.get("feeds") or options.get("feed") or ""
    feeds = [f.strip() for f in raw.split(",") if f.strip()]
    if not feeds:
        raise ValueError("name at least one feed with the feed or feeds option")
    return feeds


def _date(options, key, default=None) -> dt.date:
    value = options.get(key)
    if value is None:
        if default is None:
            raise ValueError(f"option {key} is required")
        return default
    return dt.date.fromisoformat(value)


def _mode(options) -> str:
    mode = options.get("mode", "FAILFAST").upper()
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError(f"mode must be FAILFAST or PERMISSIVE, not {mode}")
    return mode


def _rows(names: tuple[str, ...], head: tuple, result: C.CallResult) -> Iterator[pa.RecordBatch]:
    """The parts of an answer, each in a batch of its own: Spark would gather rows into large ones."""
    types = {"status": pa.int32(), "attempts": pa.int32(), "body": pa.string(), "error": pa.string()}
    for body in result.parts():
        values = (*head, result.status, result.attempts, body, result.error)
        columns = [pa.array([value], types.get(name)) for name, value in zip(names, values)]
        yield pa.RecordBatch.from_arrays(columns, names)


class _FeedReader(DataSourceReader):
    def __init__(self, options):
        self.settings = C.FeedSettings.from_options(options)
        self.mode = _mode(options)
        start = _date(options, "start_date")
        end = _date(options, "end_date")
        slice_days = int(options["slice_days"]) if options.get("slice_days") else None
        self.slices = [(f, a, b) for f in _feeds(options) for a, b in C.day_slices(start, end, slice_days)]
        # One login per load, while the read is planned on the driver.
        self.token = C.login(self.settings, options.get("username", ""), options.get("password", ""))

    def partitions(self):
        return [Slice(f, a, b) for f, a, b in self.slices]

    def read(self, partition: Slice):
        result = C.call_feed(self.settings, self.token, partition.feed, partition.start, partition.end)
        if not result.ok and self.mode == "FAILFAST":
            raise C.FeedLoadError(
                f"feed {partition.feed} {partition.start}..{partition.end} failed after "
                f"{result.attempts} attempts: {result.error}"
            )
        yield from _rows(RESPONSE_COLUMNS, (partition.feed, partition.start, partition.end), result)


class FeedDataSource(DataSource):
    """``spark.read.format("rest_feed")``: the answer of each feed call, a long one in several rows."""

    @classmethod
    def name(cls):
        return "rest_feed"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return _FeedReader(self.options)


class _DailyStreamReader(DataSourceStreamReader):
    """Offsets map each feed to the last day already offered (ISO text),
    so every feed keeps its own position in the streaming checkpoint."""

    def __init__(self, options):
        self.options = dict(options)
        self.settings = C.FeedSettings.from_options(options)
        self.feeds = _feeds(options)
        self.first = _date(options, "start_date")
        self.until = _date(options, "until", dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1))
        self.catchup = options.get("catchup", "true").lower() == "true"
        self.token = None

    def _before_first(self) -> str:
        return (self.first - dt.timedelta(days=1)).isoformat()

    def initialOffset(self):
        return {f: self._before_first() for f in self.feeds}

    def latestOffset(self):
        last = max(self.until, self.first - dt.timedelta(days=1)).isoformat()
        return {f: last for f in self.feeds}

    def partitions(self, start, end):
        slices = []
        for f in self.feeds:
            lo = dt.date.fromisoformat(start.get(f, self._before_first())) + dt.timedelta(days=1)
            hi = dt.date.fromisoformat(end[f])
            if hi < lo:
                continue
            if not self.catchup:
                lo = hi
            slices += [(f, lo + dt.timedelta(days=i)) for i in range((hi - lo).days + 1)]
        if slices and self.token is None:
            self.token = C.login(
                self.settings, self.options.get("username", ""), self.options.get("password", "")
            )
        return [Slice(f, d, d, self.token) for f, d in slices]

    def read(self, partition: Slice):
        result = C.call_feed(self.settings, partition._token, partition.feed, partition.start, partition.end)
        if not result.ok:
            # The batch fails and is planned again from the same offsets on restart.
            raise C.FeedLoadError(
                f"feed {partition.feed} day {partition.start} failed after {result.attempts} attempts: {result.error}"
            )
        yield from _rows(DAILY_COLUMNS, (partition.feed, partition.start), result)

    def commit(self, end):
        pass


class DailyFeedDataSource(DataSource):
    """``spark.readStream.format("rest_feed_daily")``: the answer of each feed and day, a long one in several rows."""

    @classmethod
    def name(cls):
        return "rest_feed_daily"

    def schema(self):
        return DAILY_SCHEMA

    def streamReader(self, schema):
        return _DailyStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Register both readers and ship this package to the Python workers."""
    ship_package(spark)
    spark.dataSource.register(FeedDataSource)
    spark.dataSource.register(DailyFeedDataSource)


def _as_options(options: dict | None) -> dict[str, str]:
    return {k: str(v) for k, v in (options or {}).items()}


def read_responses(
    spark: SparkSession,
    feeds,
    start: dt.date,
    end: dt.date,
    options: dict | None = None,
    *,
    slice_days: int | None = None,
    mode: str = "FAILFAST",
) -> DataFrame:
    """The answers of each feed over ``start`` to ``end`` inclusive: a row per call, several for a long answer."""
    register(spark)
    feeds = [feeds] if isinstance(feeds, str) else list(feeds)
    reader = (
        spark.read.format("rest_feed")
        .options(**_as_options(options))
        .option("feeds", ",".join(feeds))
        .option("start_date", start.isoformat())
        .option("end_date", end.isoformat())
        .option("mode", mode)
    )
    if slice_days:
        reader = reader.option("slice_days", str(slice_days))
    return reader.load()


def records_of(responses: DataFrame) -> DataFrame:
    """Explode successful answers into one row per record (JSON text).

    An answer that is a JSON array yields its elements; any other JSON
    value yields itself.  Failed calls keep one row with a null record.
    """
    nothing = F.array(F.lit(None).cast("variant"))
    # One pass gives records and failures alike, so that no call is made twice.
    elements = F.when(F.col("error").isNull(), F.coalesce(J.json_elements("body"), nothing)).otherwise(nothing)
    found = responses.select("*", F.explode(elements).alias("_v"))
    return found.withColumn("record", J.json_text("_v")).drop("_v", "body")


def typed_records(records: DataFrame, feed: str = "removed_products") -> DataFrame:
    """Typed columns of removed-product records; the image feed adds its
    image fields.  Unreadable values become null."""
    v = J.strict_json("record")
    cols = [
        R.product_id(v).alias("product_id"),
        R.text_field(v, "sku").alias("sku"),
        R.text_field(v, "productName").alias("product_name"),
        R.seller_id(v).alias("seller_id"),
        R.text_field(v, "category").alias("category"),
        R.removed_at(v).alias("removed_at"),
        R.text_field(v, "reason").alias("reason"),
    ]
    if feed == "removed_small_image":
        cols += [
            R.int_field(v, "imageWidth").alias("image_width"),
            R.int_field(v, "imageHeight").alias("image_height"),
            R.text_field(v, "imageUrl").alias("image_url"),
        ]
    return records.select(*cols)
