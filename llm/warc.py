"""WARC archives as a Spark data source, and page tables written as archives.

``df.write.format("warc").mode("append").save(folder)`` writes one record per
row.  Every record is a gzip member of its own, whose header carries the
member's length, so a reader can step over what it does not want.  A task
begins a new file at a size that one reading task can take, and a commit
lists the files of finished tasks; files of lost attempts are never read.

``spark.read.format("warc").load(folder)`` makes a partition of each group of
files.  It parses the headers of a record first and tests the filters on
header columns there.  The payload is decoded only for records that pass, and
only if the schema asks for it.  Archives of other tools can be read too, as
long as they are plain or compressed record by record, as the standard says.
"""

from __future__ import annotations

import datetime as dt
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from llm.tables import corpus_table, ship
from roster.sources.storage import scratch_path

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Header of each text column, in the order in which they are written.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_URIS = ("record_id", "refers_to")  # written in angle brackets
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: A file is full at this size, and small files are read together up to it.
FILE_BYTES = 128 << 20
#: Payload bytes sent from a reading task at a time.
BATCH_BYTES = 4 << 20
GZIP_LEVEL = 4
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 100

_GZIP_HEADER = struct.Struct("<4BI2BH2sHII")  # with one extra field: "sl", compressed and whole length


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


# writing


def _member(record: bytes) -> bytes:
    """A gzip member that tells its own length (readers that don't know the field ignore it)."""
    packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    length = _GZIP_HEADER.size + len(body) + 8
    told = (length, len(record)) if max(length, len(record)) < 1 << 32 else (0, 0)
    head = _GZIP_HEADER.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 12, b"sl", 8, *told)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(row: dict, now: str) -> bytes:
    """The bytes of one record; responses and revisits hold an HTTP header, and a revisit nothing else."""
    payload = row.get("payload") or b""
    kind = row.get("record_type") or "response"
    values = {**row, "record_type": kind, "date": row.get("date") or now}
    values["record_id"] = row.get("record_id") or f"urn:uuid:{uuid.uuid4()}"
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if (value := values.get(column)) is not None:
            value = value.replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{header}: <{value}>" if column in _URIS else f"{header}: {value}")
    block = payload
    if kind in ("response", "revisit"):
        size = row.get("payload_bytes")
        http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload) if size is None else size}\r\n\r\n"
        block = http.encode() + (payload if kind == "response" else b"")
        lines.append("Content-Type: application/http; msgtype=response")
    if kind == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines.append(f"Content-Length: {len(block)}\r\n\r\n")
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class _Files(WriterCommitMessage):
    def __init__(self, names: list[tuple[str, int]]):
        self.names = names


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _file_system(self.folder)
        system.create_dir(folder, recursive=True)
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, out = [], None
        try:
            for batch in iterator:
                for k in range(len(batch)):  # one payload at a time as a Python object
                    if out is None:
                        names.append([f"part-{uuid.uuid4().hex}.warc.gz", 0])
                        out = system.open_output_stream(f"{folder}/{names[-1][0]}", compression=None)
                    row = {name: batch.column(c)[k].as_py() for c, name in enumerate(batch.schema.names)}
                    names[-1][1] += out.write(_member(_record(row, now)))
                    if names[-1][1] >= FILE_BYTES:
                        out.close()
                        out = None
        finally:
            if out is not None:
                out.close()
        return _Files([tuple(x) for x in names])

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = _file_system(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/_committed-{uuid.uuid4().hex}") as out:
            for message in messages:
                for name, size in message.names if message else ():
                    out.write(json.dumps([name, size]).encode() + b"\n")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Nothing to undo: only files of a commit are read."""


# reading


class _Gzip:
    """A record that is a gzip member of its own, inflated as far as it is read."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start = file, start
        file.seek(start)
        first = file.read(1 << 14)
        self.told = 0
        if len(first) >= _GZIP_HEADER.size and first[3] == 4 and first[12:14] == b"sl":
            self.told = _GZIP_HEADER.unpack_from(first)[10]
        self.inflater, self.data = zlib.decompressobj(zlib.MAX_WBITS | 16), b""
        self.data = self.inflater.decompress(first)

    def _more(self) -> bool:
        if self.inflater.eof or not (chunk := self.file.read(1 << 18)):
            return False
        self.data += self.inflater.decompress(chunk)
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.data.find(mark)) < 0:
            if not self._more():
                raise ValueError(f"record at byte {self.start} ends within its headers")
        found, self.data = self.data[:at], self.data[at + len(mark) :]
        return found

    def read(self, size: int) -> bytes:
        parts, missing = [self.data], size - len(self.data)
        while missing > 0:
            self.data = b""
            if not self._more():
                raise ValueError(f"record at byte {self.start} is cut off")
            parts.append(self.data)
            missing -= len(self.data)
        return b"".join(parts)[:size]

    def end(self, unread: int) -> int:
        """Where the next record begins."""
        if self.told:
            return self.start + self.told
        while not self.inflater.eof:
            self.data = b""
            if not self._more():
                break
        return self.file.tell() - len(self.inflater.unused_data)


class _Plain:
    """A record that is not compressed; its content is stepped over unless it is read."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.at = file, start

    def until(self, mark: bytes) -> bytes:
        self.file.seek(self.at)
        data = b""
        while (end := data.find(mark)) < 0:
            if not (chunk := self.file.read(1 << 12)):
                raise ValueError(f"record near byte {self.at} ends within its headers")
            data += chunk
        self.at += end + len(mark)
        return data[:end]

    def read(self, size: int) -> bytes:
        self.file.seek(self.at)
        self.at += size
        return self.file.read(size)

    def end(self, unread: int) -> int:
        return self.at + unread + len(b"\r\n\r\n")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; the first line is none."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _test(pushed: Filter) -> Callable[[dict], bool] | None:
    """The filter as a test of a row of header columns, or None where Spark has to apply it."""
    column = pushed.attribute[0] if hasattr(pushed, "attribute") else None
    if column not in HEADERS:
        return None
    match pushed:
        case EqualTo():
            return lambda row: row[column] == pushed.value
        case In():
            return lambda row: row[column] is not None and row[column] in pushed.value
        case StringStartsWith():
            return lambda row: row[column] is not None and row[column].startswith(pushed.value)
        case IsNull():
            return lambda row: row[column] is None
        case IsNotNull():
            return lambda row: row[column] is not None
    return None


class _Group(InputPartition):
    def __init__(self, names: list[str]):
        super().__init__(names)


class _Reader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.columns, self.filters = folder, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for pushed in filters:
            if _test(pushed) is None:
                yield pushed
            else:
                self.filters.append(pushed)

    def _files(self) -> list[tuple[str, int]]:
        system, folder = _file_system(self.folder)
        found = system.get_file_info(fs.FileSelector(folder))
        commits = [f.path for f in found if f.base_name.startswith("_committed-")]
        if not commits:  # an archive of another tool
            return [(f.base_name, f.size) for f in found if f.base_name.endswith((".warc", ".warc.gz"))]
        files = []
        for path in commits:
            with system.open_input_stream(path) as lines:
                files += [tuple(json.loads(line)) for line in lines.read().splitlines()]
        return files

    def partitions(self) -> list[InputPartition]:
        groups, room = [[]], FILE_BYTES
        for name, size in sorted(self._files(), key=lambda f: f[1]):
            if size > room and groups[-1]:
                groups.append([])
                room = FILE_BYTES
            groups[-1].append(name)
            room -= size
        return [_Group(names) for names in groups]

    def _rows(self, file: pa.NativeFile) -> Iterator[dict]:
        tests, start, size = [_test(f) for f in self.filters], 0, file.size()
        while start < size:
            file.seek(start)
            record = (_Gzip if file.read(2) == b"\x1f\x8b" else _Plain)(file, start)
            fields = _fields(record.until(b"\r\n\r\n"))
            row = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
            row |= {c: row[c].strip("<>") for c in _URIS if row[c] is not None}
            unread = int(fields["content-length"])
            wanted = all(test(row) for test in tests)
            if wanted and {"payload", "payload_bytes"} & set(self.columns):
                row["payload_bytes"] = unread
                if fields.get("content-type", "").startswith("application/http") and unread:
                    http = record.until(b"\r\n\r\n")
                    unread -= len(http) + 4
                    row["payload_bytes"] = int(_fields(http).get("content-length", unread))
                if "payload" in self.columns and row["record_type"] != "revisit":
                    row["payload"], unread = record.read(unread), 0
            if wanted:
                yield row
            start = record.end(unread)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        system, folder = _file_system(self.folder)
        rows, held = [], 0
        for name in partition.value:
            with system.open_input_file(f"{folder}/{name}") as file:
                for row in self._rows(file):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 1000
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcArchives(DataSource):
    """The data source ``warc``; its one option is the path of a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added to: write to a new folder, or append")
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters handed to it."""
    ship(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcArchives)


def page_records(pages: DataFrame) -> DataFrame:
    """One record per page; of equal payloads from ``REVISIT_BYTES`` on only the one with the smallest page_id is stored.

    ``pages`` needs page_id, url and html; other columns are ignored.  The
    payload is the html in UTF-8, a null one is empty.  Later copies become
    revisits that refer to the stored one.  Pages without a page_id are
    always stored, under a record_id of their own, and so are all rows that
    share the smallest page_id.  Without pages there are no records.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    sizes = pages.select("page_id", digest.alias("digest"), F.octet_length("html").alias("size"))
    large = sizes.filter(F.col("size") >= REVISIT_BYTES)
    stored_once = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(stored_once, "digest").filter("page_id > first").select("page_id", "digest", "first").distinct()
    # the texts move by page, so copies of one page spread over all tasks
    rows = pages.select("page_id", "url", "html", digest.alias("digest")).join(revisits.hint("merge"), ["page_id", "digest"], "left")
    return rows.select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), "first").alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives and read them back; stored payloads are digested anew."""
    register(spark)
    path = scratch_path(spark, "archives")
    page_records(corpus_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path).filter(F.col("record_type").isin("response", "revisit"))
    page = lambda column: F.expr(f"try_cast(substring_index({column}, ':', -1) AS BIGINT)")
    return records.select(
        page("record_id").alias("page_id"),
        F.when(F.col("payload").isNull(), F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
