"""Archives written and read back, read selectively, and after lost attempts."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from llm import warc

LONG = "<p>A page that several addresses serve alike, so it is stored once.</p>" * 3
PAGES = [
    (1, "http://a.example/", LONG, "x"), (2, "http://b.example/\r\nX: y", LONG, "x"), (3, None, None, "x"), (4, "http://c.example/é", "", "x"),
    (5, "http://d.example/", "short", "x"), (6, "http://e.example/", "short", "x"), (None, "http://f.example/", LONG, "x"),
    (7, "http://g.example/", "é\r\n\r\n" * 500_000, "x"), (0, "http://h.example/", LONG + "!", "x"), (8, "http://i.example/", LONG, "x"),
    (8, "http://i.example/", LONG, "x"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    warc.register(spark)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, record_type string")
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def test_archives_give_back_every_page(spark, archive):
    rows = spark.read.format("warc").load(archive).collect()
    stored = {r.record_id: r for r in rows if r.record_type == "response"}
    assert len(rows) == len(PAGES)
    assert sorted(r.refers_to for r in rows if r.record_type == "revisit") == ["urn:page:1"] * 3
    for page_id, url, html, _ in PAGES:
        payload = (html or "").encode()
        row = next(r for r in rows if r.record_id == f"urn:page:{page_id}" or (page_id is None and r.target_uri == url))
        kept = stored[row.refers_to or row.record_id]
        assert bytes(kept.payload) == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert row.target_uri == (url and url.replace("\r\n", "%0D%0A"))


def test_filters_and_columns_reach_the_reader(spark, archive, monkeypatch):
    schema = "record_id string, record_type string, payload_bytes long"
    found = spark.read.format("warc").schema(schema).load(archive).filter("record_type = 'revisit' AND record_id LIKE 'urn:page:8%'")
    assert [tuple(r) for r in found.collect()] == [("urn:page:8", "revisit", len(LONG))] * 2
    assert "Filter" not in found._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    reader = warc._Reader(archive, found.schema)
    monkeypatch.setattr(warc._Gzip, "read", None)  # payloads are never read
    assert sum(len(b) for group in reader.partitions() for b in reader.read(group)) == len(PAGES)


def test_files_of_lost_attempts_are_not_read_and_appends_add_up(spark, archive, tmp_path):
    before = spark.read.format("warc").load(archive).count()
    lost = next(f for f in os.listdir(archive) if f.endswith(".warc.gz"))
    with open(os.path.join(archive, lost), "rb") as a, open(os.path.join(archive, "part-lost.warc.gz"), "wb") as b:
        b.write(a.read()[:-5])
    assert spark.read.format("warc").load(archive).count() == before
    folder = str(tmp_path / "twice")
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    warc.page_records(nothing).write.format("warc").mode("append").save(folder)
    assert spark.read.format("warc").load(folder).count() == 0
    for _ in range(2):
        spark.read.format("warc").load(archive).write.format("warc").mode("append").save(folder)
    assert spark.read.format("warc").load(folder).count() == 2 * before


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools(spark, tmp_path, packed):
    # made-up records of a crawler
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 12\r\n\r\nsoftware: x\n\r\n\r\n",
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n",
    ]
    (tmp_path / ("a.warc.gz" if packed else "a.warc")).write_bytes(b"".join(gzip.compress(r) if packed else r for r in records))
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [(r.record_type, r.target_uri, r.payload_bytes, bytes(r.payload)) for r in rows] == [
        ("warcinfo", None, 12, b"software: x\n"), ("resource", "http://a.example/", 5, b"hello"),
    ]
    assert spark.read.format("warc").load(str(tmp_path)).filter("record_type = 'resource'").count() == 1
