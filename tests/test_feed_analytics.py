"""Feed analytics against their SQL statements and hand-built cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from roster.operators import feed_analytics as FA
from roster.operators import sql
from roster.sources.feed_tables import feed_store_table, responses_table

from compare import assert_same

STORE_JOBS = [
    ("removed_records_daily", FA.removed_records_daily),
    ("product_removal_summary", FA.product_removal_summary),
    ("products_in_both_feeds", FA.products_in_both_feeds),
    ("top_sellers_by_removals", FA.top_sellers_by_removals),
]
RESPONSE_JOBS = [
    ("feed_slice_health", FA.feed_slice_health),
    ("latest_feed_slices", FA.latest_feed_slices),
    ("feed_coverage_gaps", FA.feed_coverage_gaps),
]


@pytest.mark.parametrize("name,job", STORE_JOBS)
def test_store_jobs_match_sql(spark, tables, name, job):
    assert_same(job(feed_store_table(spark, tables)), tables, sql.load(name))


@pytest.mark.parametrize("name,job", RESPONSE_JOBS)
def test_response_jobs_match_sql(spark, tables, name, job):
    assert_same(job(responses_table(spark, tables)), tables, sql.load(name))


def _responses(spark, rows):
    schema = (
        "response_id bigint, feed string, start_date date, end_date date, status int, "
        "attempts int, fetched_at timestamp, body string, error string"
    )
    return spark.createDataFrame(rows, schema)


D = dt.date
T = dt.datetime


def test_payload_shapes(spark):
    # Made-up answers: an array, an empty array, a single object, a wrapped
    # array, a cut-off text, a repeated key and an error page.
    rows = [
        (1, "f", D(2024, 12, 1), D(2024, 12, 1), 200, 1, T(2024, 12, 2, 7), '[{"a": 1}, {"a": 2}]', None),
        (2, "f", D(2024, 12, 2), D(2024, 12, 2), 200, 1, T(2024, 12, 3, 7), "[]", None),
        (3, "f", D(2024, 12, 3), D(2024, 12, 3), 200, 1, T(2024, 12, 4, 7), '{"a": 3}', None),
        (4, "f", D(2024, 12, 4), D(2024, 12, 4), 200, 1, T(2024, 12, 5, 7), '{"data": [{"a": 4}]}', None),
        (5, "f", D(2024, 12, 5), D(2024, 12, 5), 200, 1, T(2024, 12, 6, 7), '[{"a": 5}', None),
        (6, "f", D(2024, 12, 6), D(2024, 12, 6), 200, 1, T(2024, 12, 7, 7), '{"a": 1, "a": 2}', None),
        (7, "f", D(2024, 12, 7), D(2024, 12, 7), 503, 4, T(2024, 12, 8, 7), "<html>busy</html>", "503"),
        (7, "f", D(2024, 12, 7), D(2024, 12, 7), 503, 4, T(2024, 12, 8, 7), "<html>busy</html>", "503"),
    ]
    df = _responses(spark, rows)
    out = sorted((r.response_id, r.ordinal, json.loads(r.record)) for r in FA.parse_feed_payloads(df).collect())
    assert out == [(1, 0, {"a": 1}), (1, 1, {"a": 2}), (3, 0, {"a": 3}), (4, 0, {"data": [{"a": 4}]})]
    bad = {r.response_id: r.reason for r in FA.undecodable_payloads(df).collect()}
    assert bad == {5: "not JSON", 6: "repeated key"}


def test_latest_slices_prefer_newest_and_upsert(spark, scratch_dir):
    rows = [
        (1, "f", D(2024, 12, 1), D(2024, 12, 3), 200, 1, T(2024, 12, 4, 7), "[]", None),
        (2, "f", D(2024, 12, 2), D(2024, 12, 2), 200, 1, T(2024, 12, 9, 7), "[]", None),
        (3, "f", D(2024, 12, 3), D(2024, 12, 3), 500, 4, T(2024, 12, 10, 7), "oops", "500"),
        (4, "f", D(2024, 12, 3), D(2024, 12, 3), 200, 1, T(2024, 12, 4, 7), "[]", None),
    ]
    choices = FA.latest_feed_slices(_responses(spark, rows))
    got = {(r.day.day, r.response_id) for r in choices.collect()}
    assert got == {(1, 1), (2, 2), (3, 4)}
    first = FA.upsert_latest_slices(choices, scratch_dir)
    later = _responses(spark, [(9, "f", D(2024, 12, 1), D(2024, 12, 1), 200, 1, T(2025, 1, 1, 7), "[]", None)])
    second = FA.upsert_latest_slices(FA.latest_feed_slices(later), scratch_dir)
    assert first.count() == 3
    assert {(r.day.day, r.response_id) for r in second.collect()} == {(1, 9), (2, 2), (3, 4)}


def test_removal_history_rerun_changes_nothing(spark, tables, scratch_dir):
    responses = responses_table(spark, tables)
    first = FA.removal_history_upsert(responses, scratch_dir)
    a = sorted(map(tuple, first.collect()))
    second = FA.removal_history_upsert(responses, scratch_dir)
    assert sorted(map(tuple, second.collect())) == a
    keys = [(r.feed, r.product_id, r.removed_at) for r in first.collect()]
    assert len(keys) == len(set(keys))


def test_removal_history_keeps_newest_then_first(spark, scratch_dir):
    rec = '{"productId": 7, "removedAt": "2024-12-01T10:00:00Z", "n": %d}'
    rows = [
        (1, "f", D(2024, 12, 1), D(2024, 12, 1), 200, 1, T(2024, 12, 2, 7), f"[{rec % 1}, {rec % 2}]", None),
        (2, "f", D(2024, 12, 1), D(2024, 12, 1), 200, 1, T(2024, 12, 1, 7), f"[{rec % 3}]", None),
    ]
    out = FA.removal_history_upsert(_responses(spark, rows), scratch_dir).collect()
    assert len(out) == 1 and json.loads(out[0].record)["n"] == 1


def test_land_feed_overwrites_only_written_partitions(spark, scratch_dir):
    one = [(1, "f", D(2024, 12, 1), D(2024, 12, 1), 200, 1, T(2024, 12, 2, 7), "[1]", None),
           (2, "f", D(2024, 12, 2), D(2024, 12, 2), 200, 1, T(2024, 12, 3, 7), "[2]", None)]
    FA.land_feed(_responses(spark, one), scratch_dir)
    two = [(3, "f", D(2024, 12, 2), D(2024, 12, 2), 200, 1, T(2024, 12, 9, 7), "[3]", None),
           (4, "f", D(2024, 12, 3), D(2024, 12, 3), 401, 1, T(2024, 12, 9, 7), '{"message": "no"}', "401")]
    out = FA.land_feed(_responses(spark, two), scratch_dir)
    assert sorted((r.start_date.day, r.response_id, r.body) for r in out.collect()) == [(1, 1, "[1]"), (2, 3, "[3]")]


def test_field_profile_counts(spark):
    # Made-up records of one feed, including a non-object and a null value.
    rows = [("f", D(2024, 12, 1), '{"a": 1, "b": null}'), ("f", D(2024, 12, 1), '{"a": "x"}'),
            ("f", D(2024, 12, 1), "[1, 2]")]
    store = spark.createDataFrame(rows, "feed string, removed_on date, record string")
    got = {(r.field, r.present, r.nulls, tuple(r.types)) for r in FA.feed_field_profile(store).collect()}
    assert got == {("a", 2, 0, ("number", "string")), ("b", 1, 1, ())}


def test_distinct_estimate_within_five_percent(spark, tables):
    store = feed_store_table(spark, tables)
    approx = {(r.feed, r.week_start): r.products for r in FA.distinct_removed_products_approx(store).collect()}
    exact = FA.store_records(store).select(
        "feed", FA.week_start(store.removed_on).alias("w"), FA.R.product_id(FA.F.col("value")).alias("p")
    ).groupBy("feed", "w").agg(FA.F.count_distinct("p").alias("n"))
    for r in exact.collect():
        assert abs(approx[(r.feed, r.w)] - r.n) <= 0.05 * r.n
    assert len(approx) == exact.count()


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(D(2024, 12, 29),), (D(2024, 12, 30),), (D(2025, 1, 5),)], "d date")
    got = [r.w for r in df.select(FA.week_start(df.d).alias("w")).collect()]
    assert got == [D(2024, 12, 23), D(2024, 12, 30), D(2024, 12, 30)]


FOLDER_JOBS = [
    ("land_feed", FA.land_feed_job, ()),
    ("parse_feed_payloads", FA.parse_feed_payloads_job, ("record",)),
    ("removal_history_upsert", FA.removal_history_upsert_job, ("record",)),
    ("feed_field_profile", FA.feed_field_profile_job, ()),
    ("feed_reconciliation", FA.feed_reconciliation_job, ()),
]


@pytest.mark.parametrize("upsert", ["history", "slices"])
def test_merges_go_on_after_a_write_that_never_finished(spark, scratch_dir, upsert):
    # a made-up answer, merged before and after another run has left an unfinished folder
    answer = _responses(spark, [(1, "f", D(2024, 12, 1), D(2024, 12, 1), 200, 1, T(2024, 12, 2, 7), '[{"productId": 1, "removedAt": 1733011200000}]', None)])
    merge = {"history": lambda: FA.removal_history_upsert(answer, scratch_dir), "slices": lambda: FA.upsert_latest_slices(FA.latest_feed_slices(answer), scratch_dir)}[upsert]
    assert merge().count() == 1
    os.makedirs(os.path.join(scratch_dir, "snapshot=000002", "_temporary"))
    assert merge().count() == 1 and sorted(os.listdir(scratch_dir))[-1] == "snapshot=000003"
