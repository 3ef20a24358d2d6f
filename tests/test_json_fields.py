"""Strict JSON decoding of made-up, deliberately odd texts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from roster.functions import json_fields as J
from roster.sources.rest_feed import records_of

# text, value it holds as JSON text (None: not strict JSON), its elements
CASES = [
    ('{"a":1}', '{"a":1}', ['{"a":1}']),
    ('{"email":"a"} xyz', None, None),
    ('{"a":1}{"b":2}', None, None),
    ('{"a":1}] junk', None, None),
    ("1,2", None, None),
    ("[1] [2]", None, None),
    ("[1,2]", "[1,2]", ["1", "2"]),
    (" [ ] \n", "[]", []),
    ("[1,2", None, None),
    ("[1,23", None, None),
    ('[{"a":1},', None, None),
    ('[{"a":1}x', None, None),
    ("['a']", None, None),
    ('[{"a":1,"a":2}]', None, None),
    ("", None, None),
    (None, None, None),
]


def test_only_whole_strict_values_count(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, body string")
    rows = df.select("i", J.json_text(J.strict_json("body")), F.transform(J.json_elements("body"), lambda v: F.to_json(v))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {i: (c[1], c[2]) for i, c in enumerate(CASES)}


def test_repeated_key_is_told_only_of_whole_texts(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',), ('[{"a":1,"a":2},',)], "body string")
    assert [r[0] for r in df.select(J.repeats_keys("body")).collect()] == [True, False]


def test_answers_give_records_or_one_failed_row(spark):
    answers = [("f", "[1,2]", None), ("g", "[]", None), ("h", None, "HTTP 500")]
    found = records_of(spark.createDataFrame(answers, "feed string, body string, error string"))
    assert sorted((r["feed"], json.loads(r["record"] or "null"), r["error"]) for r in found.collect()) == [
        ("f", 1, None), ("f", 2, None), ("h", None, "HTTP 500")
    ]
