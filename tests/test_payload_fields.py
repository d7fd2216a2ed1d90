"""Payload fields by path and their profile, on made-up payloads."""

import pytest
from pyspark.sql import functions as F

from rulelake.functions.payloads import payload_field
from rulelake.operators.events import payload_fields

PAYLOADS = {1: '{"a": {"b": 1.50, "c": null}, "x.y": [{"no": 1}]}', 2: '{ "a" : {"c": "t", "b": {"d": {}}} }', 3: "[1]", 4: "{bad",
            5: None, 6: "{}"}


@pytest.fixture
def events(spark):
    rows = [(i, ("r", None if i == 6 else "/a/b"), text, '{"ok": true}') for i, text in PAYLOADS.items()]
    return spark.createDataFrame(rows, "id int, source struct<type:string,id:string>, input_parameters string, output_parameters string")


def test_field_by_path(events):
    got = events.select("id", payload_field(F.col("input_parameters"), "a.b").alias("text"),
                        payload_field(F.col("input_parameters"), "a.b", "double").alias("number")).orderBy("id").collect()
    assert [r.number for r in got] == [1.5, None, None, None, None, None]
    assert [r.text for r in got] == ["1.5", '{"d":{}}', None, None, None, None]


def test_profile(events):
    got = {(r.ruleset_path, r.side, r.path): tuple(r)[3:] for r in payload_fields(events).collect()}
    # fields, nulls, texts, numbers, booleans, arrays, objects
    assert got == {
        ("/a/b", "in", "a"): (2, 0, 0, 0, 0, 0, 2), ("/a/b", "in", "a.b"): (2, 0, 0, 1, 0, 0, 1),
        ("/a/b", "in", "a.c"): (2, 1, 1, 0, 0, 0, 0), ("/a/b", "in", "a.b.d"): (1, 0, 0, 0, 0, 0, 1),
        ("/a/b", "in", "x.y"): (1, 0, 0, 0, 0, 1, 0), ("/a/b", "in", None): (3, 0, 0, 0, 0, 0, 0),
        ("/a/b", "out", "ok"): (5, 0, 0, 0, 5, 0, 0), (None, "out", "ok"): (1, 0, 0, 0, 1, 0, 0)}
