"""Record files on hand-checked cases: which files are readable and which
elements are kept."""

from __future__ import annotations

import datetime as dt

from ledgerline.sources import record_files as RF

# File bodies made up for the test.
FILES = {
    "array.json": '[\n  {"uid": "1", "city": "Leeds"},\n  {"uid": "1", "city": "Leeds"},\n  7,\n  {"uid": null}\n]',
    "bom.json": '﻿  [{"uid": 2, "postcode": "LS1"}]\n',
    "object.json": '{"uid": "3", "decision": "A"}',
    "empty.json": "[]",
    "comma.json": '[{"uid": "4"},]',
    "cut.json": '[{"uid": "5"}, {"uid": "6"',
    "long.json": '[{"uid": "7", "address1": "' + "x" * 101 + '"}, {"uid": "8"}]',
    "scalar.json": '"just text"',
}


def _files(spark):
    when = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(name, body, when) for name, body in FILES.items()], "file_name string, body string, modified_at timestamp"
    )


def test_validation(spark):
    got = {r["file_name"]: (r["status"], r["elements"], r["valid"]) for r in RF.validate_files(_files(spark)).collect()}
    assert got == {
        "array.json": ("array", 4, 2),
        "bom.json": ("array", 1, 1),
        "object.json": ("object", 1, 1),
        "empty.json": ("array", 0, 0),
        "comma.json": ("unreadable", 0, 0),
        "cut.json": ("unreadable", 0, 0),
        "long.json": ("array", 2, 1),
        "scalar.json": ("unreadable", 0, 0),
    }


def test_kept_elements(spark):
    got = sorted(tuple(r) for r in RF.kept_elements(_files(spark)).collect())
    assert got == [
        ("array.json", 0, "1", None, "Leeds", None, None),
        ("array.json", 1, "1", None, "Leeds", None, None),
        ("bom.json", 0, "2", None, None, "LS1", None),
        ("long.json", 1, "8", None, None, None, None),
        ("object.json", 0, "3", None, None, None, "A"),
    ]


def test_elements_are_decoded_as_messages_are(spark):
    # Bodies made up for the test: repeated keys, nested values, and strings that look like objects.
    bodies = {
        "repeated.json": '[{"uid":"a","uid":"b"}]',
        "nested.json": '[{"uid":{"b":1,"a":2}}]',
        "mixed.json": '[{"uid":{"b":1,"a":2}}, "{\\"uid\\":\\"no\\"}", 7, null, ["x"], {"uid":"c"}]',
        "mixed-repeated.json": '[7, {"uid":"a","uid":"b"}]',
    }
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    got = sorted((r["file_name"], r["item"], r["id"]) for r in RF.kept_elements(files).collect())
    assert got == [
        ("mixed-repeated.json", 1, "b"), ("mixed.json", 0, '{"b":1,"a":2}'), ("mixed.json", 5, "c"),
        ("nested.json", 0, '{"b":1,"a":2}'), ("repeated.json", 0, "b"),
    ]


def test_text_after_the_first_value_makes_a_file_unreadable(spark):
    # Bodies made up for the test; each goes on after a complete value. The last is an empty array in a value's place.
    bodies = ['[], 1', '[]]', '{}}', '{},"end":"1"}', '{}],"end":"1"}', '{},"x":{}', '{}],"x":[{}', "[] []", "", "[01]", '["\\q"]', "{'a':1}"]
    files = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)] + [("null", None), ("fine", " [[]]\n")], "file_name string, body string")
    got = {r["file_name"]: r["status"] for r in RF.file_elements(files).collect()}
    assert got.pop("fine") == "array"
    assert set(got.values()) == {"unreadable"}, got
