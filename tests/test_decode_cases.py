"""Payload decoding on hand-checked cases: what is a record, and why the
rest is rejected."""

from __future__ import annotations

import pytest

from ledgerline.operators.decode import decode_columns
from ledgerline.schema import ENVELOPE_SCHEMA

# Payloads made up for the test, one per rule.
CASES = [
    (b'{"uid":7}', ("7", None, None, None, None), None),
    (b'{"uid":"a","extra":1}', ("a", None, None, None, None), None),
    (b'  {"uid": "b", "city": "Le\\u00e9ds"}\n', ("b", None, "Leéds", None, None), None),
    ('{"uid":"c","city":"京都"}'.encode("utf-8"), ("c", None, "京都", None, None), None),
    (b'{"uid":"d","postcode":null}', ("d", None, None, None, None), None),
    (b'{"uid":"e","decision":{"k":1}}', ("e", None, None, None, '{"k":1}'), None),
    (b'{"UID":"a"}', (None, None, None, None, None), "null_id"),
    (b"{}", (None, None, None, None, None), "null_id"),
    (b'{"uid":null}', (None, None, None, None, None), "null_id"),
    (b'{"uid":"a"', None, "malformed"),
    (b"null", None, "malformed"),
    (b'[{"uid":"a"}]', None, "malformed"),
    (b'{"uid":"a"} {"uid":"b"}', None, "malformed"),
    (b'{"uid":"a"}]', None, "malformed"),
    (b'{"uid":"a"},', None, "malformed"),
    (b"", None, "empty"),
    (None, None, "empty"),
    (b'{"uid":"\xff"}', None, "encoding"),
    (('{"uid":"f","city":"' + "é" * 100 + '"}').encode("utf-8"), ("f", None, "é" * 100, None, None), None),
    (('{"uid":"g","city":"' + "x" * 101 + '"}').encode("utf-8"), ("g", None, "x" * 101, None, None), "too_long"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(None, v, "purchases", 0, i, None, 0) for i, (v, _, _) in enumerate(CASES)]
    env = spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    out = decode_columns(env, keep=()).collect()
    return {r["offset"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload_case(decoded, i):
    _, fields, reason = CASES[i]
    row = decoded[i]
    assert row["reason"] == reason
    if fields is not None:
        assert (row["id"], row["address1"], row["city"], row["postcode"], row["decision"]) == fields


def test_choosing_valid_messages_parses_them_once(spark):
    valid = decode_columns(spark.createDataFrame([], ENVELOPE_SCHEMA)).filter("reason is null")
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2
