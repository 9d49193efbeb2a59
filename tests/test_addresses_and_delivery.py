"""Decision totals, proposed postcodes, file delivery and the topic keyed by id."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import delivery
from ledgerline.sources.topic import kafka_write_options, sendable
from tests.compare import assert_same

FOLDERS = pytest.mark.parametrize("where", ["small_dir", "odd_dir"])


@FOLDERS
def test_file_delivery(spark, where, request):
    base = request.getfixturevalue(where)
    assert_same(jobs.record_file_delivery(spark, base), base, delivery.FILE_DELIVERY_SQL)


def test_the_next_message_is_found_across_hours(spark):
    sent = [0, 10, 3599, 7200, 40000]
    asked = spark.createDataFrame([("a", t) for t in (0, 1, 11, 3600, 7200, 7201, 40001)] + [("b", 0), (None, 5)], "id string, t long")
    messages = spark.createDataFrame([("a", t) for t in sent] + [(None, 9000)], "id string, t long")
    rows = delivery.next_sent(
        asked.select(F.struct("id").alias("record"), F.timestamp_seconds("t").alias("at")),
        messages.select(F.struct("id").alias("record"), F.timestamp_seconds("t").alias("timestamp")),
    ).select("record.id", F.unix_seconds("at").alias("at"), F.unix_seconds("sent").alias("sent")).collect()
    want = {("a", t): min((s for s in sent if s >= t), default=None) for t in (0, 1, 11, 3600, 7200, 7201, 40001)}
    assert {(r.id, r["at"]): r.sent for r in rows} == want | {("b", 0): None, (None, 5): 9000}


@FOLDERS
def test_the_keyed_topic_keeps_every_message_in_order(spark, where, request):
    base = request.getfixturevalue(where)
    rows = jobs.rekey_topic_by_id(spark, base).collect()
    valid = jobs._valid(spark, base, keep=("timestamp", "value")).collect()
    assert Counter((r.source_topic, r.source_partition, r.source_offset, bytes(r.key), bytes(r.value), r.timestamp) for r in rows) == Counter(
        (r.topic, r.partition, r.offset, r.id.encode(), bytes(r.value), r.timestamp) for r in valid)
    partitions, places = defaultdict(list), defaultdict(set)
    for r in sorted(rows, key=lambda r: r.offset):
        partitions[r.partition].append(r)
        places[bytes(r.key)].add(r.partition)
    assert all(len(p) == 1 for p in places.values())
    for held in partitions.values():
        assert [r.offset for r in held] == list(range(len(held)))
        in_time = [(r.timestamp, r.source_partition, r.source_offset) for r in held]
        assert in_time == sorted(in_time)


def test_messages_are_sent_with_what_the_connector_takes(spark):
    keyless = spark.createDataFrame([("f", 0, None, b"x")], "file_name string, item int, key binary, value binary")
    assert sendable(keyless).columns == ["key", "value"]
    placed = spark.createDataFrame([(b"k", bytes([o]), o % 2, o) for o in range(9, -1, -1)], "key binary, value binary, partition int, offset bigint")
    sent = [(r.partition, r.value[0]) for r in sendable(placed).collect()]
    assert [v for p, v in sent if p == 0] == [0, 2, 4, 6, 8] and [v for p, v in sent if p == 1] == [1, 3, 5, 7, 9]
    assert kafka_write_options("b:9092", "t")["topic"] == "t"
