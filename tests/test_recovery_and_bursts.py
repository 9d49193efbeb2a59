"""Recovered messages, bursts, similar addresses, the decision lookup and stored models."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import bursts, predict
from ledgerline.operators.recovery import recovered_records
from ledgerline.schema import RECORD_COLS
from ledgerline.storage import append_new, current_table, store_folder
from tests.compare import assert_same


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_form_is_forgiven(spark):
    # Payloads made up for the test.
    payloads = [
        ('{"UID":"1","City":"a"}', [(0, "1", "a")]),
        (' [{"uid":"2"}, 7, "{\\"uid\\":\\"x\\"}", {"uid":"3","CITY":"b","city":"c"}]\n', [(0, "2", None), (3, "3", "c")]),
        ('{"UID":"4","Uid":"5"}', []),
        ('[{"uid":null,"UID":"6"}]', []),
        ('[{"uid":"' + "x" * 101 + '"}]', []),
        ('{"Uid":7,"citY":["q"]}', [(0, "7", '["q"]')]),
        ('[{"uid":"8"}] 1', []), ('[{"uid":"8"}', []), ("null", []), ("[]", []), ('[[{"uid":"9"}]]', []), ('"{}"', []),
    ]
    rejects = spark.createDataFrame([("t", 0, i, "malformed", p.encode()) for i, (p, _) in enumerate(payloads)], "topic string, partition int, offset bigint, reason string, value binary")
    found = {(r.offset, r.item, r.id, r.city) for r in recovered_records(rejects).collect()}
    assert found == {(i, *row) for i, (_, rows) in enumerate(payloads) for row in rows}


def test_replaying_again_changes_no_table(spark, small_dir):
    landed = jobs.land_raw_records(spark, small_dir).count()
    first = _rows(jobs.replay_quarantine(spark, small_dir))
    tables = ("stage1", "stage2", "duplicates", "quarantine", "rejects")
    held = {t: _rows(current_table(spark, f"{store_folder(spark, small_dir)}/{t}")) for t in tables}
    assert _rows(jobs.replay_quarantine(spark, small_dir)) == first
    assert {t: _rows(current_table(spark, f"{store_folder(spark, small_dir)}/{t}")) for t in tables} == held
    # What was recovered is in stage1, but no message of the topic as such.
    assert jobs.land_raw_records(spark, small_dir).count() == landed == held["stage1"].total() - first.total()
    positions = {row[:3] for row in first}
    assert len(positions) + held["quarantine"].total() == held["rejects"].total() and positions


def test_rows_are_appended_once(spark, scratch_dir):
    rows = spark.range(9).select(F.col("id").alias("offset"))
    for low, high, n in ((0, 4, 4), (2, 8, 8), (0, 8, 8), (0, 9, 9)):
        assert append_new(rows.filter(F.col("offset").between(low, high - 1)), scratch_dir, ["offset"]).count() == n


def test_bursts_end_after_more_than_an_hour(spark, small_dir, odd_dir):
    times = {"a": [0, 3600, 7200, 10801], "b": [3599, 3601, 7201, 7202, 99999]}
    rows = [(r, r, None, None, "x", t) for r, found in times.items() for t in [*found, found[0]]]
    valid = spark.createDataFrame(rows, "id string, address1 string, city string, postcode string, decision string, t bigint")
    found = bursts.repeat_bursts(valid.select(*RECORD_COLS, F.timestamp_seconds("t").alias("timestamp")))
    seen = {(r.id, r.s, r.e, r.messages) for r in found.select("id", F.unix_seconds("burst_start").alias("s"), F.unix_seconds("burst_end").alias("e"), "messages").collect()}
    assert seen == {("a", 0, 7200, 4), ("a", 10801, 10801, 1), ("b", 3599, 7202, 5), ("b", 99999, 99999, 1)}
    for folder in (small_dir, odd_dir):
        assert_same(jobs.repeat_bursts(spark, folder), folder, bursts.REPEAT_BURSTS_SQL)
        assert_same(jobs.reject_reason_by_producer_time(spark, folder), folder, bursts.REJECTS_BY_HOUR_SQL)


def test_new_records_are_scored_without_training(spark, small_dir, monkeypatch):
    first = jobs.score_new_records(spark, small_dir)
    runs = sorted(r.run_id for r in spark.read.parquet(f"{small_dir}/run_offsets.parquet").select("run_id").distinct().collect())
    assert {r.first_run for r in first.collect()} <= set(runs[(len(runs) + 1) // 2 :])

    def no_training(*_):
        raise AssertionError("the stored model should have been used")

    monkeypatch.setattr(predict, "fit_decision_model", no_training)
    assert _rows(jobs.score_new_records(spark, small_dir)) == _rows(first)
