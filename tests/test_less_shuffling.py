"""Jobs over a large feed shuffle and write no more than they need, and workers give memory back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.decode import lone_and_repeated
from ledgerline.plans import runs as RUNS
from ledgerline.schema import ENVELOPE_SCHEMA


def _feed(spark, runs=12):
    """Two messages for each run, made up for the test."""
    rows = [(None, b'{"uid":"%d"}' % (o % 5), "t", 0, o, None, 0) for o in range(2 * runs)]
    offsets = [(r + 1, 0, 2 * r, 2 * r + 2) for r in range(runs)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA), spark.createDataFrame(offsets, "run_id bigint, partition int, start_offset bigint, end_offset bigint")


def test_only_messages_with_copies_are_set_apart(spark):
    envelopes, _ = _feed(spark)
    lone, repeated = lone_and_repeated(envelopes.unionByName(envelopes.filter("offset in (3, 7)")))
    assert sorted(r.offset for r in repeated.collect()) == [3, 3, 7, 7]
    assert sorted(r.offset for r in lone.collect()) == [o for o in range(24) if o not in (3, 7)]


def test_a_first_pass_looks_for_no_earlier_records(spark, scratch_dir, monkeypatch):
    def earlier(*_, **__):
        raise AssertionError("there are none")

    monkeypatch.setattr(RUNS.RunStore, "stored_totals", earlier)
    store = RUNS.ingest_runs(spark, *_feed(spark), f"{scratch_dir}/first-pass")
    assert store.stats().agg(F.sum("new_records")).first()[0] == 5


def test_base_tables_are_written_from_the_second_pass_on(spark, scratch_dir):
    store = RUNS.ingest_runs(spark, *_feed(spark), f"{scratch_dir}/bases", until=11)
    assert not store._runs_of("base/latest")
    store = RUNS.ingest_runs(spark, *_feed(spark), f"{scratch_dir}/bases")
    assert store._runs_of("base/latest") == [12]
    assert {r.id: r.updated_at for r in RUNS.latest_by_uid(store).collect()} == dict.fromkeys("01234")


def test_the_ledger_of_each_run_sorts_only_repeated_records(spark, scratch_dir):
    store = RUNS.ingest_runs(spark, *_feed(spark), f"{scratch_dir}/ledger")
    plan = RUNS.ledger_by_run(store)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Window [lead(run_id"):]
    assert "(total#" in below and "> 1)" in below


def test_runs_store_no_second_copy_of_their_latest_records(spark, scratch_dir):
    store = RUNS.ingest_runs(spark, *_feed(spark), f"{scratch_dir}/latest")
    assert sorted(os.listdir(f"{store.root}/passes")) == ["changes", "landed", "stats"]
    assert sorted(r.id for r in RUNS.latest_by_uid(store).collect()) == list("01234")


def test_the_latest_record_is_shuffled_once(spark):
    rows = spark.createDataFrame([], RUNS.LATEST_SCHEMA)
    columns = RUNS.latest_records(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert columns.count("struct(") == 1


def _resident_mb() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="tells memory on Linux only")
def test_a_task_gives_back_what_it_remembered():
    tables = pytest.importorskip("ledgerline.llm.tables")
    outlives = []

    def remember(batches):
        known = [bytes(1000) for _ in range(200_000)]
        outlives.append(bytes(1000))  # keeps the heap from shrinking by itself
        yield len(known)

    before = _resident_mb()
    assert list(tables.releasing(remember)(iter([]))) == [200_000]
    assert _resident_mb() - before < 100
