"""Stops, restarts and replays: the run-by-run ingest and the continuous
ingest must end with the same tables however they were interrupted."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import counts as C
from ledgerline.plans import runs as RUNS
from ledgerline.operators.decode import REJECT_QUARANTINE_SQL
from ledgerline.schema import ENVELOPE_SCHEMA
from ledgerline.sources import tables as T
from tests.compare import assert_same


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_runs_resume_and_repeat_change_nothing(spark, small_dir):
    env = T.read_table(spark, small_dir, T.ENVELOPES)
    ro = T.read_table(spark, small_dir, T.RUN_OFFSETS)
    one_shot = RUNS.ingest_runs(spark, env, ro, tempfile.mkdtemp(prefix="runs-a-"))
    root = tempfile.mkdtemp(prefix="runs-b-")
    RUNS.ingest_runs(spark, env, ro, root, until=5)
    resumed = RUNS.ingest_runs(spark, env, ro, root)
    assert _rows(RUNS.run_statistics(resumed)) == _rows(RUNS.run_statistics(one_shot))
    assert _rows(RUNS.counts_by_run(resumed)) == _rows(RUNS.counts_by_run(one_shot))
    before = _rows(RUNS.counts_by_run(resumed)), _rows(RUNS.raw_by_run(resumed)), _rows(RUNS.latest_by_uid(resumed))
    RUNS.ingest_runs(spark, env, ro, root, until=7, repeat=True)
    after = _rows(RUNS.counts_by_run(resumed)), _rows(RUNS.raw_by_run(resumed)), _rows(RUNS.latest_by_uid(resumed))
    assert before == after
    ledger = RUNS.ledger_after_last_run(resumed)
    rebuilt = C.ledger_from_counts(jobs.record_occurrence_counts(spark, small_dir))
    assert _rows(ledger) == _rows(rebuilt)
    raw = RUNS.raw_by_run(resumed).drop("run_id")
    assert _rows(raw) == _rows(jobs.land_raw_records(spark, small_dir))


def test_a_run_writes_no_more_than_it_read(spark, small_dir, scratch_dir):
    env, ro = T.read_table(spark, small_dir, T.ENVELOPES), T.read_table(spark, small_dir, T.RUN_OFFSETS)
    one_shot = RUNS.ingest_runs(spark, env, ro, f"{scratch_dir}/once")
    last = max(one_shot.committed_runs())
    for run_id in range(1, last + 1):  # one at a time, as scheduled
        store = RUNS.ingest_runs(spark, env, ro, f"{scratch_dir}/each", until=run_id)
    for table in (RUNS.run_statistics, RUNS.ledger_by_run, RUNS.latest_by_uid, RUNS.ledger_after_last_run):
        assert _rows(table(store)) == _rows(table(one_shot))
    written = {r.run_id: r["count"] for r in RUNS.counts_by_run(store).groupBy("run_id").count().collect()}
    assert all(written.get(r.run_id, 0) <= r.valid for r in store.stats().collect())
    # Bases were written now and then, not after every run.
    assert 0 < len(store._runs_of("base/latest")) < last
    assert not RUNS.compact(store) or not RUNS.compact(store)


def test_a_retracted_run_leaves_no_trace_until_it_is_read_again(spark, small_dir, odd_dir, scratch_dir):
    for base in (small_dir, odd_dir):
        assert_same(jobs.retract_run(spark, base), base, RUNS.RETRACTED_RUN_SQL)
    env, ro = T.read_table(spark, small_dir, T.ENVELOPES), T.read_table(spark, small_dir, T.RUN_OFFSETS)
    tables = (RUNS.run_statistics, RUNS.counts_by_run, RUNS.ledger_by_run, RUNS.latest_by_uid, RUNS.ledger_after_last_run, RUNS.raw_by_run, RUNS.quarantine_by_run)
    store = RUNS.ingest_runs(spark, env, ro, f"{scratch_dir}/all")
    whole = [_rows(table(store)) for table in tables]
    runs = store.committed_runs()
    for run_id in (runs[len(runs) // 2], runs[-1]):
        other = RUNS.ingest_runs(spark, env, ro.filter(F.col("run_id") != run_id), f"{scratch_dir}/without-{run_id}")
        without = [_rows(table(other)) for table in tables]
        first = _rows(RUNS.retract_run(store, run_id))
        assert [_rows(table(RUNS.RunStore(spark, store.root))) for table in tables] == without != whole
        assert _rows(RUNS.retract_run(RUNS.RunStore(spark, store.root), run_id)) == first
        assert [_rows(table(store)) for table in tables] == without
        store = RUNS.ingest_runs(spark, env, ro, store.root, until=run_id)
        assert [_rows(table(store)) for table in tables] == whole


def test_a_message_read_by_two_runs_counts_in_the_first(spark, scratch_dir):
    envelopes = spark.createDataFrame([(None, b'{"uid":"a"}', "t", 0, o, None, 0) for o in range(6)], ENVELOPE_SCHEMA)
    offsets = spark.createDataFrame([(1, 0, 0, 3), (2, 0, 2, 2), (5, 0, 1, 6)], "run_id bigint, partition int, start_offset bigint, end_offset bigint")
    for until in (1, None):
        store = RUNS.ingest_runs(spark, envelopes, offsets, f"{scratch_dir}/{until}", until)
        store = RUNS.ingest_runs(spark, envelopes, offsets, f"{scratch_dir}/{until}")
        assert {(r.run_id, r.messages, r.ledger_rows) for r in store.stats().collect()} == {(1, 3, 1), (2, 0, 1), (5, 3, 1)}
        assert {tuple(r)[5:] for r in RUNS.ledger_by_run(store).collect()} == {(2, 1, 2), (5, 5, None)}


def _many_runs(spark, runs=60):
    """One message for each run, an hour apart, made up for the test."""
    envelopes = spark.createDataFrame([(None, b'{"uid":"%d"}' % (o % 7), "t", 0, o, None, 0) for o in range(runs)], ENVELOPE_SCHEMA)
    offsets = spark.createDataFrame([(o + 1, 0, o, o + 1) for o in range(runs)], "run_id bigint, partition int, start_offset bigint, end_offset bigint")
    return envelopes.withColumn("timestamp", F.timestamp_seconds(F.col("offset") * 3600)), offsets


def test_catching_up_writes_no_files_for_each_run(spark, scratch_dir):
    store = RUNS.ingest_runs(spark, *_many_runs(spark), f"{scratch_dir}/runs")
    assert store.committed_runs() == list(range(1, 61))
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(store.root) for name in names) < 60


def test_a_store_with_a_folder_for_each_run_is_still_read(spark, small_dir, scratch_dir):
    env, ro = T.read_table(spark, small_dir, T.ENVELOPES), T.read_table(spark, small_dir, T.RUN_OFFSETS)
    store = RUNS.ingest_runs(spark, env, ro, f"{scratch_dir}/new", until=4)
    for table, schema in (("landed", RUNS.LANDED_SCHEMA), ("changes", RUNS.CHANGES_SCHEMA), ("latest", RUNS.LATEST_SCHEMA), ("stats", RUNS.STATS_SCHEMA)):
        store.read(table, schema).write.partitionBy("run_id").parquet(f"{scratch_dir}/old/{'_commits' if table == 'stats' else table}")
    old, new = (RUNS.ingest_runs(spark, env, ro, f"{scratch_dir}/{name}") for name in ("old", "new"))
    for table in (RUNS.run_statistics, RUNS.ledger_by_run, RUNS.latest_by_uid, RUNS.raw_by_run):
        assert _rows(table(old)) == _rows(table(new))


def test_landing_again_adds_nothing(spark, small_dir):
    from ledgerline.sources import landing as LAND

    env = T.read_table(spark, small_dir, T.ENVELOPES)
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "envelopes")
    first_half = env.filter(F.col("offset") % 2 == 0)
    LAND.land_envelopes(spark, first_half, folder)
    LAND.land_envelopes(spark, env, folder)
    LAND.land_envelopes(spark, env, folder)
    landed = LAND.read_landed(spark, folder)
    positions = env.select("topic", "partition", "offset").distinct().count()
    assert landed.count() == positions
    assert landed.select("topic", "partition", "offset").distinct().count() == positions
