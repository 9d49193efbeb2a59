"""Jobs over a topic that holds no message yet."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.sources import tables as T

JOBS = [
    jobs.incremental_ingest_runs, jobs.upsert_latest_by_uid, jobs.cross_run_repeat_breakdown, jobs.occurrence_counts_by_run,
    jobs.merge_unique_by_run, jobs.reject_summary_by_run, jobs.topic_offset_range_scan, jobs.approx_heavy_hitter_records,
    jobs.streaming_land_raw, jobs.streaming_ledger, jobs.streaming_latest_by_uid, jobs.streaming_window_counts,
    jobs.forward_unique_to_topic, jobs.probabilistic_seen_filter,
]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-topic"))
    for name in (T.ENVELOPES, T.RUN_OFFSETS, T.RECORD_VERDICTS):
        T.read_table(spark, small_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_messages_give_no_rows(spark, small_dir, empty_dir, job):
    got = job(spark, empty_dir)
    assert got.collect() == []


def test_learning_without_verdicts_says_so(spark, empty_dir):
    with pytest.raises(ValueError, match="no record has a reviewed verdict"):
        jobs.predict_good_decision(spark, empty_dir)
