"""Envelope reports, record reports, record files and run-by-run results
against independent DuckDB reference SQL."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.operators import decode, envelopes, reports
from ledgerline.plans import runs
from ledgerline.sources import record_files
from tests.compare import assert_same

CASES = [
    ("relanded_envelopes", envelopes.RELANDED_ENVELOPES_SQL),
    ("offset_gaps", envelopes.OFFSET_GAPS_SQL),
    ("redelivery_pairs", envelopes.REDELIVERY_PAIRS_SQL),
    ("late_messages", envelopes.LATE_MESSAGES_SQL),
    ("partition_summary", envelopes.PARTITION_SUMMARY_SQL),
    ("payload_byte_duplicates", envelopes.PAYLOAD_BYTE_DUPLICATES_SQL),
    ("payload_key_inventory", envelopes.PAYLOAD_KEY_INVENTORY_SQL),
    ("first_last_seen", reports.FIRST_LAST_SEEN_SQL),
    ("uid_version_history", reports.UID_VERSION_HISTORY_SQL),
    ("top_duplicated_records", reports.TOP_DUPLICATED_RECORDS_SQL),
    ("dup_count_histogram", reports.DUP_COUNT_HISTOGRAM_SQL),
    ("city_duplicate_rates", reports.CITY_DUPLICATE_RATES_SQL),
    ("duplicate_rate_by_day", reports.DUPLICATE_RATE_BY_DAY_SQL),
    ("hot_uid_report", reports.HOT_UID_REPORT_SQL),
    ("decision_match_report", reports.DECISION_MATCH_REPORT_SQL),
    ("verdict_decision_mismatch", reports.VERDICT_DECISION_MISMATCH_SQL),
    ("record_file_ingest", record_files.RECORD_FILE_INGEST_SQL),
    ("record_file_validation", record_files.RECORD_FILE_VALIDATION_SQL),
    ("incremental_ingest_runs", runs.INCREMENTAL_INGEST_RUNS_SQL),
    ("ledger_by_run", runs.LEDGER_BY_RUN_SQL),
    ("cross_run_repeat_breakdown", runs.CROSS_RUN_REPEAT_BREAKDOWN_SQL),
    ("occurrence_counts_by_run", runs.OCCURRENCE_COUNTS_BY_RUN_SQL),
    ("merge_unique_by_run", runs.MERGE_UNIQUE_BY_RUN_SQL),
    ("upsert_latest_by_uid", runs.UPSERT_LATEST_BY_UID_SQL),
    ("reject_summary_by_run", runs.REJECT_SUMMARY_BY_RUN_SQL),
    ("run_freshness", runs.RUN_FRESHNESS_SQL),
    ("topic_offset_range_scan", runs.TOPIC_OFFSET_RANGE_SCAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)
