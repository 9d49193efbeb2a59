"""Stored tables last, are replaced whole, and never lose messages."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import jobs
from ledgerline.operators.quality import zero_padding_collisions
from ledgerline.plans import runs
from ledgerline.schema import ENVELOPE_SCHEMA, conform
from ledgerline.sources.topic import kafka_batch_options, kafka_stream_options
from ledgerline.storage import current_table, store_folder


def _messages(spark, offsets):
    rows = [(None, f'{{"uid":"{o}"}}'.encode(), "purchases", 0, o, None, 0) for o in offsets]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_seconds("offset"))


def test_rows_are_fitted_to_their_table_or_refused(spark):
    rows = spark.createDataFrame([(7, "x", 1)], "n int, id string, more int")
    assert conform(rows, StructType.fromDDL("id string, n bigint")).collect() == [("x", 7)]
    with pytest.raises(ValueError, match="missing columns .'city'"):
        conform(rows, StructType.fromDDL("id string, city string"))


def test_offsets_are_read_as_asked():
    assert kafka_batch_options("b:9092")["endingOffsets"] == "latest"
    asked = kafka_batch_options("b:9092", "t", {0: (3, 9), 2: (0, 4)})
    assert asked["startingOffsets"] == '{"t": {"0": 3, "2": 0}}' and asked["endingOffsets"] == '{"t": {"0": 9, "2": 4}}'


def test_a_half_written_run_is_not_committed(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/changes/run_id=1")
    os.makedirs(f"{scratch_dir}/_commits/.spark-staging-x/run_id=1")
    os.makedirs(f"{scratch_dir}/_commits/run_id=2")
    assert runs.RunStore(spark, scratch_dir).committed_runs() == [2]


def test_lost_offsets_stop_a_stream_by_default():
    assert kafka_stream_options("b:9092", "t", None, True)["failOnDataLoss"] == "true"


def test_jobs_leave_their_tables_in_the_store(spark, small_dir):
    for job, table in ((jobs.stage_unique_records, "stage2"), (jobs.land_raw_records, "stage1"), (jobs.duplicate_ledger_accumulate, "duplicates")):
        first = job(spark, small_dir).count()
        stored = current_table(spark, f"{store_folder(spark, small_dir)}/{table}")
        assert job(spark, small_dir).count() == first == stored.filter("not recovered" if table == "stage1" else "true").count()


def test_overlapping_snapshots_land_each_message_once(spark, scratch_dir):
    for offsets, rows in ((range(5), 5), (range(4, 9), 9), (range(3), 9)):
        _messages(spark, offsets).write.mode("overwrite").parquet(f"{scratch_dir}/purchase_envelopes.parquet")
        assert jobs.land_raw_records(spark, scratch_dir).count() == rows


def test_a_repeated_lookup_key_leaves_the_old_table(spark, small_dir, scratch_dir):
    shutil.copytree(small_dir, f"{scratch_dir}/data", copy_function=shutil.copyfile)
    os.chmod(f"{scratch_dir}/data", 0o755)
    folder = f"{scratch_dir}/data"
    rows = jobs.enrich_stage3(spark, folder).count()
    spark.createDataFrame([("1", "A", True), ("2", "A", True)], "id string, decision string, isGoodDecision boolean").write.parquet(f"{scratch_dir}/codes")
    os.rename(f"{folder}/decision_codes.parquet", f"{scratch_dir}/old_codes")
    os.rename(f"{scratch_dir}/codes", f"{folder}/decision_codes.parquet")
    with pytest.raises(ValueError, match="repeated key A"):
        jobs.enrich_stage3(spark, folder).count()
    assert current_table(spark, f"{store_folder(spark, folder)}/stage3").count() == rows


def test_only_whole_digit_ids_are_paired(spark):
    ids = spark.createDataFrame([("07\n",), ("7\n",), ("08",), ("8",)], "id string")
    assert {r[0] for r in zero_padding_collisions(ids).collect()} <= {"08", "8"}
