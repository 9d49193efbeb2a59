"""Queries whose result is an estimate, a model or needs Unicode rules that
SQL lacks: checked against exact counts, brute force in Python, held-out
labels and decode round trips."""

from __future__ import annotations

import json
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.schema import RECORD_COLS

DIRS = ["small_dir", "odd_dir"]


def _valid(spark, base, keep=("timestamp",)):
    return jobs._valid(spark, base, keep=keep)


@pytest.mark.parametrize("where", DIRS)
def test_approx_distinct_records_by_day_within_five_percent(spark, where, request):
    base = request.getfixturevalue(where)
    got = {r["day"]: r["approx_distinct_records"] for r in jobs.approx_distinct_records_by_day(spark, base).collect()}
    exact = {r["day"]: r["distinct_records"] for r in jobs.duplicate_rate_by_day(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("where", DIRS)
def test_approx_distinct_uids_by_city_within_five_percent(spark, where, request):
    base = request.getfixturevalue(where)
    got = {r["city"]: r["approx_ids"] for r in jobs.approx_distinct_uids_by_city(spark, base).collect()}
    valid = _valid(spark, base, keep=())
    exact = {r["city"]: r["n"] for r in valid.groupBy("city").agg(F.countDistinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n, (city, got[city], n)


@pytest.mark.parametrize("where", DIRS)
def test_heavy_hitters_bounds(spark, where, request):
    base = request.getfixturevalue(where)
    got = {tuple(r[c] for c in RECORD_COLS): r["est_messages"] for r in jobs.approx_heavy_hitter_records(spark, base).collect()}
    counts = {tuple(r[c] for c in RECORD_COLS): r["occurrences"] for r in jobs.record_occurrence_counts(spark, base).collect()}
    total = sum(counts.values())
    for rec, m in counts.items():
        if m >= total / 1000:
            assert rec in got, rec
        if m < 0.9 * total / 1000:
            assert rec not in got, rec
    for rec, est in got.items():
        assert abs(est - counts[rec]) <= 0.1 * counts[rec]


def test_connected_components_long_chain(spark):
    from ledgerline.plans.components import connected_components

    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)], "src string, dst string")
    labels = {r["vertex"]: r["label"] for r in connected_components(edges).collect()}
    assert len(labels) == 61 and set(labels.values()) == {"v000"}


@pytest.mark.parametrize("where", DIRS)
def test_predict_good_decision_held_out_accuracy(spark, where, request):
    base = request.getfixturevalue(where)
    out = jobs.predict_good_decision(spark, base)
    unique = jobs.stage_unique_records(spark, base)
    assert out.count() == unique.count()
    bad = out.filter((F.col("p_good") < 0) | (F.col("p_good") > 1) | (F.col("predicted") != (F.col("p_good") >= 0.5)))
    assert bad.count() == 0
    verdicts = spark.read.parquet(f"{base}/record_verdicts.parquet").filter(F.col("isGoodDecision").isNotNull())
    held = out.join(verdicts.select("id", "isGoodDecision"), "id").filter(F.col("id").endswith("7"))
    n = held.count()
    acc = held.filter(F.col("predicted") == F.col("isGoodDecision")).count() / max(n, 1)
    assert acc >= (0.8 if n >= 1000 else 0.7), (n, acc)


@pytest.mark.parametrize("where", DIRS)
def test_forward_unique_to_topic_round_trip(spark, where, request):
    base = request.getfixturevalue(where)
    rows = jobs.forward_unique_to_topic(spark, base).collect()
    unique = Counter(tuple(r) for r in jobs.stage_unique_records(spark, base).collect())
    assert Counter(tuple(r[c] for c in RECORD_COLS) for r in rows) == unique
    keys = ["uid", "address1", "city", "postcode", "decision"]
    for r in rows:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(obj) == keys
        assert tuple(obj[k] for k in keys) == tuple(r[c] for c in RECORD_COLS)


@pytest.mark.parametrize("where", DIRS)
def test_probabilistic_seen_filter_keeps_each_record_at_most_once(spark, where, request):
    base = request.getfixturevalue(where)
    kept = jobs.probabilistic_seen_filter(spark, base)
    records = Counter(tuple(r[c] for c in RECORD_COLS) for r in kept.collect())
    unique = Counter(tuple(r) for r in jobs.stage_unique_records(spark, base).collect())
    assert all(n == 1 for n in records.values())
    assert set(records) <= set(unique)
    # The filter is sized for one wrongly dropped record in ten thousand.
    assert len(records) >= 0.999 * len(unique)


def test_bloom_filter_never_misses_and_rarely_errs():
    import numpy as np

    from ledgerline.streaming import seen_filter as SEEN

    rng = np.random.default_rng(7)
    held = rng.integers(-(2**63), 2**63 - 1, size=5000, dtype=np.int64)
    others = rng.integers(-(2**63), 2**63 - 1, size=5000, dtype=np.int64)
    bits, k = 1 << 16, 5
    array = np.zeros(bits // 8, dtype=np.uint8)
    SEEN.add(array, held, bits, k)
    assert SEEN.contains(array, held, bits, k).all()
    assert SEEN.contains(array, others, bits, k).mean() < 0.02


def test_a_filter_in_several_shards_fails_once_it_is_full(spark, small_dir, scratch_dir):
    from ledgerline.streaming import seen_filter as SEEN

    envelopes = jobs._envelopes(spark, small_dir)
    unique = jobs.stage_unique_records(spark, small_dir).count()
    store = SEEN.SeenStore(spark, f"{scratch_dir}/enough", unique, shard_bits=1 << 10)
    assert store.shards > 3
    SEEN.process_seen_batch(store, envelopes, 0)
    SEEN.process_seen_batch(store, envelopes, 1)
    assert store.kept().filter("batch_id = 0").count() == unique
    assert store.kept().filter("batch_id = 1").count() == 0
    with pytest.raises(ValueError, match="full"):
        SEEN.process_seen_batch(SEEN.SeenStore(spark, f"{scratch_dir}/small", unique // 2), envelopes, 0)
