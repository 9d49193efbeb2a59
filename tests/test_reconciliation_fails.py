"""The balance check stops the job when raw, unique and ledger outputs do
not add up, instead of reporting a false row."""

from __future__ import annotations

import pytest

from ledgerline.operators import quality


def test_unbalanced_tables_fail_the_job(spark):
    messages = spark.createDataFrame(
        [("a", None), ("a", None), ("b", "null_id")], "id string, reason string"
    )
    # Counts that claim one copy too few of record "a".
    counts = spark.createDataFrame([("a", 1)], "id string, occurrences long")
    with pytest.raises(Exception, match="do not balance"):
        quality.stage_reconciliation(messages, counts).collect()
    row = quality.stage_reconciliation(messages, counts, fail_unbalanced=False).first()
    assert row["balanced"] is False


def test_balanced_tables_pass(spark):
    messages = spark.createDataFrame([("a", None), ("a", None), ("b", "null_id")], "id string, reason string")
    counts = spark.createDataFrame([("a", 2)], "id string, occurrences long")
    row = quality.stage_reconciliation(messages, counts).first()
    assert row["balanced"] is True and row["surplus"] == 1 and row["ledger_rows"] == 1
