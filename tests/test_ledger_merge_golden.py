"""The two ledger merge rules on hand-checked rows, and the guard on the
stored 32-bit count."""

from __future__ import annotations

import pytest

from ledgerline.operators import counts

RECORD = "id string, address1 string, city string, postcode string, decision string"
LEDGER = RECORD + ", dup_count int"

P = ("p", "1 Mill Road", "Leeds", "LS1", "A")
Q = ("q", "2 Mill Road", "Leeds", "LS2", "B")
R = ("r", "3 Mill Road", "Leeds", None, "A")
S = ("s", "4 Mill Road", "Leeds", "LS4", "C")
T = ("t", "5 Mill Road", "Leeds", "LS5", "A")
U = ("u", "6 Mill Road", "Leeds", None, "B")


def _batch(spark):
    rows = [P] * 3 + [R] + [S] * 2 + [T] + [U] * 3
    return spark.createDataFrame(rows, RECORD)


def _stored(spark):
    # r stored with a NULL count (read as 0); q stored but absent from the batch.
    return spark.createDataFrame([(*P, 5), (*Q, 5), (*R, None)], LEDGER)


def _as_dict(df):
    return {r["id"]: r["dup_count"] for r in df.collect()}


def test_accumulate_adds_to_stored_counts(spark):
    got = _as_dict(counts.accumulate_ledger(_batch(spark), _stored(spark)))
    # p: 5 + 3; q: kept at 5; r: NULL read as 0, plus 1; s: 2 - 1; t once: no row; u: 3 - 1.
    assert got == {"p": 8, "q": 5, "r": 1, "s": 1, "u": 2}


def test_recount_keeps_only_whether_stored(spark):
    got = _as_dict(counts.recount_ledger(_batch(spark), _stored(spark)))
    # p: 1 + 2; q: 1 + 0; r: 1 + 0; s: 0 + 1; t: no row; u: 0 + 2.
    assert got == {"p": 3, "q": 1, "r": 1, "s": 1, "u": 2}


def test_count_beyond_the_stored_integer_fails(spark):
    stored = spark.createDataFrame([(*P, 2**31 - 1)], LEDGER)
    batch = spark.createDataFrame([P, P], RECORD)
    with pytest.raises(Exception, match="exceeds the stored integer range"):
        counts.accumulate_ledger(batch, stored).collect()
