"""Publishing record files: each message decodes, by the landing rules, back
to the fields of the element it was made from."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.decode import decode_columns
from ledgerline.schema import RECORD_COLS
from ledgerline.sources import record_files as RF
from ledgerline.sources import tables as T


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_published_messages_decode_to_their_elements(spark, where, request):
    base = request.getfixturevalue(where)
    messages = jobs.record_file_publish(spark, base)
    assert messages.filter(F.col("key").isNotNull()).count() == 0
    envelopes = messages.select(
        F.col("key"),
        F.col("value"),
        F.lit("purchases").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "file_name",
        "item",
    )
    decoded = decode_columns(envelopes, keep=("file_name", "item"))
    assert decoded.filter(F.col("reason").isin("empty", "encoding", "malformed")).count() == 0
    elements = RF.object_elements(T.read_table(spark, base, T.RECORD_FILES))
    got = Counter(tuple(r) for r in decoded.select("file_name", "item", *RECORD_COLS).collect())
    want = Counter(tuple(r) for r in elements.select("file_name", "item", *RECORD_COLS).collect())
    assert got == want
