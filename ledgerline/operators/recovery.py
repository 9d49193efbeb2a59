"""Recover records from rejected messages whose only fault is their form.

Some producers write ``UID`` for ``uid``, or wrap their record in an array.
Such messages are rejected, but what they say is clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.payload import fields_of_any_case, payload_text, too_long
from ledgerline.schema import PAYLOAD_FIELDS, POSITION_COLS, RECORD_COLS
from ledgerline.sources.record_files import object_texts


def recovered_records(rejects: DataFrame) -> DataFrame:
    """Valid records within rejected messages: position, item and the five fields.

    ``item`` is the place of the object in the message's array, 0 for a bare
    object. Objects without a uid or with a field that is too long stay rejected.
    """
    # Only text can hold objects; bytes that are no text would fail to parse.
    readable = rejects.filter("reason not in ('empty', 'encoding')").select(*POSITION_COLS, payload_text(F.col("value")).alias("_text"))
    items = readable.select(*POSITION_COLS, F.posexplode(object_texts(F.col("_text"))).alias("item", "_object")).filter("_object is not null")
    found = items.select(*POSITION_COLS, "item", fields_of_any_case(F.col("_object")).alias("_r"))
    found = found.select(*POSITION_COLS, "item", *[F.col("_r")[p].alias(r) for p, r in zip(PAYLOAD_FIELDS, RECORD_COLS)])
    return found.filter(F.col("id").isNotNull() & ~too_long([F.col(c) for c in RECORD_COLS]))
