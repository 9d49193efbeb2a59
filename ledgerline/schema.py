"""Record, envelope and stage-table schemas, and column conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five string fields of a purchase record, as producers send them.
PAYLOAD_FIELDS = ("uid", "address1", "city", "postcode", "decision")
# The same fields as stored in the stage tables, where uid is renamed to id.
RECORD_COLS = ("id", "address1", "city", "postcode", "decision")
# Longest text a stage-table column holds, in characters (code points).
MAX_CHARS = 100
# Largest dup_count a stored ledger (32-bit integer column) can hold.
MAX_STORED_COUNT = 2**31 - 1

PAYLOAD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PAYLOAD_FIELDS])

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)
# Columns that identify one message on the topic.
POSITION_COLS = ("topic", "partition", "offset")

STAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_COLS])
LEDGER_SCHEMA = T.StructType(STAGE_SCHEMA.fields + [T.StructField("dup_count", T.LongType())])
ENRICHED_SCHEMA = T.StructType(STAGE_SCHEMA.fields + [T.StructField("isGoodDecision", T.BooleanType())])
REJECT_SCHEMA = T.StructType([ENVELOPE_SCHEMA[c] for c in (*POSITION_COLS, "timestamp")] + [T.StructField("reason", T.StringType()), ENVELOPE_SCHEMA["value"]])


def record_cols() -> list:
    """The record columns as Column objects, in table order."""
    return [F.col(c) for c in RECORD_COLS]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to match a target table schema; others are left out.

    Missing columns are an error rather than silently filled, so a job that
    would write the wrong shape fails before it writes.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"cannot conform: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
