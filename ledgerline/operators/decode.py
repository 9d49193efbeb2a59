"""Decode topic envelopes into records and rejects.

``decode_messages`` is the one place where payload rules live; every other
job starts from its output. It keeps one row per message position
(topic, partition, offset): a position landed twice is equal in every
column, so one copy is kept before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.payload import (
    is_empty,
    is_utf8,
    parse_single_object,
    payload_text,
    too_long,
)
from ledgerline.operators.membership import with_maybe
from ledgerline.schema import PAYLOAD_FIELDS, POSITION_COLS, RECORD_COLS


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message position; re-landed copies of a position are dropped.

    Copies of a position are equal in every column, so which one survives does
    not matter. The aggregate runs partially on the map side, so only one row
    per position and map task is shuffled.
    """
    return envelopes.dropDuplicates(list(POSITION_COLS))


def lone_and_repeated(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages whose position surely occurs once, and the others, which may have copies.

    Only a hash of each position is shuffled, so what follows need not shuffle
    the wide rows of most messages. ``messages`` is read more than once and must not change.
    """
    rows = messages.withColumn("_at", F.xxhash64(*POSITION_COLS))
    repeated = rows.groupBy("_at").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    marked = with_maybe(rows, "_at", repeated).drop("_at")
    return marked.filter("not maybe").drop("maybe"), marked.filter("maybe").drop("maybe")


def decode_columns(envelopes: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Decode each envelope row (no de-duplication).

    Output: topic, partition, offset, the ``keep`` envelope columns, the five
    record columns (id, address1, city, postcode, decision) and ``reason``,
    which is NULL for a valid record and otherwise one of empty, encoding,
    malformed, null_id, too_long (the first that applies).
    """
    value = F.col("value")
    text = payload_text(value)
    base = envelopes.select(
        *POSITION_COLS,
        *keep,
        is_empty(value).alias("_empty"),
        F.when(~is_empty(value), is_utf8(text)).alias("_utf8"),
        text.alias("_text"),
    )
    parsed = base.withColumn(
        "_obj", F.when(~F.col("_empty") & F.col("_utf8"), parse_single_object(F.col("_text")))
    )
    fields = [F.col("_obj")[p].alias(r) for p, r in zip(PAYLOAD_FIELDS, RECORD_COLS)]
    # Conditions on a generated column stay behind it; before it, each of them would parse again.
    once = parsed.select(*POSITION_COLS, *keep, "_empty", "_utf8", F.explode(F.array("_obj")).alias("_obj"))
    decoded = once.select("*", *fields)
    reason = (
        F.when(F.col("_empty"), "empty")
        .when(~F.col("_utf8"), "encoding")
        .when(F.col("_obj").isNull(), "malformed")
        .when(F.col("id").isNull(), "null_id")
        .when(too_long([F.col(c) for c in RECORD_COLS]), "too_long")
    )
    return decoded.select(*POSITION_COLS, *keep, *RECORD_COLS, reason.alias("reason"))


def decode_messages(envelopes: DataFrame, keep=("timestamp",)) -> DataFrame:
    """One decoded row per distinct message position (see ``decode_columns``)."""
    return distinct_messages(decode_columns(envelopes, keep))


def valid_records(messages: DataFrame) -> DataFrame:
    """Valid decoded messages only (reason IS NULL)."""
    return messages.filter(F.col("reason").isNull())


def payload_key_inventory(envelopes: DataFrame) -> DataFrame:
    """Top-level JSON keys of messages holding one JSON object, with how many
    messages carry each key as a string, number, null or other value."""
    msgs = distinct_messages(envelopes.select(*POSITION_COLS, "value"))
    text = payload_text(F.col("value"))
    ok = ~is_empty(F.col("value")) & is_utf8(text)
    objs = msgs.select(F.when(ok, text).alias("_t")).filter(F.col("_t").isNotNull())
    objs = objs.filter(parse_single_object(F.col("_t")).isNotNull())
    entries = objs.select(
        F.explode(F.try_variant_get(F.try_parse_json("_t"), "$", "map<string,variant>")).alias("key_name", "_val")
    )
    kind = F.schema_of_variant("_val")
    number = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(kind == "STRING").alias("strings"),
        F.count_if(number).alias("numbers"),
        F.count_if(kind == "VOID").alias("nulls"),
        F.count_if((kind != "STRING") & ~number & (kind != "VOID")).alias("others"),
    )


def rejected_messages(envelopes: DataFrame) -> DataFrame:
    """Rejected messages with their reason and the original bytes unchanged."""
    # Copies of a position are equal, so the few rejects can be picked before the shuffle.
    rejects = decode_columns(envelopes, keep=("timestamp", "value")).filter(F.col("reason").isNotNull())
    return distinct_messages(rejects.select(*POSITION_COLS, "timestamp", "reason", "value"))


def reject_audit_sample(rejects: DataFrame, per_reason: int = 5) -> DataFrame:
    """The first ``per_reason`` rejected messages of each reason by
    (partition, offset), numbered from 1.

    The filter on the row number lets Spark insert a per-task group limit
    before the shuffle, so each task ships at most ``per_reason`` rows per
    reason, however many rejects one reason holds.
    """
    w = Window.partitionBy("reason").orderBy("partition", "offset", "topic")
    return (
        rejects.withColumn("pick", F.row_number().over(w))
        .filter(F.col("pick") <= per_reason)
        .select("reason", F.col("pick").cast("int"), "topic", "partition", "offset", "value")
    )


# Reference SQL (DuckDB dialect) for the decoding rules, written independently
# of the Spark code above and used by the tests to check it. It defines the
# common table expressions ``msg`` (one decoded row per distinct message, with
# timestamp and value) and ``valid`` (its valid rows); query checks append
# their own expressions and final SELECT to it.
DECODED_MESSAGES_SQL = """
WITH env AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM purchase_envelopes
),
txt AS (
  SELECT *, (value IS NULL OR octet_length(value) = 0) AS is_empty,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS s
  FROM env
),
obj AS (
  SELECT *, (s IS NOT NULL AND coalesce(json_valid(s), false) AND try(json_type(s)) = 'OBJECT') AS is_obj
  FROM txt
),
fields AS (
  SELECT topic, "partition", "offset", "timestamp", value, is_empty, s, is_obj,
         CASE WHEN is_obj THEN try(json_extract_string(s, '$.uid')) END AS id,
         CASE WHEN is_obj THEN try(json_extract_string(s, '$.address1')) END AS address1,
         CASE WHEN is_obj THEN try(json_extract_string(s, '$.city')) END AS city,
         CASE WHEN is_obj THEN try(json_extract_string(s, '$.postcode')) END AS postcode,
         CASE WHEN is_obj THEN try(json_extract_string(s, '$.decision')) END AS decision
  FROM obj
),
msg AS (
  SELECT topic, "partition", "offset", "timestamp", value, id, address1, city, postcode, decision,
         CASE WHEN is_empty THEN 'empty'
              WHEN s IS NULL THEN 'encoding'
              WHEN NOT is_obj THEN 'malformed'
              WHEN id IS NULL THEN 'null_id'
              WHEN greatest(coalesce(length(id), 0), coalesce(length(address1), 0), coalesce(length(city), 0),
                            coalesce(length(postcode), 0), coalesce(length(decision), 0)) > 100 THEN 'too_long'
         END AS reason
  FROM fields
),
valid AS (
  SELECT * FROM msg WHERE reason IS NULL
)
"""

DECODE_PAYLOADS_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", id, address1, city, postcode, decision, reason FROM msg
"""

LAND_RAW_RECORDS_SQL = DECODED_MESSAGES_SQL + """
SELECT id, address1, city, postcode, decision FROM valid
"""

REJECT_QUARANTINE_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", "timestamp", reason, value FROM msg WHERE reason IS NOT NULL
"""

REJECT_AUDIT_SAMPLE_SQL = DECODED_MESSAGES_SQL + """
SELECT reason, CAST(pick AS INTEGER) AS pick, topic, "partition", "offset", value
FROM (SELECT *, row_number() OVER (PARTITION BY reason ORDER BY "partition", "offset", topic) AS pick
      FROM msg WHERE reason IS NOT NULL)
WHERE pick <= 5
"""
