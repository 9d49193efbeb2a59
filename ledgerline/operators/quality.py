"""Data quality checks: key conflicts, field profiles, id collisions, balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.decode import DECODED_MESSAGES_SQL
from ledgerline.schema import MAX_CHARS, PAYLOAD_FIELDS, RECORD_COLS

VALUE_FIELDS = RECORD_COLS[1:]


def primary_key_conflicts(unique: DataFrame, key: str = "id") -> DataFrame:
    """Ids held by two or more distinct records, with their number of variants."""
    return (
        unique.groupBy(key)
        .agg(F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") > 1)
    )


def key_conflict_fields(unique: DataFrame) -> DataFrame:
    """For each conflicting id, the fields whose values differ and how many
    distinct values each has (NULL counts as one value).

    Distinct values are counted per (id, field, value) group after unpivoting,
    which keeps every step a plain aggregate; ``count(DISTINCT ...)`` would
    ignore NULLs.
    """
    conflicts = primary_key_conflicts(unique).select("id")
    rows = unique.join(conflicts, on="id", how="left_semi")
    long = rows.select(
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in VALUE_FIELDS])
        ).alias("kv"),
    ).select("id", "kv.field", "kv.value")
    per_value = long.groupBy("id", "field", "value").agg(F.lit(1).alias("_one"))
    return (
        per_value.groupBy("id", "field")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile each record field over messages whose text is one JSON object.

    One aggregate pass computes all counters for all five fields; the result is
    then unpivoted to one row per field.
    """
    decodable = messages.filter(F.col("reason").isNull() | F.col("reason").isin("null_id", "too_long"))
    aggs = []
    for name, col in zip(PAYLOAD_FIELDS, RECORD_COLS):
        c = F.col(col)
        aggs += [
            F.count(c).alias(f"{name}__present"),
            F.count_if(c.isNull()).alias(f"{name}__nulls"),
            F.count_if(c == "").alias(f"{name}__empty"),
            F.count_if(F.char_length(c) > MAX_CHARS).alias(f"{name}__over_limit"),
            F.count_if(c.rlike("[^\\x00-\\x7F]")).alias(f"{name}__non_ascii"),
            F.max(F.char_length(c)).cast("long").alias(f"{name}__max_chars"),
        ]
    wide = decodable.agg(*aggs)
    stats = ("present", "nulls", "empty", "over_limit", "non_ascii", "max_chars")
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("field"), *[F.col(f"{name}__{s}").cast("long").alias(s) for s in stats])
            for name in PAYLOAD_FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def zero_padding_collisions(valid: DataFrame) -> DataFrame:
    """Pairs of all-digit ids that differ as text but name the same number.

    Ids are grouped by their canonical form (leading zeros removed), so only
    ids sharing a number are ever paired, never all pairs of ids.
    """
    ids = valid.select("id").filter(F.col("id").rlike(r"\A[0-9]+\z")).distinct()
    canon = F.regexp_replace("id", "^0+", "")
    ids = ids.withColumn("canonical", F.when(canon == "", F.lit("0")).otherwise(canon))
    multi = ids.groupBy("canonical").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("canonical")
    cand = ids.join(multi, on="canonical", how="left_semi")
    a = cand.select(F.col("canonical"), F.col("id").alias("id_a"))
    b = cand.select(F.col("canonical"), F.col("id").alias("id_b"))
    return a.join(b, on="canonical").filter(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", "canonical")


def stage_reconciliation(messages: DataFrame, counts: DataFrame, fail_unbalanced: bool = True) -> DataFrame:
    """One-row balance check of raw, unique and ledger outputs of a snapshot.

    With ``fail_unbalanced`` the job raises instead of returning a row whose
    ``balanced`` is false.
    """
    msg = messages.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("raw_rows"),
    )
    cnt = counts.agg(
        F.count(F.lit(1)).alias("unique_rows"),
        F.count_if(F.col("occurrences") > 1).alias("ledger_rows"),
        F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).cast("long").alias("surplus"),
    )
    # Both sides are single rows; stack them and take each column's one value.
    out = msg.unionByName(cnt, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("messages", "rejected", "raw_rows", "unique_rows", "ledger_rows", "surplus")]
    )
    balanced = (F.col("raw_rows") == F.col("unique_rows") + F.col("surplus")) & (
        F.col("messages") == F.col("raw_rows") + F.col("rejected")
    )
    if fail_unbalanced:
        balanced = F.when(balanced, F.lit(True)).otherwise(F.raise_error(F.lit("stage tables do not balance")))
    return out.select(
        *[F.col(c).cast("long") for c in ("messages", "rejected", "raw_rows", "unique_rows", "ledger_rows", "surplus")],
        balanced.alias("balanced"),
    )


# Reference SQL (DuckDB dialect) used by the tests; see decode.DECODED_MESSAGES_SQL.
_UNIQUE_CTE = DECODED_MESSAGES_SQL + """,
uniq AS (SELECT DISTINCT id, address1, city, postcode, decision FROM valid)
"""

PRIMARY_KEY_CONFLICTS_SQL = _UNIQUE_CTE + """
SELECT id, count(*) AS variants FROM uniq GROUP BY id HAVING count(*) > 1
"""

KEY_CONFLICT_FIELDS_SQL = _UNIQUE_CTE + """,
conflicted AS (SELECT * FROM uniq WHERE id IN (SELECT id FROM uniq GROUP BY id HAVING count(*) > 1)),
long AS (
  SELECT id, 'address1' AS field, address1 AS value FROM conflicted
  UNION ALL SELECT id, 'city', city FROM conflicted
  UNION ALL SELECT id, 'postcode', postcode FROM conflicted
  UNION ALL SELECT id, 'decision', decision FROM conflicted
)
SELECT id, field, count(*) AS distinct_values
FROM (SELECT DISTINCT id, field, value FROM long) GROUP BY id, field HAVING count(*) > 1
"""

FIELD_PROFILE_SQL = DECODED_MESSAGES_SQL + """,
decodable AS (SELECT * FROM msg WHERE reason IS NULL OR reason IN ('null_id', 'too_long')),
long AS (
  SELECT 'uid' AS field, id AS v FROM decodable
  UNION ALL SELECT 'address1', address1 FROM decodable
  UNION ALL SELECT 'city', city FROM decodable
  UNION ALL SELECT 'postcode', postcode FROM decodable
  UNION ALL SELECT 'decision', decision FROM decodable
)
SELECT field, count(v) AS present, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = '') AS empty, count(*) FILTER (WHERE length(v) > 100) AS over_limit,
       count(*) FILTER (WHERE regexp_matches(v, '[^\x00-\x7F]')) AS non_ascii,
       CAST(max(length(v)) AS BIGINT) AS max_chars
FROM long GROUP BY field
"""

UID_ZERO_PADDING_COLLISIONS_SQL = DECODED_MESSAGES_SQL + """,
ids AS (SELECT DISTINCT id FROM valid WHERE regexp_full_match(id, '[0-9]+')),
canon AS (SELECT id, CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END AS canonical FROM ids)
SELECT a.id AS id_a, b.id AS id_b, a.canonical FROM canon a JOIN canon b ON a.canonical = b.canonical AND a.id < b.id
"""

STAGE_RECONCILIATION_SQL = DECODED_MESSAGES_SQL + """,
counts AS (SELECT count(*) AS n FROM valid GROUP BY id, address1, city, postcode, decision)
SELECT (SELECT count(*) FROM msg) AS messages,
       (SELECT count(*) FROM msg WHERE reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM valid) AS raw_rows,
       (SELECT count(*) FROM counts) AS unique_rows,
       (SELECT count(*) FROM counts WHERE n > 1) AS ledger_rows,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM counts) AS surplus,
       true AS balanced
"""
