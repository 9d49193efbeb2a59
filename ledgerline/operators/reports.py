"""Reports over valid records and the occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.decode import DECODED_MESSAGES_SQL
from ledgerline.schema import RECORD_COLS


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def first_last_seen(valid: DataFrame) -> DataFrame:
    """Per distinct record: earliest and latest producer time and message count."""
    return valid.groupBy(*RECORD_COLS).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
    )


def uid_version_history(seen: DataFrame) -> DataFrame:
    """Versions of ids held by several distinct records, in order of first
    appearance; ties share a version. An id has only a handful of versions, so
    the window per id stays small."""
    w_id = Window.partitionBy("id")
    w_order = Window.partitionBy("id").orderBy("first_seen")
    return (
        seen.withColumn("_records", F.count(F.lit(1)).over(w_id))
        .filter(F.col("_records") > 1)
        .withColumn("version", F.rank().over(w_order).cast("int"))
        .drop("_records")
    )


def top_duplicated_records(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Records with the k largest dup_counts, ties at the cut included.

    The cut is the k-th largest count, found with a distributed top-k. Ranks
    come from a histogram of counts at or above the cut, which has one row per
    distinct count value, so no window spans the whole ledger.
    """
    top = ledger.select("dup_count").orderBy(F.col("dup_count").desc()).limit(k).collect()
    if not top:
        return ledger.select(*RECORD_COLS, "dup_count", F.lit(None).cast("int").alias("rank")).limit(0)
    cut = min(r["dup_count"] for r in top)
    kept = ledger.filter(F.col("dup_count") >= cut)
    hist = kept.groupBy("dup_count").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("dup_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "dup_count", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return kept.join(ranks, on="dup_count").select(*RECORD_COLS, "dup_count", "rank")


def dup_count_histogram(ledger: DataFrame) -> DataFrame:
    """Number of ledger records per dup_count value."""
    return ledger.groupBy("dup_count").agg(F.count(F.lit(1)).alias("records"))


def city_duplicate_rates(counts: DataFrame) -> DataFrame:
    """Per city: valid messages, distinct records, surplus and surplus rate.

    Computed from the occurrence counts, so each record is already one row.
    """
    g = counts.groupBy("city").agg(
        F.sum("occurrences").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("distinct_records"),
    )
    return g.select(
        "city",
        "messages",
        "distinct_records",
        (F.col("messages") - F.col("distinct_records")).alias("surplus"),
        ((F.col("messages") - F.col("distinct_records")) / F.col("messages")).cast("double").alias("surplus_rate"),
    )


def duplicate_rate_by_day(valid: DataFrame) -> DataFrame:
    """Per UTC day: valid messages, distinct records, surplus and new records
    (records whose earliest message falls on that day)."""
    v = valid.withColumn("day", utc_day(F.col("timestamp")))
    per_day_record = v.groupBy("day", *RECORD_COLS).agg(F.count(F.lit(1)).alias("_n"))
    daily = per_day_record.groupBy("day").agg(
        F.sum("_n").cast("long").alias("messages"), F.count(F.lit(1)).alias("distinct_records")
    )
    firsts = valid.groupBy(*RECORD_COLS).agg(F.min("timestamp").alias("_first"))
    new = firsts.groupBy(utc_day(F.col("_first")).alias("day")).agg(F.count(F.lit(1)).alias("new_records"))
    both = daily.unionByName(new, allowMissingColumns=True).groupBy("day").agg(
        F.max("messages").alias("messages"),
        F.max("distinct_records").alias("distinct_records"),
        F.coalesce(F.max("new_records"), F.lit(0)).cast("long").alias("new_records"),
    )
    return both.filter(F.col("messages").isNotNull()).select(
        "day",
        "messages",
        "distinct_records",
        (F.col("messages") - F.col("distinct_records")).alias("surplus"),
        "new_records",
    )


def hot_uid_report(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids whose valid messages are at least ``share`` of all valid messages,
    with their share and number of distinct records (versions)."""
    total = counts.agg(F.sum("occurrences")).scalar()
    per_id = counts.groupBy("id").agg(
        F.sum("occurrences").cast("long").alias("messages"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.filter(F.col("messages") >= total * F.lit(share)).select(
        "id", "messages", (F.col("messages") / total).cast("double").alias("share"), "versions"
    )


def decision_match_report(unique: DataFrame, codes: DataFrame) -> DataFrame:
    """Per decision value of the distinct records: record count, whether the
    code lookup knows it and its flag. ``codes`` must be unique on decision."""
    per_code = unique.groupBy("decision").agg(F.count(F.lit(1)).alias("records"))
    lookup = codes.filter(F.col("decision").isNotNull()).select("decision", "isGoodDecision", F.lit(True).alias("_m"))
    return per_code.join(lookup, on="decision", how="left").select(
        "decision", "records", F.coalesce(F.col("_m"), F.lit(False)).alias("matched"), "isGoodDecision"
    )


def verdict_decision_mismatch(unique: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Distinct records whose verdict row (by id) names a different decision."""
    v = verdicts.select("id", F.col("decision").alias("verdict_decision"), "isGoodDecision")
    return (
        unique.join(v, on="id")
        .filter(~F.col("decision").eqNullSafe(F.col("verdict_decision")))
        .select(*RECORD_COLS, "verdict_decision", "isGoodDecision")
    )


# Reference SQL (DuckDB dialect) used by the tests; see decode.DECODED_MESSAGES_SQL.
_COUNTS_CTE = DECODED_MESSAGES_SQL + """,
counts AS (
  SELECT id, address1, city, postcode, decision, count(*) AS occurrences,
         min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM valid GROUP BY id, address1, city, postcode, decision
),
ledger AS (
  SELECT id, address1, city, postcode, decision, occurrences - 1 AS dup_count FROM counts WHERE occurrences > 1
)
"""

FIRST_LAST_SEEN_SQL = _COUNTS_CTE + """
SELECT id, address1, city, postcode, decision, first_seen, last_seen, occurrences AS messages FROM counts
"""

UID_VERSION_HISTORY_SQL = _COUNTS_CTE + """
SELECT id, address1, city, postcode, decision, first_seen, last_seen, occurrences AS messages,
       CAST(rank() OVER (PARTITION BY id ORDER BY first_seen) AS INTEGER) AS version
FROM counts WHERE id IN (SELECT id FROM counts GROUP BY id HAVING count(*) > 1)
"""

TOP_DUPLICATED_RECORDS_SQL = _COUNTS_CTE + """,
cut AS (SELECT min(dup_count) AS c FROM (SELECT dup_count FROM ledger ORDER BY dup_count DESC LIMIT 20))
SELECT id, address1, city, postcode, decision, dup_count,
       CAST(rank() OVER (ORDER BY dup_count DESC) AS INTEGER) AS rank
FROM ledger WHERE dup_count >= (SELECT c FROM cut)
"""

DUP_COUNT_HISTOGRAM_SQL = _COUNTS_CTE + """
SELECT dup_count, count(*) AS records FROM ledger GROUP BY dup_count
"""

CITY_DUPLICATE_RATES_SQL = _COUNTS_CTE + """
SELECT city, sum(occurrences) AS messages, count(*) AS distinct_records,
       sum(occurrences) - count(*) AS surplus,
       CAST(sum(occurrences) - count(*) AS DOUBLE) / sum(occurrences) AS surplus_rate
FROM counts GROUP BY city
"""

DUPLICATE_RATE_BY_DAY_SQL = _COUNTS_CTE + """,
daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages,
         count(DISTINCT (id, address1, city, postcode, decision)) AS distinct_records
  FROM valid GROUP BY 1
),
fresh AS (SELECT CAST(timezone('UTC', first_seen) AS DATE) AS day, count(*) AS new_records FROM counts GROUP BY 1)
SELECT d.day, d.messages, d.distinct_records, d.messages - d.distinct_records AS surplus,
       coalesce(f.new_records, 0) AS new_records
FROM daily d LEFT JOIN fresh f ON d.day = f.day
"""

HOT_UID_REPORT_SQL = _COUNTS_CTE + """
SELECT id, sum(occurrences) AS messages,
       CAST(sum(occurrences) AS DOUBLE) / (SELECT count(*) FROM valid) AS share, count(*) AS versions
FROM counts GROUP BY id HAVING sum(occurrences) >= (SELECT count(*) FROM valid) / 100.0
"""

DECISION_MATCH_REPORT_SQL = _COUNTS_CTE + """
SELECT c.decision, count(*) AS records, bool_or(d.decision IS NOT NULL) AS matched,
       any_value(d.isGoodDecision) AS isGoodDecision
FROM counts c LEFT JOIN decision_codes d ON c.decision = d.decision
GROUP BY c.decision
"""

VERDICT_DECISION_MISMATCH_SQL = _COUNTS_CTE + """
SELECT c.id, c.address1, c.city, c.postcode, c.decision, v.decision AS verdict_decision, v.isGoodDecision
FROM counts c JOIN record_verdicts v ON c.id = v.id
WHERE c.decision IS DISTINCT FROM v.decision
"""
