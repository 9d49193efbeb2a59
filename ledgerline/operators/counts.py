"""Occurrence counts and everything that follows from them.

The central table is one row per distinct record with its number of valid
messages, ``occurrences``. The unique stage is its record columns and the
duplicate ledger is its rows with more than one occurrence, reporting
``occurrences - 1`` surplus copies. Records are compared on all five fields
exactly; ``groupBy`` treats NULL as equal to NULL, so no join is needed.

One ``groupBy`` computes distinct records, surplus and ledger together, where
the naive ``distinct`` + ``exceptAll`` + ``groupBy`` needs three shuffles.
Partial aggregation on the map side also absorbs hot records: a record that
holds a large share of the feed leaves each map task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.decode import DECODED_MESSAGES_SQL
from ledgerline.schema import MAX_STORED_COUNT, RECORD_COLS

# Surplus copies are generated in chunks of this many rows, so a record with
# billions of copies never becomes one huge array or one huge task.
SURPLUS_CHUNK = 10_000


def occurrence_counts(valid: DataFrame) -> DataFrame:
    """One row per distinct record with ``occurrences`` (number of valid messages)."""
    return valid.groupBy(*RECORD_COLS).agg(F.count(F.lit(1)).alias("occurrences"))


def unique_records(counts: DataFrame) -> DataFrame:
    """The unique stage: one row per distinct record."""
    return counts.select(*RECORD_COLS)


def ledger_from_counts(counts: DataFrame) -> DataFrame:
    """Ledger rows: records seen at least twice, with dup_count = occurrences - 1."""
    return counts.filter(F.col("occurrences") > 1).select(
        *RECORD_COLS, (F.col("occurrences") - 1).cast("long").alias("dup_count")
    )


def surplus_copies(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """The bag of surplus copies: each record ``occurrences - 1`` times.

    Copies are generated in two steps: first one row per chunk of up to
    ``SURPLUS_CHUNK`` copies, spread over ``partitions`` tasks, then each chunk
    is expanded. A record with billions of copies is thus produced by many
    tasks, and no task builds an array larger than one chunk.
    """
    extra = counts.filter(F.col("occurrences") > 1).select(
        *RECORD_COLS, (F.col("occurrences") - 1).alias("_n")
    )
    chunks = extra.select(
        *RECORD_COLS,
        "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / SURPLUS_CHUNK))).alias("_c"),
    )
    # Hash on (record, chunk) so the chunks of one hot record land in many tasks.
    keys = [*RECORD_COLS, "_c"]
    chunks = chunks.repartition(partitions, *keys) if partitions else chunks.repartition(*keys)
    size = F.least(F.lit(SURPLUS_CHUNK).cast("long"), F.col("_n") - F.col("_c") * SURPLUS_CHUNK)
    return chunks.select(
        *RECORD_COLS, F.explode(F.array_repeat(F.lit(1), size.cast("int"))).alias("_one")
    ).select(*RECORD_COLS)


def _stored_ledger_rows(prior: DataFrame) -> DataFrame:
    return prior.select(
        *RECORD_COLS,
        F.lit(0).cast("long").alias("_b"),
        F.lit(1).alias("_stored"),
        F.coalesce(F.col("dup_count").cast("long"), F.lit(0).cast("long")).alias("_d"),
    )


def _merge_frame(valid: DataFrame, prior: DataFrame) -> DataFrame:
    """Per record: b = valid messages in the batch, stored = 1 if the ledger has
    it, d = its stored dup_count (NULL read as 0).

    Batch messages and ledger rows are unioned and aggregated once, which
    matches records with NULL fields correctly and needs a single shuffle.
    """
    batch = valid.select(
        *RECORD_COLS,
        F.lit(1).cast("long").alias("_b"),
        F.lit(0).alias("_stored"),
        F.lit(0).cast("long").alias("_d"),
    )
    return (
        batch.unionByName(_stored_ledger_rows(prior))
        .groupBy(*RECORD_COLS)
        .agg(F.sum("_b").alias("b"), F.max("_stored").alias("stored"), F.sum("_d").alias("d"))
    )


def check_stored_range(df: DataFrame, col: str = "dup_count") -> DataFrame:
    """Fail the job, before anything is written, if a count would not fit the
    stored 32-bit integer column."""
    bad = F.col(col) > MAX_STORED_COUNT
    return df.withColumn(
        col,
        F.when(bad, F.raise_error(F.lit(f"{col} exceeds the stored integer range"))).otherwise(F.col(col)),
    )


def accumulate_ledger(valid: DataFrame, prior: DataFrame) -> DataFrame:
    """Merge a batch into the stored ledger, adding to stored counts.

    A ledger row with dup_count d stands for d + 1 earlier occurrences, so a
    record with b new messages gets d + b if stored, else b - 1. Records whose
    new count is below 1 have no row.
    """
    merged = _merge_frame(valid, prior)
    new = F.when(F.col("stored") == 1, F.col("d") + F.col("b")).otherwise(F.col("b") - 1)
    out = merged.select(*RECORD_COLS, new.cast("long").alias("dup_count")).filter(F.col("dup_count") >= 1)
    return check_stored_range(out)


def recount_ledger(valid: DataFrame, prior: DataFrame) -> DataFrame:
    """Update the ledger by the original job's formula.

    The stored count is dropped and only whether a record was stored is kept:
    new count = (1 if stored) + max(b - 1, 0).
    """
    merged = _merge_frame(valid, prior)
    new = F.col("stored") + F.greatest(F.col("b") - 1, F.lit(0))
    return merged.select(*RECORD_COLS, new.cast("long").alias("dup_count")).filter(F.col("dup_count") >= 1)


def ledger_change_set(prior: DataFrame, merged: DataFrame) -> DataFrame:
    """Changes that turn the stored ledger into the merged one.

    One row per record in either table unless both counts are equal, with
    change 'new', 'increased' or 'removed'. Matching is NULL-safe, done by a
    union and one aggregate rather than a join.
    """
    old = prior.select(
        *RECORD_COLS,
        F.coalesce(F.col("dup_count").cast("long"), F.lit(0).cast("long")).alias("_old"),
        F.lit(None).cast("long").alias("_new"),
    )
    new = merged.select(*RECORD_COLS, F.lit(None).cast("long").alias("_old"), F.col("dup_count").cast("long").alias("_new"))
    both = old.unionByName(new).groupBy(*RECORD_COLS).agg(
        F.max("_old").alias("old_count"), F.max("_new").alias("new_count")
    )
    change = (
        F.when(F.col("old_count").isNull(), "new")
        .when(F.col("new_count").isNull(), "removed")
        .when(F.col("new_count") > F.col("old_count"), "increased")
        .when(F.col("new_count") < F.col("old_count"), "decreased")
    )
    return both.filter(~F.col("old_count").eqNullSafe(F.col("new_count"))).select(
        *RECORD_COLS, "old_count", "new_count", change.alias("change")
    )


# Reference SQL (DuckDB dialect) used by the tests; see decode.DECODED_MESSAGES_SQL.

_COUNTS_CTE = DECODED_MESSAGES_SQL + """,
counts AS (
  SELECT id, address1, city, postcode, decision, count(*) AS occurrences
  FROM valid GROUP BY id, address1, city, postcode, decision
)
"""

RECORD_OCCURRENCE_COUNTS_SQL = _COUNTS_CTE + "SELECT * FROM counts"

STAGE_UNIQUE_RECORDS_SQL = _COUNTS_CTE + "SELECT id, address1, city, postcode, decision FROM counts"

DUPLICATE_LEDGER_REBUILD_SQL = _COUNTS_CTE + """
SELECT id, address1, city, postcode, decision, occurrences - 1 AS dup_count FROM counts WHERE occurrences > 1
"""

SURPLUS_COPIES_SQL = _COUNTS_CTE + """
SELECT id, address1, city, postcode, decision
FROM counts, range(occurrences - 1) AS r(i) WHERE occurrences > 1
"""

_MERGED_CTE = _COUNTS_CTE + """,
merged AS (
  SELECT coalesce(c.id, h.id) AS id, coalesce(c.address1, h.address1) AS address1,
         coalesce(c.city, h.city) AS city, coalesce(c.postcode, h.postcode) AS postcode,
         coalesce(c.decision, h.decision) AS decision,
         coalesce(c.occurrences, 0) AS b, h.id IS NOT NULL AS stored, coalesce(h.dup_count, 0) AS d
  FROM counts c FULL OUTER JOIN ledger_history h
    ON c.id IS NOT DISTINCT FROM h.id AND c.address1 IS NOT DISTINCT FROM h.address1
   AND c.city IS NOT DISTINCT FROM h.city AND c.postcode IS NOT DISTINCT FROM h.postcode
   AND c.decision IS NOT DISTINCT FROM h.decision
),
accumulated AS (
  SELECT id, address1, city, postcode, decision,
         CAST(CASE WHEN stored THEN d + b ELSE b - 1 END AS BIGINT) AS dup_count
  FROM merged WHERE (CASE WHEN stored THEN d + b ELSE b - 1 END) >= 1
)
"""

DUPLICATE_LEDGER_ACCUMULATE_SQL = _MERGED_CTE + "SELECT * FROM accumulated"

DUPLICATE_LEDGER_RECOUNT_SQL = _MERGED_CTE + """
SELECT id, address1, city, postcode, decision,
       CAST((CASE WHEN stored THEN 1 ELSE 0 END) + greatest(b - 1, 0) AS BIGINT) AS dup_count
FROM merged WHERE (CASE WHEN stored THEN 1 ELSE 0 END) + greatest(b - 1, 0) >= 1
"""

LEDGER_CHANGE_SET_SQL = _MERGED_CTE + """
SELECT coalesce(a.id, h.id) AS id, coalesce(a.address1, h.address1) AS address1,
       coalesce(a.city, h.city) AS city, coalesce(a.postcode, h.postcode) AS postcode,
       coalesce(a.decision, h.decision) AS decision,
       CAST(CASE WHEN h.id IS NOT NULL THEN coalesce(h.dup_count, 0) END AS BIGINT) AS old_count,
       a.dup_count AS new_count,
       CASE WHEN h.id IS NULL THEN 'new' WHEN a.id IS NULL THEN 'removed'
            WHEN a.dup_count > coalesce(h.dup_count, 0) THEN 'increased' ELSE 'decreased' END AS change
FROM accumulated a FULL OUTER JOIN ledger_history h
  ON a.id IS NOT DISTINCT FROM h.id AND a.address1 IS NOT DISTINCT FROM h.address1
 AND a.city IS NOT DISTINCT FROM h.city AND a.postcode IS NOT DISTINCT FROM h.postcode
 AND a.decision IS NOT DISTINCT FROM h.decision
WHERE a.dup_count IS DISTINCT FROM (CASE WHEN h.id IS NOT NULL THEN coalesce(h.dup_count, 0) END)
"""
