"""Reports on the topic envelopes themselves: positions, offsets, bytes, times.

A Kafka partition can hold far more messages than one task should sort, so
nothing here runs a window over a whole partition. Offset gaps come from
anti-joins on neighbouring offsets, predecessors from equi-joins, and running
maxima from a two-level scan over fixed offset blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.decode import DECODED_MESSAGES_SQL
from ledgerline.schema import ENVELOPE_COLS, POSITION_COLS

PART_COLS = ("topic", "partition")
# Offsets per block in block-wise scans; a block is the most one task sorts.
OFFSET_BLOCK = 1 << 16


def relanded_envelopes(envelopes: DataFrame) -> DataFrame:
    """Positions stored on two or more rows, and whether the copies agree.

    Copies agree on a column when it is NULL on every copy, or non-NULL on
    every copy with one value (min = max), so the check is a plain partial
    aggregate rather than a distinct count.
    """
    others = [c for c in ENVELOPE_COLS if c not in POSITION_COLS]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in others:
        aggs += [F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    g = envelopes.groupBy(*POSITION_COLS).agg(*aggs).filter(F.col("copies") > 1)
    agree = [
        (F.col(f"_n_{c}") == 0) | ((F.col(f"_n_{c}") == F.col("copies")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}")))
        for c in others
    ]
    all_equal = agree[0]
    for a in agree[1:]:
        all_equal = all_equal & a
    return g.select(*POSITION_COLS, F.col("copies").cast("long"), all_equal.alias("all_equal"))


def positions(envelopes: DataFrame) -> DataFrame:
    """Distinct (topic, partition, offset) positions."""
    return envelopes.select(*POSITION_COLS).distinct()


def offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's offset range.

    A gap starts at o + 1 for a present o whose successor is absent (and is
    not the last offset) and ends at o - 1 for a present o whose predecessor
    is absent (and is not the first). Starts and ends are found by anti-joins
    on the offset, and only these boundaries, few compared with the messages,
    are sorted to pair each start with its end.
    """
    pos = positions(envelopes)
    bounds = pos.groupBy(*PART_COLS).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    nxt = pos.select(*PART_COLS, (F.col("offset") + 1).alias("offset"))
    prv = pos.select(*PART_COLS, (F.col("offset") - 1).alias("offset"))
    starts = nxt.join(pos, on=list(POSITION_COLS), how="left_anti").join(bounds, on=list(PART_COLS))
    starts = starts.filter(F.col("offset") <= F.col("_hi")).select(*PART_COLS, F.col("offset").alias("gap_start"))
    ends = prv.join(pos, on=list(POSITION_COLS), how="left_anti").join(bounds, on=list(PART_COLS))
    ends = ends.filter(F.col("offset") >= F.col("_lo")).select(*PART_COLS, F.col("offset").alias("gap_end"))
    w_s = Window.partitionBy(*PART_COLS).orderBy("gap_start")
    w_e = Window.partitionBy(*PART_COLS).orderBy("gap_end")
    s = starts.withColumn("_k", F.row_number().over(w_s))
    e = ends.withColumn("_k", F.row_number().over(w_e))
    return s.join(e, on=[*PART_COLS, "_k"]).select(
        *PART_COLS, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing")
    )


def predecessors(envelopes: DataFrame) -> DataFrame:
    """Each position with the greatest smaller offset present in its partition.

    Usually that is offset - 1; after a gap it is the offset before the gap.
    Both cases are equi-joins, so no partition is ever sorted as a whole.
    """
    pos = positions(envelopes)
    direct = (
        pos.select(*PART_COLS, "offset", (F.col("offset") - 1).alias("previous_offset"))
        .join(
            pos.select(*PART_COLS, F.col("offset").alias("previous_offset")),
            on=[*PART_COLS, "previous_offset"],
            how="left_semi",
        )
    )
    after_gap = offset_gaps(envelopes).select(
        *PART_COLS, (F.col("gap_end") + 1).alias("offset"), (F.col("gap_start") - 1).alias("previous_offset")
    )
    return direct.unionByName(after_gap)


def redelivery_pairs(envelopes: DataFrame) -> DataFrame:
    """Messages whose value bytes equal their predecessor's (producer retries)."""
    values = envelopes.dropDuplicates(list(POSITION_COLS)).filter(F.col("value").isNotNull()).select(
        *POSITION_COLS, "value"
    )
    prev_values = values.select(*PART_COLS, F.col("offset").alias("previous_offset"), F.col("value").alias("_pv"))
    pairs = predecessors(envelopes).join(values, on=list(POSITION_COLS)).join(
        prev_values, on=[*PART_COLS, "previous_offset"]
    )
    return pairs.filter(F.col("value") == F.col("_pv")).select(*POSITION_COLS, "previous_offset")


def prior_max_timestamp(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Adds ``prior_max``: the largest timestamp among earlier offsets of the
    same partition (NULL for the first message).

    Two-level scan: the running maximum inside each block of ``block`` offsets,
    combined with the maximum of all earlier blocks, which comes from a small
    per-block aggregate. No task sorts more than one block.
    """
    m = messages.withColumn("_blk", F.floor(F.col("offset") / block))
    per_block = m.groupBy(*PART_COLS, "_blk").agg(F.max("timestamp").alias("_bmax"))
    w_blocks = Window.partitionBy(*PART_COLS).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_block.select(*PART_COLS, "_blk", F.max("_bmax").over(w_blocks).alias("_before"))
    w_in = Window.partitionBy(*PART_COLS, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_within", F.max("timestamp").over(w_in))
    m = m.join(earlier, on=[*PART_COLS, "_blk"], how="left")
    return m.withColumn("prior_max", F.greatest("_before", "_within")).drop("_blk", "_before", "_within")


def late_messages(envelopes: DataFrame, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Messages whose timestamp lies more than ``threshold_us`` behind the
    latest timestamp of earlier offsets in their partition."""
    msgs = envelopes.dropDuplicates(list(POSITION_COLS)).select(*POSITION_COLS, "timestamp")
    scanned = prior_max_timestamp(msgs)
    lateness = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return scanned.select(*POSITION_COLS, "timestamp", lateness.alias("lateness_us")).filter(
        F.col("lateness_us") > threshold_us
    )


def partition_summary(envelopes: DataFrame, messages: DataFrame) -> DataFrame:
    """Per partition: stored rows, distinct messages, offset and time range, valid messages.

    ``messages`` is the decoded, de-duplicated message table. The two sides are
    stacked and aggregated once instead of joined.
    """
    stored = envelopes.groupBy(*PART_COLS).agg(F.count(F.lit(1)).alias("rows"))
    msg = messages.groupBy(*PART_COLS).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
    cols = ["rows", "messages", "first_offset", "last_offset", "min_timestamp", "max_timestamp", "valid"]
    out = stored.unionByName(msg, allowMissingColumns=True).groupBy(*PART_COLS).agg(*[F.max(c).alias(c) for c in cols])
    return out.select(
        *PART_COLS,
        F.col("rows").cast("long"),
        F.col("messages").cast("long"),
        "first_offset",
        "last_offset",
        "min_timestamp",
        "max_timestamp",
        F.col("valid").cast("long"),
    )


def payload_byte_duplicates(envelopes: DataFrame) -> DataFrame:
    """Non-NULL payloads carried byte for byte by two or more distinct messages.

    Counted per (value, partition) first, so a payload resent thousands of
    times collapses in the map-side partial aggregate.
    """
    msgs = envelopes.dropDuplicates(list(POSITION_COLS)).filter(F.col("value").isNotNull())
    per_part = msgs.groupBy("value", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_part.groupBy("value")
        .agg(F.sum("_n").cast("long").alias("messages"), F.count(F.lit(1)).cast("long").alias("partitions"))
        .filter(F.col("messages") > 1)
    )


def payload_size_quantiles(envelopes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per partition: messages with a value, and approximate p50/p90/p99 of
    the value size in bytes (rank error about 1 / ``accuracy``)."""
    sizes = envelopes.filter(F.col("value").isNotNull()).select(*POSITION_COLS, F.length("value").alias("_size"))
    msgs = sizes.dropDuplicates(list(POSITION_COLS))
    q = F.percentile_approx("_size", [0.5, 0.9, 0.99], accuracy)
    g = msgs.groupBy(*PART_COLS).agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return g.select(
        *PART_COLS,
        F.col("messages").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# Reference SQL (DuckDB dialect) used by the tests. Whole-partition windows
# are fine for a single-node check on small data.
_DISTINCT_ENV = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM purchase_envelopes)
"""

RELANDED_ENVELOPES_SQL = """
WITH c AS (
  SELECT topic, "partition", "offset", count(*) AS copies FROM purchase_envelopes
  GROUP BY topic, "partition", "offset" HAVING count(*) > 1
),
d AS (
  SELECT topic, "partition", "offset", count(*) AS variants
  FROM (SELECT DISTINCT * FROM purchase_envelopes) GROUP BY topic, "partition", "offset"
)
SELECT c.topic, c."partition", c."offset", c.copies, d.variants = 1 AS all_equal
FROM c JOIN d ON c.topic = d.topic AND c."partition" = d."partition" AND c."offset" = d."offset"
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM purchase_envelopes)
)
WHERE nxt > "offset" + 1
"""

REDELIVERY_PAIRS_SQL = _DISTINCT_ENV + """,
l AS (
  SELECT topic, "partition", "offset", value,
         lag("offset") OVER w AS previous_offset, lag(value) OVER w AS pv
  FROM m WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset", previous_offset FROM l
WHERE value IS NOT NULL AND pv IS NOT NULL AND value = pv
"""

LATE_MESSAGES_SQL = _DISTINCT_ENV + """,
l AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM l WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000
"""

PARTITION_SUMMARY_SQL = DECODED_MESSAGES_SQL + """,
stored AS (SELECT topic, "partition", count(*) AS n FROM purchase_envelopes GROUP BY topic, "partition")
SELECT m.topic, m."partition", any_value(s.n) AS rows, count(*) AS messages,
       min(m."offset") AS first_offset, max(m."offset") AS last_offset,
       min(m."timestamp") AS min_timestamp, max(m."timestamp") AS max_timestamp,
       count(*) FILTER (WHERE m.reason IS NULL) AS valid
FROM msg m JOIN stored s ON m.topic = s.topic AND m."partition" = s."partition"
GROUP BY m.topic, m."partition"
"""

PAYLOAD_BYTE_DUPLICATES_SQL = _DISTINCT_ENV + """
SELECT value, count(*) AS messages, count(DISTINCT "partition") AS partitions
FROM m WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""

PAYLOAD_KEY_INVENTORY_SQL = DECODED_MESSAGES_SQL + """,
k AS (SELECT s, unnest(list_distinct(json_keys(s))) AS key_name FROM obj WHERE is_obj),
t AS (SELECT key_name, json_type(s, '$."' || key_name || '"') AS ty FROM k)
SELECT key_name, count(*) AS messages,
       count(*) FILTER (WHERE ty = 'VARCHAR') AS strings,
       count(*) FILTER (WHERE ty IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS numbers,
       count(*) FILTER (WHERE ty = 'NULL') AS nulls,
       count(*) FILTER (WHERE ty NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')) AS others
FROM t GROUP BY key_name
"""
