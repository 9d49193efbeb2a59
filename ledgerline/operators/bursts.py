"""Reports on when messages were produced: bursts of one record, and rejects by the hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.decode import DECODED_MESSAGES_SQL
from ledgerline.schema import RECORD_COLS

HOUR_US = 3_600_000_000


def _hour() -> F.Column:
    """The UTC hour of timestamp, in whole hours since 1970."""
    return F.floor(F.unix_micros("timestamp") / HOUR_US)


def repeat_bursts(valid: DataFrame) -> DataFrame:
    """Split each record's messages wherever more than an hour passes without one.

    Messages within one clock hour are never that far apart, so they are added
    up first. What is then sorted for a record grows with the time it covers,
    not with its messages, and one record that fills the feed stays small.
    """
    hours = valid.groupBy(*RECORD_COLS, _hour().alias("_hour")).agg(
        F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to"), F.count(F.lit(1)).alias("_n")
    )
    in_order = Window.partitionBy(*RECORD_COLS).orderBy("_hour")
    gap = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order))
    numbered = hours.withColumn("_new", F.coalesce((gap > HOUR_US).cast("int"), F.lit(0)))
    numbered = numbered.withColumn("_burst", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*RECORD_COLS, "_burst").agg(
        F.min("_from").alias("burst_start"), F.max("_to").alias("burst_end"), F.sum("_n").alias("messages")
    ).drop("_burst")


def rejects_by_hour(rejects: DataFrame) -> DataFrame:
    """Rejected messages for each hour of producer time and reason."""
    return rejects.groupBy(F.timestamp_seconds(_hour() * 3600).alias("hour_start"), "reason").agg(F.count(F.lit(1)).alias("messages"))


# Reference SQL (DuckDB dialect) used by the tests; see decode.DECODED_MESSAGES_SQL.
REPEAT_BURSTS_SQL = DECODED_MESSAGES_SQL + """,
gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER w > INTERVAL 1 HOUR AS starts FROM valid
  WINDOW w AS (PARTITION BY id, address1, city, postcode, decision ORDER BY "timestamp", "partition", "offset")
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (
    PARTITION BY id, address1, city, postcode, decision ORDER BY "timestamp", "partition", "offset" ROWS UNBOUNDED PRECEDING) AS burst
  FROM gaps
)
SELECT id, address1, city, postcode, decision, min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS messages
FROM numbered GROUP BY id, address1, city, postcode, decision, burst
"""

REJECTS_BY_HOUR_SQL = DECODED_MESSAGES_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, reason, count(*) AS messages
FROM msg WHERE reason IS NOT NULL GROUP BY ALL
"""
