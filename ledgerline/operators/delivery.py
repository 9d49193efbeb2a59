"""What became of the producers' record files on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.decode import DECODED_MESSAGES_SQL
from ledgerline.schema import RECORD_COLS
from ledgerline.sources.record_files import FILE_ELEMENTS_SQL


def next_sent(asked: DataFrame, messages: DataFrame) -> DataFrame:
    """For each row of ``asked`` the first message with its record at or after its time.

    ``asked`` has the record as ``record`` and ``at``, ``messages`` has
    ``record`` and ``timestamp``. Adds ``sent``, NULL if there is none. Times are
    searched within the hour first and then by hours, so a record that makes up
    much of the topic is spread over many tasks.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    events = messages.select("record", F.col("timestamp").alias("at"), F.col("timestamp").alias("sent")).distinct().unionByName(
        asked.select("record", "at", F.lit(None).cast("timestamp").alias("sent"), F.lit(True).alias("asked")).distinct(), allowMissingColumns=True
    ).select("*", hour)
    from_here_on = Window.partitionBy("record", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("sent", F.min("sent").over(from_here_on)).filter("asked")
    later_hours = Window.partitionBy("record").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("record", "hour").agg(F.min("sent").alias("first"), F.max("asked").alias("asked"))
    later = hours.select("record", "hour", "asked", F.min("first").over(later_hours).alias("later")).filter("asked").drop("asked")
    found = within.join(later, ["record", "hour"]).select("record", "at", F.coalesce("sent", "later").alias("sent"))
    return asked.join(found, ["record", "at"])


def file_delivery(files: DataFrame, elements: DataFrame, messages: DataFrame) -> DataFrame:
    """Per record file, how many of its records reached the topic after it was written, and when.

    ``files`` has file_name and modified_at, ``elements`` the valid records of
    each file and ``messages`` those of the topic. A record repeated in a file
    counts once; messages from before the file was written don't count.
    """
    record = F.struct(*RECORD_COLS).alias("record")
    written = files.select("file_name", "modified_at")
    asked = elements.select("file_name", record).distinct().join(written, "file_name").withColumnRenamed("modified_at", "at")
    sent = next_sent(asked, messages.select(record, "timestamp")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("sent").alias("delivered"),
        F.min("sent").alias("first_delivered_at"), F.max("sent").alias("last_delivered_at"),
    )
    return written.join(sent, "file_name", "left").fillna(0, ["records", "delivered"])


# Reference SQL (DuckDB dialect) used by the tests.
FILE_DELIVERY_SQL = FILE_ELEMENTS_SQL + "," + DECODED_MESSAGES_SQL.replace("WITH", "", 1) + """,
asked AS (SELECT DISTINCT kept.* EXCLUDE (item), modified_at FROM kept JOIN record_files USING (file_name)),
answered AS (
  SELECT a.file_name, (SELECT min(v."timestamp") FROM valid v
     WHERE (v.id, v.address1, v.city, v.postcode, v.decision) IS NOT DISTINCT FROM (a.id, a.address1, a.city, a.postcode, a.decision)
       AND v."timestamp" >= a.modified_at) AS sent
  FROM asked a
)
SELECT file_name, modified_at, count(a.file_name) AS records, count(sent) AS delivered, min(sent), max(sent)
FROM record_files LEFT JOIN answered a USING (file_name) GROUP BY file_name, modified_at
"""
