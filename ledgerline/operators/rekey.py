"""Move a topic to one keyed by record id, so each id's messages are read in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.storage import ensure_checkpoint_dir

#: Bits of monotonically_increasing_id that number the rows of one partition.
_ROW_BITS = 33


def keyed_by_id(messages: DataFrame, partitions: int) -> DataFrame:
    """Valid decoded messages, with ``value``, as a topic of ``partitions`` partitions keyed by id.

    Returns the old place (source_topic, source_partition, source_offset), key,
    value, timestamp, and the new partition and offset. Offsets run from 0
    without gaps, in order of time and then of the old place. A new partition is
    sorted by many tasks: each numbers its own rows, and one row for each task
    and partition tells how many come before them.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    moved = messages.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.encode("id", "utf-8").alias("key"), "value", "timestamp", F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"),
    )
    order = ["partition", "timestamp", "source_partition", "source_offset", "source_topic"]
    ordered = moved.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_row", _ROW_BITS).alias("_task")
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("partition", task).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = runs.select("partition", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return ordered.select("*", task).join(F.broadcast(starts), ["partition", "_task"]).select(
        *[c for c in moved.columns if c != "partition"], "partition", (F.col("_row") + F.col("_start")).alias("offset")
    )
