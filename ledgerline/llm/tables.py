"""Intermediate tables of multi-step jobs, kept in the shared checkpoint folder."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.storage import new_job_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read back, which cuts its lineage
    and survives the loss of any executor."""
    path = new_job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str, *columns: str) -> DataFrame:
    """Columns of the Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def releasing(run: Callable) -> Callable:
    """A function for mapInArrow that does as ``run`` and then gives back the memory that Arrow and the C library keep for later.

    Python workers outlive their tasks, so what one holds would add up with the next job's needs.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
        if trim:
            trim(0)

    return task


def laid_end_to_end(df: DataFrame, keys: list[str], length: str) -> DataFrame:
    """Add place to ``df``: the sum of ``length`` over all rows before this one in the order of ``keys``.

    ``keys`` must tell all rows apart, so that equal leading keys never pile up
    in one partition. The driver gets one sum for each partition.
    """
    order = materialize(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ordered")
    before, bases = 0, []
    for row in order.groupBy("_part").agg(F.sum(length).alias("n")).orderBy("_part").collect():
        bases.append((row["_part"], before))
        before += row.n
    bases = df.sparkSession.createDataFrame(bases, "_part int, _base bigint")
    running = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("_base") + F.sum(length).over(running) - F.col(length)
    return order.join(F.broadcast(bases), "_part").withColumn("place", place).drop("_part", "_base")
