"""Land topic messages undecoded in a folder, for replay by later jobs.

The folder is partitioned by topic partition and UTC day of the producer
time, so a replay of one partition or day reads only its files. Landing is
idempotent: a message whose (topic, partition, offset) is already in the
folder is not written again, so replays and restarts add no rows. The check
reads only the positions of the partitions and days being landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.reports import utc_day
from ledgerline.schema import ENVELOPE_COLS, ENVELOPE_SCHEMA, POSITION_COLS
from ledgerline.storage import path_exists

LANDED_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("day", T.DateType())])


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed messages: the seven envelope columns and ``day``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LANDED_SCHEMA)
    df = spark.read.schema(LANDED_SCHEMA).option("basePath", folder).parquet(folder)
    return df.select(*ENVELOPE_COLS, "day")


def land_envelopes(spark: SparkSession, envelopes: DataFrame, folder: str) -> None:
    """Append the messages not landed yet.

    Appending plans its file listing before it writes, so the new files are
    never read back by the same job.
    """
    fresh = envelopes.dropDuplicates(list(POSITION_COLS)).withColumn("day", utc_day(F.col("timestamp")))
    if path_exists(spark, folder):
        slices = fresh.select("partition", "day").distinct()
        landed = read_landed(spark, folder).join(slices, on=["partition", "day"], how="left_semi")
        fresh = fresh.join(landed.select(*POSITION_COLS), on=list(POSITION_COLS), how="left_anti")
    fresh.select(*ENVELOPE_COLS, "day").write.mode("append").partitionBy("partition", "day").parquet(folder)


# Reference SQL (DuckDB dialect) used by the tests.
LANDED_ENVELOPES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM purchase_envelopes)
"""
