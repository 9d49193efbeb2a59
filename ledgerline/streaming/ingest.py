"""Continuous ingest of the topic, with its memory in Spark's state store.

Each job is a streaming query of its own. What it must remember (positions
already read, counts, latest records) is keyed state, which Spark keeps in
RocksDB and saves with the offsets in the query's checkpoint. A micro-batch looks
up only the keys it holds, and writes only the rows that it changes::

    <table>/batch_id=k   rows that micro-batch k added or changed

A restarted query resumes after its last finished micro-batch. If it stopped
within one, Spark runs the same messages against the same state again, which
rewrites the same folder. So nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payload import encode_record
from ledgerline.operators.decode import DECODED_MESSAGES_SQL, decode_columns
from ledgerline.schema import POSITION_COLS, RECORD_COLS
from ledgerline.storage import read_or_empty

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_RECORD = ", ".join(f"{c} string" for c in RECORD_COLS)
#: Columns of the table that each job keeps.
SCHEMAS = {
    "landed": f"topic string, partition int, offset bigint, timestamp timestamp, {_RECORD}, reason string, value binary",
    "counts": f"{_RECORD}, occurrences bigint",
    "latest": f"{_RECORD}, updated_at timestamp, partition int, offset bigint",
    "forwarded": f"{_RECORD}, value binary",
}


def _messages(stream: DataFrame, *keep: str) -> DataFrame:
    """Decoded messages, each position once, however often and late it comes again."""
    return decode_columns(stream, keep=keep).dropDuplicates(list(POSITION_COLS))


def landed_messages(stream: DataFrame) -> DataFrame:
    """All messages; rejected ones keep their original bytes."""
    return _messages(stream, "timestamp", "value").withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def changed_counts(stream: DataFrame) -> DataFrame:
    """Records that a micro-batch holds, with their valid messages so far."""
    return _messages(stream).filter("reason is null").groupBy(*RECORD_COLS).agg(F.count(F.lit(1)).alias("occurrences"))


def changed_latest(stream: DataFrame) -> DataFrame:
    """Ids that a micro-batch holds, with their latest record so far; a message read twice changes nothing."""
    order = F.struct(F.col("timestamp").alias("updated_at"), "partition", "offset")
    newest = F.max_by(F.struct(*RECORD_COLS[1:], order.alias("at")), order)
    valid = decode_columns(stream, keep=("timestamp",)).filter("reason is null")
    return valid.groupBy("id").agg(newest.alias("r")).select("id", *[f"r.{c}" for c in RECORD_COLS[1:]], "r.at.*")


def first_copies(stream: DataFrame) -> DataFrame:
    """Each distinct record when it is first seen, as a clean message."""
    valid = decode_columns(stream, keep=()).filter("reason is null")
    return valid.dropDuplicates(list(RECORD_COLS)).select(*RECORD_COLS, encode_record().alias("value"))


#: For each table the rows that a stream adds or changes, and in which way Spark hands them on.
TABLES = {
    "landed": (landed_messages, "append"),
    "counts": (changed_counts, "update"),
    "latest": (changed_latest, "update"),
    "forwarded": (first_copies, "append"),
}


def run_stream(stream: DataFrame, table: str, folder: str) -> DataFrame:
    """Bring a table up to date with everything that ``stream`` has now.

    The table and the query's checkpoint lie in ``folder``, where a later run
    resumes. Returns all rows written so far.
    """
    spark = stream.sparkSession
    rows, mode = TABLES[table]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")

    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)  # a query keeps the setting it starts with
    try:
        query = (
            rows(stream).writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", f"{folder}/{table}-checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(PROVIDER, provider)
    return read_table(spark, table, folder)


def read_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """All rows that the micro-batches of a job wrote."""
    return read_or_empty(spark, SCHEMAS[table], f"{folder}/{table}")


def raw_table(landed: DataFrame) -> DataFrame:
    """Every landed valid message: position and record fields."""
    return landed.filter(F.col("reason").isNull()).select(*POSITION_COLS, *RECORD_COLS)


def quarantine(landed: DataFrame) -> DataFrame:
    """Every landed rejected message with its reason and original bytes."""
    return landed.filter(F.col("reason").isNotNull()).select(*POSITION_COLS, "timestamp", "reason", "value")


def published_ledger(counts: DataFrame) -> DataFrame:
    """The ledger after the last micro-batch: of each record the newest count, which is the largest."""
    newest = counts.groupBy(*RECORD_COLS).agg(F.max("occurrences").alias("occurrences"))
    return newest.filter("occurrences > 1").select(*RECORD_COLS, (F.col("occurrences") - 1).alias("dup_count"))


def latest_by_id(latest: DataFrame) -> DataFrame:
    """Each id's latest record after the last micro-batch."""
    newest = F.max_by(F.struct(*RECORD_COLS[1:], "updated_at"), F.struct("updated_at", "partition", "offset"))
    return latest.groupBy("id").agg(newest.alias("r")).select("id", "r.*")


# Reference SQL (DuckDB dialect) used by the tests; see decode.DECODED_MESSAGES_SQL.
RAW_WITH_POSITIONS_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", id, address1, city, postcode, decision FROM valid
"""
