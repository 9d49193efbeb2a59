"""The topic as a source: Kafka batch and stream readers, envelope tables and
per-partition offset ranges.

Production reads the topic with Spark's Kafka connector
(``spark-sql-kafka-0-10`` on the classpath). Every job here accepts any
DataFrame with the Kafka envelope schema, so a landed copy of the topic in
Parquet works the same way.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import ENVELOPE_COLS, POSITION_COLS

TOPIC = "purchases"


def kafka_batch_options(brokers: str, topic: str = TOPIC, ranges: dict | None = None) -> dict:
    """Options for ``spark.read.format("kafka")``.

    Without ``ranges`` the read covers the topic from earliest to latest. With
    ``ranges`` ({partition: (start, end)}, end exclusive) it covers exactly
    those offsets, which is how a scheduled run reads only unseen messages.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic}
    if ranges is None:
        opts.update(startingOffsets="earliest", endingOffsets="latest")
    else:
        opts.update(
            startingOffsets=json.dumps({topic: {str(p): s for p, (s, _) in ranges.items()}}),
            endingOffsets=json.dumps({topic: {str(p): e for p, (_, e) in ranges.items()}}),
        )
    return opts


def kafka_stream_options(brokers: str, topic: str, max_offsets: int | None, fail_on_data_loss: bool) -> dict:
    """Options for ``spark.readStream.format("kafka")``, from the earliest offset on."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    return opts | ({"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {})


def read_topic_batch(spark: SparkSession, brokers: str, topic: str = TOPIC, ranges: dict | None = None) -> DataFrame:
    """A bounded snapshot of the topic as envelopes (needs the Kafka connector)."""
    df = spark.read.format("kafka").options(**kafka_batch_options(brokers, topic, ranges)).load()
    return df.select(*ENVELOPE_COLS)


def read_topic_stream(spark: SparkSession, brokers: str, topic: str = TOPIC, max_offsets: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """The topic as a stream of envelopes (needs the Kafka connector).

    Offsets that expired before they were read stop the stream, unless
    ``fail_on_data_loss`` is turned off.
    """
    options = kafka_stream_options(brokers, topic, max_offsets, fail_on_data_loss)
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLS)


def kafka_write_options(brokers: str, topic: str = TOPIC) -> dict:
    """Options for writing with ``format("kafka")``: a message counts as sent once all replicas have it."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, "kafka.acks": "all", "kafka.enable.idempotence": "true"}


def sendable(messages: DataFrame) -> DataFrame:
    """What the connector takes of ``messages``: value, and key and partition if they have them.

    Messages with an offset are sent in its order, each partition by one task,
    as only one sender can keep an order.
    """
    if "offset" in messages.columns:
        messages = messages.repartition("partition").sortWithinPartitions("partition", "offset")
    return messages.select(*[c for c in ("key", "value", "partition") if c in messages.columns])


def write_topic(messages: DataFrame, brokers: str, topic: str = TOPIC) -> None:
    """Send ``messages`` to a topic (needs the Kafka connector). A task that is repeated sends its messages again."""
    sendable(messages).write.format("kafka").options(**kafka_write_options(brokers, topic)).save()


def _configured(spark: SparkSession) -> tuple[str, str] | None:
    """Brokers and topic that the session's settings name."""
    brokers = spark.conf.get("spark.ledgerline.brokers", None)
    return (brokers, spark.conf.get("spark.ledgerline.topic", TOPIC)) if brokers else None


def configured_topic(spark: SparkSession) -> DataFrame | None:
    """A snapshot of the topic ``spark.ledgerline.topic`` at ``spark.ledgerline.brokers``; None if no brokers are set."""
    named = _configured(spark)
    return read_topic_batch(spark, *named) if named else None


def send_if_configured(messages: DataFrame) -> None:
    """Send ``messages`` to the topic that the session's settings name, if they do."""
    named = _configured(messages.sparkSession)
    if named:
        write_topic(messages, *named)


def within_offsets(envelopes: DataFrame, ranges: list) -> DataFrame:
    """Messages in one offset range for each partition, given as rows with
    partition, start_offset (inclusive) and end_offset (exclusive).

    The bounds are part of the filter, so files and row groups whose statistics
    lie outside are not read.
    """
    held = [
        (F.col("partition") == r["partition"]) & (F.col("offset") >= r["start_offset"]) & (F.col("offset") < r["end_offset"])
        for r in ranges if r["end_offset"] > r["start_offset"]
    ]
    return envelopes.filter(reduce(lambda a, b: a | b, held, F.lit(False)))


def in_offset_ranges(envelopes: DataFrame, ranges: DataFrame, keep_others: bool = False) -> DataFrame:
    """Envelopes inside the given offset ranges, tagged with the range's run_id.

    ``ranges`` has run_id, partition, start_offset (inclusive) and end_offset
    (exclusive). Each range is expanded into the offset buckets it touches and
    joined on (partition, bucket), then matched exactly. A bucket is about as
    long as a range, so few ranges share one, and each range touches few.
    Messages outside every range are dropped, or with ``keep_others`` have no run_id.
    """
    ranges = ranges.filter(F.col("end_offset") > F.col("start_offset"))
    usual = ranges.agg(F.avg(F.col("end_offset") - F.col("start_offset"))).first()[0]
    bucket = 1 << int(usual or 1).bit_length()
    r = ranges.select(
        "run_id",
        F.col("partition").alias("_partition"),
        "start_offset",
        "end_offset",
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / bucket), F.floor((F.col("end_offset") - 1) / bucket)
            )
        ).alias("_bkt"),
    )
    inside = (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    same = (F.col("partition") == F.col("_partition")) & (F.floor(F.col("offset") / bucket) == F.col("_bkt"))
    return envelopes.join(r, same & inside, "left" if keep_others else "inner").drop("_bkt", "_partition", "start_offset", "end_offset")


def offset_range_scan(envelopes: DataFrame, run_offsets: DataFrame, run_id: int) -> DataFrame:
    """Exactly the messages run ``run_id`` covers, one row per position, with
    all seven envelope columns unchanged."""
    ranges = run_offsets.filter(F.col("run_id") == run_id).collect()  # one row for each partition
    return within_offsets(envelopes, ranges).dropDuplicates(list(POSITION_COLS)).select(*ENVELOPE_COLS)
