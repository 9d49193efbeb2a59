"""Drop repeated records from a stream with a Bloom filter of fixed size.

Exact deduplication keeps every record ever seen as state; this keeps a few
bits for each expected record instead, at the price of a small rate of first
copies wrongly dropped (false positives; a Bloom filter never misses a record
it holds, so no repeat is ever forwarded twice).

The filter is split into shards by record hash, one row each, so no task and
not the driver ever holds all of it. Each micro-batch:

1. decodes the messages and keeps the first message of each distinct record
   in the batch (exact, by a 64-bit record hash);
2. brings the hashes of a shard and its bits together in one task, which lists
   those it has not seen and sets their bits, stored as ``filter/v=k``;
3. writes the messages of the listed hashes to ``kept/batch_id=k``.

A replayed batch reads version k - 1 and rewrites version k, so restarts
neither lose nor double anything. A filter that holds more records than it was
sized for would drop too many first copies, so it fails instead.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.decode import decode_messages
from ledgerline.operators.sketches import record_hash
from ledgerline.schema import ENVELOPE_SCHEMA, POSITION_COLS, RECORD_COLS
from ledgerline.storage import list_names

# Functions of this module run inside Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Share of first copies wrongly dropped once the filter is full.
ERROR_RATE = 0.0001
#: Largest bit array of one shard (1 MiB).
SHARD_BITS = 1 << 23
_FILTER = "shard int, filled bigint, bits binary"


def bit_positions(hashes: np.ndarray, bits: int, k: int) -> np.ndarray:
    """k bit positions per 64-bit hash by double hashing, shape (n, k)."""
    h = hashes.astype(np.uint64)
    h1 = h & np.uint64(0xFFFFFFFF)
    h2 = (h >> np.uint64(32)) | np.uint64(1)
    steps = np.arange(k, dtype=np.uint64)
    return (h1[:, None] + steps[None, :] * h2[:, None]) % np.uint64(bits)


def contains(array: np.ndarray, hashes: np.ndarray, bits: int, k: int) -> np.ndarray:
    """Whether the filter may hold each hash."""
    pos = bit_positions(hashes, bits, k)
    hit = (array[(pos >> np.uint64(3)).astype(np.int64)] >> (pos & np.uint64(7)).astype(np.uint8)) & 1
    return hit.all(axis=1)


def add(array: np.ndarray, hashes: np.ndarray, bits: int, k: int) -> None:
    """Set the bits of each hash in place."""
    pos = bit_positions(hashes, bits, k).ravel()
    np.bitwise_or.at(array, (pos >> np.uint64(3)).astype(np.int64), (1 << (pos & np.uint64(7))).astype(np.uint8))


class SeenStore:
    """Filter versions and kept messages under one folder.

    The filter has room for ``expected_records`` distinct records in total.
    """

    def __init__(
        self, spark: SparkSession, root: str, expected_records: int, error_rate: float = ERROR_RATE, shard_bits: int = SHARD_BITS
    ):
        self.spark, self.root, self.capacity = spark, root.rstrip("/"), max(expected_records, 1)
        self.hashes = math.ceil(-math.log2(error_rate))
        total = math.ceil(self.capacity * self.hashes / math.log(2))
        self.shards = -(-total // shard_bits)
        # Shards do not fill evenly: leave room for five standard deviations.
        share = self.capacity / self.shards
        self.bits = 8 * math.ceil(total / self.shards * (1 + 5 / math.sqrt(share)) / 8)

    def version_before(self, batch_id: int) -> DataFrame:
        """The filter as the batches before ``batch_id`` left it."""
        names = list_names(self.spark, f"{self.root}/filter")
        earlier = [v for v in (int(n[2:]) for n in names if n.startswith("v=")) if v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], _FILTER)
        return self.spark.read.parquet(f"{self.root}/filter/v={max(earlier)}").select("shard", "filled", "bits")

    def kept(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/kept")


def _test_and_add(bits: int, k: int):
    def run(key: tuple, hashes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        array = np.frombuffer(state["bits"][0], np.uint8).copy() if len(state) else np.zeros(bits // 8, np.uint8)
        found = hashes["h"].to_numpy(np.int64)
        new = found[~contains(array, found, bits, k)]
        add(array, new, bits, k)
        filled = len(new) + (int(state["filled"][0]) if len(state) else 0)
        return pd.DataFrame({"shard": [key[0]], "filled": [filled], "bits": [array.tobytes()], "new": [new]})

    return run


def process_seen_batch(store: SeenStore, envelopes: DataFrame, batch_id: int) -> None:
    """Forward the batch's first copies of records the filter has not seen."""
    spark = store.spark
    valid = decode_messages(envelopes).filter(F.col("reason").isNull()).withColumn("h", record_hash())
    first = F.min_by(F.struct(*POSITION_COLS, *RECORD_COLS), F.struct("timestamp", "partition", "offset"))
    per_record = valid.groupBy("h").agg(first.alias("_m")).select("h", "_m.*")
    per_record.write.mode("overwrite").parquet(f"{store.root}/_batch/batch_id={batch_id}")
    per_record = spark.read.parquet(f"{store.root}/_batch/batch_id={batch_id}")

    # Another hash than the one that sets the bits, so shards and bits are independent.
    hashes = per_record.select(F.pmod(F.hash("h"), F.lit(store.shards)).alias("shard"), "h")
    path = f"{store.root}/filter/v={batch_id}"
    (
        hashes.groupBy("shard").cogroup(store.version_before(batch_id).groupBy("shard"))
        .applyInPandas(_test_and_add(store.bits, store.hashes), f"{_FILTER}, new array<bigint>")
        .write.mode("overwrite").parquet(path)
    )
    version = spark.read.parquet(path)
    filled = version.agg(F.sum("filled")).first()[0] or 0
    if filled > store.capacity:
        raise ValueError(f"the filter is full: {filled} records, sized for {store.capacity}")
    kept = per_record.join(version.select(F.explode("new").alias("h")), "h").select(*POSITION_COLS, *RECORD_COLS)
    kept.write.mode("overwrite").parquet(f"{store.root}/kept/batch_id={batch_id}")


def run_seen_filter(stream: DataFrame, store: SeenStore, checkpoint: str) -> SeenStore:
    """Consume everything available from ``stream`` and stop."""
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_seen_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not list_names(store.spark, f"{store.root}/kept"):  # nothing came: leave empty tables
        process_seen_batch(store, store.spark.createDataFrame([], ENVELOPE_SCHEMA), -1)
    return store
