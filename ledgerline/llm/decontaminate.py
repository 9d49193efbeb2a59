"""Find passages of benchmark items in documents.

Every item is compared with document windows of its own length in words. A
window's fingerprint is the SimHash of its weighted word shingles. A
multi-index over blocks of the fingerprint's bits yields every item within a
Hamming radius of it, and the shingles that the two really share decide.

Shingles that occur in few items weigh more. Only windows whose shared
shingles could reach the needed weight get a fingerprint, so a document
without benchmark text costs one table look-up per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import wordhash
from ledgerline.llm.tables import read_table, releasing

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Fingerprints of 64 bits that differ in at most RADIUS bits are compared in full.
#: Of windows with just the least similarity, about one in a thousand lies beyond 23 bits, and none was seen beyond 28.
RADIUS, BLOCK_BITS = 28, 8
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 2000
_FILTER_BITS = 20


class BenchmarkIndex:
    """Shingles, weights and fingerprints of a bounded number of items."""

    def __init__(self, texts: list[str | None]) -> None:
        blocks = list(wordhash.words(pa.array(texts, pa.string())))
        hashes = [b.hashes[i:j] for b in blocks for i, j in zip(b.bounds[:-1], b.bounds[1:], strict=True)]
        self.items = [i for i, h in enumerate(hashes) if len(h) >= SHINGLE_WORDS]
        found = [np.unique(wordhash.shingles(hashes[i], SHINGLE_WORDS)) for i in self.items]
        self.known, holders = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        self.new_weight = np.log1p(float(max(1, len(found))))
        self.weights = np.log1p(len(found) / holders) if len(found) else np.empty(0)
        self.found = [np.searchsorted(self.known, f) for f in found]
        self.totals = np.array([self.weights[f].sum() for f in self.found])
        self.sizes = np.array([len(hashes[i]) - SHINGLE_WORDS + 1 for i in self.items], np.int64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.known & np.uint64((1 << _FILTER_BITS) - 1)] = True
        self.prints = np.array([
            self.fingerprints(wordhash.shingles(hashes[i], SHINGLE_WORDS), np.zeros(1, np.int64), n)[0]
            for i, n in zip(self.items, self.sizes, strict=True)
        ], np.uint64)
        # One block of any two close fingerprints differs in no more than its share of the bits.
        near = range(RADIUS * BLOCK_BITS // 64 + 1)
        masks = np.array([sum(1 << b for b in bits) for k in near for bits in combinations(range(BLOCK_BITS), k)], np.uint64)
        # Only items of a window's own size are looked up.
        self.lengths, group = np.unique(self.sizes, return_inverse=True)
        self.tables = []
        for shift in range(0, 64, BLOCK_BITS):
            values = ((self._block(self.prints, shift)[:, None] ^ masks).astype(np.int64) | (group[:, None] << BLOCK_BITS)).ravel()
            order = np.argsort(values, kind="stable")
            ends = np.searchsorted(values[order], np.arange((len(self.lengths) << BLOCK_BITS) + 1))
            self.tables.append((shift, ends, (order // len(masks)).astype(np.int32)))

    @staticmethod
    def _block(prints: np.ndarray, shift: int) -> np.ndarray:
        return (prints >> np.uint64(shift)) & np.uint64((1 << BLOCK_BITS) - 1)

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """For each shingle its number in the index, or -1."""
        out = np.full(len(shingles), -1)
        at = np.flatnonzero(self.maybe[shingles & np.uint64((1 << _FILTER_BITS) - 1)])
        if len(at):
            place = np.minimum(np.searchsorted(self.known, shingles[at]), len(self.known) - 1)
            out[at] = np.where(self.known[place] == shingles[at], place, -1)
        return out

    def fingerprints(self, shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """SimHashes of the windows of ``size`` shingles at ``starts``."""
        place = self.places(shingles)
        weight = np.where(place < 0, self.new_weight, self.weights[place] if len(self.weights) else 0)
        bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.concatenate([np.zeros((1, 64)), np.cumsum(np.where(bits, weight[:, None], -weight[:, None]), axis=0)])
        return np.packbits(sums[starts + size] > sums[starts], axis=1).view(np.uint64).ravel()

    def near(self, prints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Pairs of a window and an item of its size within the radius."""
        pairs = set()
        for shift, ends, items in self.tables:
            value = self._block(prints, shift).astype(np.int64) | (int(np.searchsorted(self.lengths, size)) << BLOCK_BITS)
            counts = ends[value + 1] - ends[value]
            window = np.repeat(np.arange(len(prints)), counts)
            item = items[np.repeat(ends[value] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.update(zip(window[close].tolist(), item[close].tolist(), strict=True))
        return iter(pairs)

    def search(self, words: np.ndarray, shingles: np.ndarray, place: np.ndarray) -> dict[int, tuple[float, int]]:
        """Items found in one text, each with its best similarity and the word where it starts.

        ``shingles`` are those of the text's ``words`` and ``place`` their numbers in the index.
        """
        best: dict[int, tuple[float, int]] = {}
        shared = np.concatenate([[0.0], np.cumsum(np.where(place < 0, 0.0, self.weights[place]))])
        for size in np.unique(self.sizes).tolist():
            # A text slightly shorter than the item is one window.
            span = min(size, len(shingles))
            need = MIN_SIMILARITY * self.totals[self.sizes == size].min() - 1e-9
            starts = np.flatnonzero(shared[span:] - shared[:-span] >= need)
            for i in range(0, len(starts), 4096):
                some = starts[i : i + 4096]
                for run in np.split(some, np.flatnonzero(np.diff(some) > span) + 1):
                    low = int(run[0])
                    prints = self.fingerprints(shingles[low : int(run[-1]) + span], run - low, span)
                    for window, item in self.near(prints, size):
                        start = int(run[window])
                        both = np.intersect1d(place[start : start + span], self.found[item])
                        similarity = float(self.weights[both].sum() / self.totals[item])
                        if similarity >= MIN_SIMILARITY - 1e-9:
                            best[item] = max(best.get(item, (0.0, 0)), (min(1.0, similarity), -start))
        return {self.items[item]: (similarity, -start) for item, (similarity, start) in best.items()}

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Row, item, similarity and first word of all items found in the texts of a batch."""
        for block in wordhash.words(column):
            if len(block.hashes) < SHINGLE_WORDS or not len(self.known):
                continue
            shingles = wordhash.shingles(block.hashes, SHINGLE_WORDS)
            place = self.places(shingles)
            texts = np.unique(np.searchsorted(block.bounds, np.flatnonzero(place >= 0), "right") - 1)
            for i in texts.tolist():
                low, high = int(block.bounds[i]), int(block.bounds[i + 1])
                end = high - SHINGLE_WORDS + 1
                if end > low and (place[low:end] >= 0).any():
                    for item, (similarity, start) in self.search(block.hashes[low:high], shingles[low:end], place[low:end]).items():
                        yield block.first + i, item, similarity, start


def _passes(benchmark: DataFrame) -> Iterator[list]:
    """The items, in lists of bounded length."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    passes = items.count() // ITEMS_PER_PASS + 1
    for k in range(passes):
        yield items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items that documents contain, whole or nearly so.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns a row per document row and item found: doc_id,
    item_id, similarity (the share of the item's shingle weight that the best
    window holds, 0.8 or more) and first_word (where that window starts, from
    0). Null texts hold nothing; items of fewer than five words are too short
    to be told from chance and are never found. Repeated rows are
    reported each time. An empty table on either side gives an empty result.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    id_type, item_type = texts.schema["id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()

    def one_pass(items: list) -> DataFrame:
        names = [row.item_id for row in items]
        item_texts = [row.text for row in items]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(item_texts)
            for batch in batches:
                found = list(index.find(batch.column("text")))
                yield pa.record_batch(
                    [batch.column("id").take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int32()),
                     pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.int64())],
                    ["doc_id", "item", "similarity", "first_word"],
                )

        named = docs.sparkSession.createDataFrame(list(enumerate(names)), f"item int, item_id {item_type}")
        return texts.mapInArrow(releasing(run), f"doc_id {id_type}, item int, similarity double, first_word bigint").join(
            F.broadcast(named), "item").select("doc_id", "item_id", "similarity", "first_word")

    return reduce(DataFrame.unionByName, map(one_pass, _passes(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without the rows whose text holds a benchmark item."""
    for items in _passes(benchmark):
        item_texts = [row.text for row in items]

        def run(batches: Iterator[pa.RecordBatch], item_texts=item_texts) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(item_texts)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in index.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(releasing(run), docs.schema)
    return docs


def decontaminate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark table in ``folder``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark", "item_id", "text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the items of the benchmark table in all documents."""
    return contaminated(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark", "item_id", "text"))
