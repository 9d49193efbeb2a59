"""Rank all documents for many queries at once, exactly.

Each task reads documents a segment at a time and keeps the best ones of every
query so far. The worst of these sets what a document must reach.

A document that reaches it holds at least one of the query's weightier terms:
all others together are worth too little. Only the lists of these terms are
searched. Each list is sorted so that similar documents lie side by side and cut
into blocks, and a block's summary has the largest value of each term in any of
its documents. A block is passed over only if the summary, summed up over the
query's terms, shows that none of its documents can reach the needed score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm import wordhash
from ledgerline.llm.tables import materialize, read_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = wordhash.Bytes.split_at(b for b in range(128) if not chr(b).isalnum())
#: Bytes of query text that one pass over the documents searches for, on average.
PASS_BYTES = 1 << 21
#: Queries searched together within a task, and the values of a segment's table of terms and documents.
GROUP, SEGMENT_VALUES = 64, 1 << 23
#: Documents of a segment, at most, and of a block.
SEGMENT_ROWS, BLOCK = 4096, 16
#: Random directions by which similar documents are told from others.
SIGNS = 12
#: What a term's first occurrence and a document's length count for.
SCALE, SATURATION = 1_000_000_000, 8


def terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of whole texts: the first row of a block, then for each distinct term of a text its
    row in the block, hash and occurrences, and the number of terms of each row."""
    for block in wordhash.words(column, TERM_BYTES):
        n = np.diff(block.bounds)
        row = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((block.hashes, row))
        row, found = row[order], block.hashes[order]
        new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (row[1:] != row[:-1]))[: len(found)])
        yield block.first, row[new], found[new], np.diff(np.append(new, len(found))), n


def _term_sets(texts: list[str]) -> list[np.ndarray]:
    """Distinct terms of each query."""
    out = []
    for _, row, found, _, n in terms(pa.array(texts, pa.string())):
        out += np.split(found, np.searchsorted(row, np.arange(1, len(n))))
    return out


def _positions(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of ``values`` in the sorted ``known``; -1 where it has none."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _holders(known: np.ndarray):
    """How many documents hold each query term, and how many terms and documents with terms there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, all_terms, filled = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for _, _, found, _, n in terms(batch.column("text")):
                at = _positions(known, found)
                held += np.bincount(at[at >= 0], minlength=len(known))
                all_terms, filled = all_terms + int(n.sum()), filled + int((n > 0).sum())
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array([*at.tolist(), -1, -2]), pa.array([*held[at].tolist(), all_terms, filled])], ["term", "n"])

    return run


class Segment:
    """Values of a group's terms in some documents, and the blocks of each term's list."""

    def __init__(self, n_terms: int, n_docs: int, term: np.ndarray, doc: np.ndarray, value: np.ndarray) -> None:
        # Documents whose values point the same way come together.
        signs, side = wordhash.mix(term.astype(np.uint64) + np.uint64(1)), np.zeros(n_docs, np.int64)
        for bit in range(SIGNS):
            along = np.bincount(doc, value * (((signs >> np.uint64(bit)) & np.uint64(1)) * 2.0 - 1), n_docs)
            side = side * 2 + (along > np.median(along))
        self.order = np.argsort(side, kind="stable")
        place = np.empty(n_docs, np.int64)
        place[self.order] = np.arange(n_docs)
        self.values = np.zeros((n_terms, n_docs), np.int64)
        self.values[term, place[doc]] = value
        self.most = self.values.max(axis=1, initial=0)
        self.held = np.bincount(term, minlength=n_terms)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents, where its blocks start in them, and each block's largest value of every term."""
        if term not in self.blocks:
            docs = np.flatnonzero(self.values[term])
            starts = np.arange(0, len(docs), BLOCK)
            self.blocks[term] = docs, starts, np.maximum.reduceat(self.values[:, docs], starts, axis=1) if len(docs) else self.values[:, :0]
        return self.blocks[term]

    def search(self, query: np.ndarray, needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``needed`` or more for the terms ``query``, and their scores."""
        query = query[np.argsort(self.most[query], kind="stable")]
        light = int(np.searchsorted(np.cumsum(self.most[query]), needed))
        if light == len(query):
            return self.order[:0], self.order[:0]
        near = np.zeros(len(self.order), bool)
        lists = query[light:]
        if self.held[lists].sum() > len(near) // 2:
            near[:] = True  # most documents are in the lists, so each is scored
        else:
            for term in lists.tolist():
                docs, starts, summary = self.blocks_of(term)
                reach = summary[query].sum(axis=0) >= needed
                near[docs[np.repeat(reach, np.diff(np.append(starts, len(docs))))]] = True
        at = np.flatnonzero(near)
        scores = self.values[query].sum(axis=0)[at] if len(at) > len(near) // 4 else self.values[np.ix_(query, at)].sum(axis=0)
        good = scores >= needed
        return self.order[at[good]], scores[good]


def _best(found: list[tuple], k: int) -> list[tuple]:
    """The k best of (score, id): highest scores first, equal ones by id, rows without id last."""
    return sorted(found, key=lambda f: (-f[0], f[1] is None, f[1]))[:k]


def _search(known: np.ndarray, weights: np.ndarray, queries: list[np.ndarray], all_terms: int, filled: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        id_type = pa.int64()
        groups = []
        for low in range(0, len(queries), GROUP):
            own = np.unique(np.concatenate([np.empty(0, np.int64), *queries[low : low + GROUP]]))
            groups.append((low, own, [np.searchsorted(own, q) for q in queries[low : low + GROUP]]))
        for batch in batches:
            id_type = batch.column("id").type
            rows, places, values = [], [], []
            for first, row, found, times, n in terms(batch.column("text")):
                at = _positions(known, found)
                row, at, times = row[at >= 0], at[at >= 0], times[at >= 0]
                length = 10 + 90 * n * filled // max(all_terms, 1)
                rows.append(row + first)
                places.append(at)
                values.append(weights[at] * (SCALE * times // (1000 * times + SATURATION * length[row])))
            if not rows:
                continue
            row, at, value = map(np.concatenate, (rows, places, values))
            for start, own, parts in groups:
                place = _positions(own, at)
                step = min(SEGMENT_ROWS, max(1, SEGMENT_VALUES // max(1, len(own))))
                for low in range(0, batch.num_rows, step):
                    here = slice(*np.searchsorted(row, [low, low + step]))
                    here = np.flatnonzero(place[here] >= 0) + here.start
                    if not len(here):
                        continue
                    segment = Segment(len(own), min(step, batch.num_rows - low), place[here], row[here] - low, value[here])
                    for i, query in enumerate(parts, start):
                        needed = best[i][-1][0] if len(best[i]) == k else 1
                        docs, scores = segment.search(query, needed)
                        if len(docs) > 4 * k:  # all that may be among the best, ties included
                            top = scores >= np.partition(scores, -k)[-k]
                            docs, scores = docs[top], scores[top]
                        if len(docs):
                            names = batch.column("id").take(pa.array(docs + low)).to_pylist()
                            best[i] = _best([*best[i], *zip(scores.tolist(), names, strict=True)], k)
        rows = [(i, name, score) for i, found in enumerate(best) for score, name in found]
        yield pa.record_batch(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], id_type), pa.array([r[2] for r in rows], pa.int64())], ["query", "doc_id", "score"]
        )

    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that best match each query, by their terms.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns
    are ignored. Returns item_id, rank (from 1), doc_id and score for each row
    of ``queries``, repeated ones too; fewer than ``k`` if fewer score above 0. Rare terms count for more,
    further occurrences and long documents for less. Equal scores are ranked by doc_id.
    Every row of ``docs`` counts as a document, repeated ones too. Null texts
    have no terms and are never found. An empty table on either side gives an empty
    result.

    Terms are told apart by 64-bit hashes. Each pass over ``docs`` searches for about
    two megabytes of different query texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    items = queries.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    different = items.select("text").distinct()
    passes = (different.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1

    def one_pass(number: int) -> DataFrame:
        wanted = [row.text for row in different.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()]
        sets = _term_sets(wanted)
        known = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]))
        counted = texts.select("text").mapInArrow(_holders(known), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        counts = {row.term: row.n for row in counted.collect()}
        all_terms, filled = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(known))], np.int64)
        run = _search(known, weights, [np.searchsorted(known, s) for s in sets], all_terms, filled, k)
        found = texts.mapInArrow(run, f"query int, doc_id {id_type}, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        named = spark.createDataFrame(list(enumerate(wanted)), "query int, text string")
        return materialize(top.join(named, "query").select("text", "rank", "doc_id", "score"), "best-documents")

    best = reduce(DataFrame.unionByName, map(one_pass, range(passes)))
    return items.join(best, "text").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return search(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark", "item_id", "text"))
