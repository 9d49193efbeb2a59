"""Exact Jaccard self-join of texts as sets of word shingles, as components.

Candidates come from a partition of the shingle universe. Two sets of at most
``top`` shingles that are similar enough differ in at most ``errors`` of
them. All shingles are hashed into segments, so a difference spoils at most
one segment, and the hashes of whole segments serve as join keys:

* A set with more than ``errors`` non-empty segments needs only ``errors + 1``
  of them: one is equal in any similar set. It leaves out those that most other
  sets hold, too, so passages that many texts quote do not bring them together.
* A set with fewer also indexes the one-deletion neighbourhood of each
  segment. Missing a partner then takes two differences in every segment.
* If even that leaves a gap, the set's empty segments are keys, too.

Leaving out is safe because all sets rank keys alike. Of the segments that two
similar sets share, the rarest has all others before it in the order in which
either set drops keys, and neither drops that many.

Segment counts grow with the size band of a set; a set near the top of its
band is also indexed in the next one. Sets that share a key fall into one
cluster, and every cluster is verified exactly: its sets are dealt into blocks
of bounded size, and each pair of blocks is searched in one task, which
returns a spanning forest of the links, never all pairs. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm import wordhash
from ledgerline.llm.tables import materialize, read_table, releasing
from ledgerline.operators.membership import with_maybe
from ledgerline.plans.components import connected_components

#: Ratio between the largest set sizes of neighbouring bands.
BAND_RATIO = 1.4
#: Segments per difference that must be survived; leaves room for empty ones
#: and for common ones that are left out.
SLACK = 1.4
#: Keys that a task gathers before it hands them on.
KEYS_PER_BATCH = 100_000
#: Shingles of a cluster that one block may hold.
BLOCK_SHINGLES = 1_000_000

_SALT = np.uint64(0x9E3779B97F4A7C15)


def band_tops(largest: int) -> np.ndarray:
    """Largest set size of each band, up to the band that holds ``largest``."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_RATIO)))
    return np.array(tops)


def segment_keys(found: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Join keys of one set of distinct shingles, for each band that indexes it.

    With them comes the number of keys that the set can do without.
    """
    largest_partner = len(found) * 100 // percent
    tops = band_tops(largest_partner)
    band = int(np.searchsorted(tops, len(found)))
    value, keys = wordhash.mix(found), []
    for top in tops[band : band + 1 + (largest_partner > tops[band])]:
        errors = 2 * int(top) * (100 - percent) // (100 + percent)
        segments = int((errors + 1) * SLACK)
        errors = min(errors, len(found) * (100 - percent) // percent)
        home = ((value >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)
        label = wordhash.mix(np.arange(segments, dtype=np.uint64) + np.array([top], np.uint64) * _SALT)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, home, value)
        filled = np.bincount(home, minlength=segments) > 0
        whole = wordhash.mix(sums[filled] ^ label[filled])
        if filled.sum() > errors:
            keys.append((whole, int(filled.sum()) - errors - 1))
            continue
        if 2 * filled.sum() <= errors:
            whole = wordhash.mix(sums ^ label)
        keys.append((np.concatenate([whole, wordhash.mix((sums[home] - value) ^ label[home])]), 0))
    return keys


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each row."""
    for block in wordhash.words(column):
        for low, high in zip(block.bounds[:-1], block.bounds[1:], strict=True):
            yield np.unique(wordhash.shingles(block.hashes[low:high], size))


def _set_id(found: np.ndarray) -> int | None:
    """A 64-bit name of a set; None for the empty set."""
    if not len(found):
        return None
    return int(wordhash.mix(wordhash.mix(found).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def _measure(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _set_id(s)) for s in _sets(batch.column("text"), size)]
            yield pa.record_batch(
                [batch.column("id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())],
                ["id", "n_shingles", "set_id"],
            )

    return run


def _key_batch(parts: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
    sizes = [len(keys) for keys, _, _ in parts]
    keys = np.concatenate([np.empty(0, np.uint64), *(keys for keys, _, _ in parts)]).view(np.int64)
    names = np.repeat(np.array([name for _, name, _ in parts], np.int64), sizes)
    spares = np.repeat(np.array([spare for _, _, spare in parts], np.int32), sizes)
    return pa.record_batch([pa.array(keys), pa.array(names), pa.array(spares)], ["key", "set_id", "spare"])


def _index(size: int, percent: int, keys_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are indexed once
        parts, waiting = [], 0
        for batch in batches:
            for found in _sets(batch.column("text"), size):
                name = _set_id(found)
                if name is None or name in seen:
                    continue
                seen.add(name)
                for band, (keys, spare) in enumerate(keys_of(found, percent)):
                    parts.append((np.unique(keys), name, 2 * spare + band))
                    waiting += len(parts[-1][0])
                if waiting >= KEYS_PER_BATCH:
                    yield _key_batch(parts)
                    parts, waiting = [], 0
        yield _key_batch(parts)

    return run


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all similar pairs do.

    Breadth-first: each reached set is compared with the sets not yet reached
    that have a fitting size and share one of its rarest shingles. Similar sets
    always do: no set can miss more shingles than the rarest ones less one.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.cumsum(sizes) - sizes
    _, codes, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    codes = np.argsort(np.argsort(counts, kind="stable"))[codes]  # rare shingles first
    owners = np.repeat(np.arange(len(order)), sizes)
    codes = codes[np.lexsort((codes, owners))]
    rarest = sizes + 1 + -sizes * percent // 100
    entries = _runs(starts, rarest)
    holders = owners[entries][np.argsort(codes[entries], kind="stable")]
    held = np.bincount(codes[entries], minlength=len(counts))
    lists = np.cumsum(held) - held
    marks, reached, links = np.zeros(len(counts), np.uint8), np.zeros(len(order), bool), []
    for root in range(len(order)):
        queue = [] if reached[root] else [root]
        reached[root] = True
        while queue:
            at = queue.pop()
            low = int(np.searchsorted(sizes, -(-sizes[at] * percent // 100)))
            high = int(np.searchsorted(sizes, sizes[at] * 100 // percent, "right"))
            if reached[low:high].all():
                continue
            own = codes[starts[at] : starts[at] + sizes[at]]
            near = np.zeros(len(order), bool)
            near[holders[_runs(lists[own[: rarest[at]]], held[own[: rarest[at]]])]] = True
            near = np.flatnonzero(near[low:high] & ~reached[low:high]) + low
            if not len(near):
                continue
            marks[own] = 1
            common = np.add.reduceat(
                marks[codes[_runs(starts[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64
            )
            marks[own] = 0
            for new in near[100 * common >= percent * (sizes[at] + sizes[near] - common)]:
                reached[new] = True
                links.append((order[at], order[new]))
                queue.append(int(new))
    return links


def _verify(size: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            groups = zip(batch.column("cluster").to_pylist(), batch.column("blocks").to_pylist(), strict=True)
            yield from zip(groups, batch.column("set_id").to_pylist(), _sets(batch.column("text"), size), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            # An id may occur with several texts; only the one that was indexed counts.
            sets = {name: found for _, name, found in group if _set_id(found) == name}
            names = list(sets)
            for a, b in forest(list(sets.values()), percent) if len(sets) > 1 else ():
                src.append(names[a])
                dst.append(names[b])
        yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return run


def similar_text_groups(docs: DataFrame, words: int = 5, percent: int = 80, keys_of=segment_keys) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent``
    per cent or more, directly or through others.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row
    per row of ``docs``: doc_id, n_shingles (size of the set of distinct
    shingles of ``words`` words) and component_id (the smallest doc_id that
    links reach, itself included). A null, empty or blank text has no
    shingles and no links. Rows without doc_id count as texts, but name no
    component; a repeated doc_id gives one row each time. An empty table gives
    an empty result.

    ``keys_of(shingles, percent)`` gives the join keys of a set as
    :func:`segment_keys` does; similar sets that share none are only found
    through others. Sets are named by 64-bit hashes: n distinct sets give about n * n / 2**65
    false matches.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    measured = materialize(
        texts.mapInArrow(releasing(_measure(words)), f"id {id_type}, n_shingles bigint, set_id bigint"), "shingle-sets"
    )
    sets = (
        measured.filter("set_id is not null").groupBy("set_id")
        .agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"))
    )
    same_key = Window.partitionBy("key")
    common = (
        texts.mapInArrow(releasing(_index(words, percent, keys_of)), "key bigint, set_id bigint, spare int")
        .select("*", F.count("*").over(same_key).alias("n"),
                F.min("set_id").over(same_key).alias("least"), F.max("set_id").over(same_key).alias("most"))
        .filter("least != most").select("key", "set_id", "spare", "n").distinct()
    )
    most_common_first = Window.partitionBy("set_id", "spare").orderBy(F.desc("n"), "key")
    shared = (
        common.withColumn("place", F.row_number().over(most_common_first))
        .filter("place > shiftright(spare, 1)")
        .select("set_id", F.min("set_id").over(same_key).alias("first"))
        .filter("set_id != first")
        .select(F.col("first").alias("src"), F.col("set_id").alias("dst"))
        .distinct()
    )
    clusters = connected_components(materialize(shared, "shared-segments"))
    clustered = materialize(
        sets.filter("id is not null")
        .join(clusters.select(F.col("vertex").alias("set_id"), F.col("label").alias("cluster")), "set_id"),
        "clusters",
    )
    blocks = clustered.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("n_blocks")
    )
    # Only texts that are in a cluster are shuffled.
    placed = materialize(clustered.join(blocks, "cluster").select("cluster", "n_blocks", "set_id", "id"), "cluster-blocks")
    own, other = F.pmod(F.hash("set_id"), "n_blocks"), F.col("other")
    links = (
        placed.hint("merge").join(with_maybe(texts, "id", placed).filter("maybe").drop("maybe"), "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("cluster", F.format_string("%d-%d", F.least(own, other), F.greatest(own, other)).alias("blocks"), "set_id", "text")
        .repartition("cluster", "blocks").sortWithinPartitions("cluster", "blocks")
        .mapInArrow(releasing(_verify(words, percent)), "src bigint, dst bigint")
    )
    labels = connected_components(materialize(links, "similar-sets"))
    named = sets.join(labels.withColumnRenamed("vertex", "set_id"), "set_id", "left").select(
        "set_id", "id", F.coalesce("label", "set_id").alias("label")
    )
    smallest = named.groupBy("label").agg(F.min("id").alias("component_id"))
    return (
        measured.join(named.select("set_id", "label").join(smallest, "label"), "set_id", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles",
                F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share nine tenths of their three-word shingles."""
    return similar_text_groups(read_table(spark, folder, "documents", "doc_id", "text"), words=3, percent=90)


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar texts.

    All columns stay. A doc_id that occurs with several texts names as many
    documents, each kept or dropped for itself. Rows equal in doc_id and text
    are one document, and all stay if it does. Rows without doc_id are all kept.
    """
    def key(text: Column) -> Column:
        return F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64(text.cast("string")).alias("text")))

    groups = similar_text_groups(docs.select(key(F.col("text")).alias("doc_id"), "text"), words, percent)
    dropped = materialize(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    # Only documents that may be dropped are shuffled.
    rows = with_maybe(docs.select(F.struct(*docs.columns).alias("row"), key(F.col("text")).alias("doc_id")), "doc_id", dropped)
    kept = rows.filter("maybe").join(dropped, "doc_id", "left_anti").select("row")
    return rows.filter("not maybe").select("row").unionByName(kept).select("row.*")


def deduplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; ``folder`` is not read."""
    return keep_one_of_each_group(docs)
