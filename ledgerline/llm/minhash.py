"""MinHash fingerprints of texts, and near-duplicates by bands of them.

A fingerprint holds, for each of many universal hash functions, the smallest
value over the text's shingles of five words. Two texts agree in about as many
places as their shingle sets' Jaccard similarity says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerline.llm import wordhash
from ledgerline.llm.set_join import similar_text_groups

SHINGLE_WORDS = 5
PLACES = 128
#: Places in a band; sets of similarity 0.8 share a band in 998 of 1000 cases.
BAND_PLACES = 6

_SEEDS = wordhash.mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64))
_FACTORS, _OFFSETS = _SEEDS[:PLACES, None] | np.uint64(1), _SEEDS[PLACES:, None]
#: Shingles hashed by all functions at a time; their table then fits a processor cache.
_STEP = 512


def signature(shingles: np.ndarray) -> np.ndarray:
    """The fingerprint of a set of shingles, 32 bits a place; all ones for the empty set."""
    lowest = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _STEP):
        np.minimum(lowest, (shingles[i : i + _STEP] * _FACTORS + _OFFSETS).min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _signatures(texts: pa.Array) -> np.ndarray:
    rows = [
        signature(wordhash.shingles(block.hashes[low:high], SHINGLE_WORDS))
        for block in wordhash.words(texts)
        for low, high in zip(block.bounds[:-1], block.bounds[1:], strict=True)
    ]
    return np.array(rows, np.uint32).reshape(-1, PLACES)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column, an array of 128 integers, for each text column.

    ``columns`` maps text columns to the names of their fingerprints, which
    replace older columns of these names. All rows stay. The whole text counts,
    in words split at white space with A-Z lower-cased; a text of fewer than
    five words is one shingle, and null counts as empty. Texts that occur
    several times in a batch are hashed once.
    """
    kept = df.drop(*columns.values())
    schema = StructType([*kept.schema.fields, *(StructField(name, ArrayType(IntegerType())) for name in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.chunked_array([batch.column(name).fill_null("") for name in columns]).combine_chunks().dictionary_encode()
            values = _signatures(texts.dictionary)[texts.indices.to_numpy()].view(np.int32)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * PLACES)
            prints = [pa.ListArray.from_arrays(ends, pa.array(part.ravel())) for part in np.split(values, len(columns))]
            yield pa.record_batch([*batch.columns, *prints], [*batch.schema.names, *columns.values()])

    return kept.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Share of places in which two fingerprint columns agree, an estimate of the Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(PLACES))


def band_keys(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """One key for each band of a set's fingerprint; the set can do without none of them."""
    places = signature(shingles)[: PLACES // BAND_PLACES * BAND_PLACES].reshape(-1, BAND_PLACES).astype(np.uint64)
    keys = np.arange(len(places), dtype=np.uint64)
    for column in places.T:
        keys = wordhash.mix(keys + column)
    return [(keys, 0)]


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: those that share a band of their
    fingerprints are candidates, and their shingle sets decide.

    Takes and returns what :func:`~ledgerline.llm.set_join.similar_text_groups` does.
    """
    return similar_text_groups(docs, SHINGLE_WORDS, percent, band_keys)
