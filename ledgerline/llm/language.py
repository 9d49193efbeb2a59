"""Language identification with rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order. A text is
compared by its own most frequent n-grams: each one counts how many places it
is away from its place in the profile, or the profile's length if it is not
there. The language with the smallest sum wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from ledgerline.llm.tables import read_table, releasing

#: N-grams in a profile, of a language and of a text.
PROFILE_SIZE = 500
#: N-grams of texts that a task adds up before it hands them on.
GRAMS_PER_BATCH = 1_000_000
#: A text is in none of the languages if its score is below this share of what labelled texts of its length typically have ...
TYPICAL_SHARE = 0.5
#: ... and below what all but this share of them have, which keeps short texts, whose scores vary.
LOW_SHARE = 0.01
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = 0
    return np.fromiter(map(str.isalpha, points.tobytes().decode("utf-32-le")), bool, len(points))


def ngrams(text: str | None, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters, as numbers, and their counts.

    Words are runs of letters in lower case; pairs and triples may include the
    gap before or after a word.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    points = np.concatenate([[0], np.where(is_letter[points], points, 0), [0]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] > 0) | (points[:-1] > 0)])]
    one, two, three = points, points[1:], points[2:]
    shift = np.uint64(21)
    pairs = (one[:-1] << shift) | two
    triples = (one[:-2] << (shift + shift)) | (two[:-1] << shift) | three
    found = np.concatenate([
        one[one > 0], pairs | np.uint64(1 << 63), triples[two[:-1] > 0] | np.uint64(1 << 63 | 1 << 62) if len(one) > 2 else one[:0]
    ])
    return np.unique(found if one.any() else one[:0], return_counts=True)


def _summed(found: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> list[pa.RecordBatch]:
    parts = []
    for lang, texts in found.items():
        grams, at = np.unique(np.concatenate([t[0] for t in texts]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([t[1] for t in texts]), len(grams)).astype(np.int64)
        parts.append(pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"]))
    return parts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter = letter_table()
    found, waiting = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            found.setdefault(lang, []).append(ngrams(text.as_py(), is_letter))
            waiting += len(found[lang][-1][0])
            if waiting >= GRAMS_PER_BATCH:
                yield from _summed(found)
                found, waiting = {}, 0
    if found:
        yield from _summed(found)


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Most frequent n-grams of each language, most frequent first.

    ``labelled`` has text and lang; rows without one of them teach nothing, and
    all others are read. The result has a short list for each language.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), "text").filter("text is not null and lang is not null")
    counted = rows.mapInArrow(releasing(_count), "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = counted.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in top.filter(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Classifier:
    """Out-of-place distances of texts to all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]]) -> None:
        self.names = sorted(profiles)
        grams = {name: np.array(profiles[name], np.int64).view(np.uint64) for name in self.names}
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *grams.values()]))
        self.places = np.full((len(self.names), len(self.known)), -1)
        for i, name in enumerate(self.names):
            self.places[i, np.searchsorted(self.known, grams[name])] = np.arange(len(grams[name]))
        self.is_letter = letter_table()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible one."""
        grams, counts = ngrams(text, self.is_letter)
        if not len(grams) or not self.names:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.known, top), len(self.known) - 1)
        places = np.where(self.known[at] == top, self.places[:, at], -1)
        away = np.where(places < 0, PROFILE_SIZE, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.names[best], 1.0 - float(away[best]) / (PROFILE_SIZE * len(top))


def with_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``, predicted from the whole text.

    All columns stay, apart from older ones of these two names. A text that is
    null, empty or without letters gets ``und`` and 0. Equal distances go to
    the first language in alphabetical order.
    """
    kept = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(profiles)
        for batch in batches:
            found = [classifier.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(releasing(run), schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The quarter of the documents, by a checksum of the id, kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_limits(labelled: DataFrame, profiles: dict[str, list[int]]) -> dict[int, float]:
    """Least score of a text in one of the languages, for each bit length of its number of characters.

    ``labelled`` has text and lang, and taught the ``profiles`` nothing. Each text
    is scored whole and by its beginnings of 1, 2, 4 and so on characters, so
    lengths that few texts have get a limit too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(profiles)
        for batch in batches:
            parts = (text[: 1 << k] for text in batch.column("text").to_pylist() for k in range(len(text).bit_length() + 1))
            scored = ((len(part).bit_length(), *classifier.predict(part)) for part in parts)
            found = [(length, score) for length, name, score in scored if name != UNDETERMINED]
            yield pa.record_batch([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.float64())], ["length", "score"])

    texts = labelled.filter("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"))
    typical, low = F.percentile_approx("score", 0.5), F.percentile_approx("score", LOW_SHARE)
    rows = texts.mapInArrow(releasing(run), "length int, score double").groupBy("length").agg(F.least(typical * TYPICAL_SHARE, low).alias("limit")).collect()
    return {row.length: row.limit for row in rows}


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the languages of the labels.

    Profiles are learned from ``docs`` itself, and the least scores from a
    quarter of it by profiles of the rest; ``folder`` is not read. Without
    labels there is nothing to judge by, and all documents with letters stay.
    Returns the columns of ``docs``.
    """
    limits = learn_limits(docs.filter(held_out()), learn_profiles(docs.filter(~held_out())))
    profiles, longest = learn_profiles(docs), max(limits, default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(profiles)
        for batch in batches:
            kept = []
            for text in batch.column("text").to_pylist():
                if not classifier.names:
                    kept.append(any(map(str.isalpha, text or "")))
                    continue
                name, score = classifier.predict(text)
                kept.append(name != UNDETERMINED and score >= limits.get(min(len(text).bit_length(), longest), 0.0))
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(releasing(run), docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; profiles come from three quarters of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    profiles = learn_profiles(docs.filter(~held_out()))
    return with_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
