"""Count the tokens of texts of any length exactly.

Most texts are encoded whole. Huge ones are cut into overlapping chunks, which
separate tasks encode. A tokenizer that splits text into words from left to
right goes on from the end of a word without looking back. So where a word
starts in two neighbouring chunks, both encodings are the same from there on,
and the count changes over from one to the other. Chunks without such a place
in their overlap are encoded again with wider ones.

No word goes on across a blank after another character, so the tokens of what
stands between such blanks are remembered: most of it has been seen before.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.packing import byte_letters
from ledgerline.llm.tables import materialize, read_table

#: Code points of a chunk, and of the overlap of two chunks at first.
CHUNK, OVERLAP = 1 << 17, 1 << 9
#: Texts encoded at a time, and characters of the parts that a task remembers; both bound its memory.
ROWS, KNOWN_CHARS = 256, 1 << 24
#: Tokens that a model reads at most.
CONTEXT_TOKENS = 512


#: A blank after a character that is none, where words always end, and before more text.
BETWEEN = re.compile(r" (?<=[^\s\u2581] )(?!\Z)")


def words_from_left(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer takes text as it is and splits it by one scan from the left."""
    settings = json.loads(tokenizer.to_str())
    split = settings["pre_tokenizer"] or {}
    plain = not any(settings[part] for part in ("normalizer", "post_processor", "truncation", "padding"))
    strips = any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in settings["added_tokens"])
    return plain and not strips and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]


def unsure_end(tokenizer: Tokenizer) -> int:
    """Code points at the end of a chunk where words may look different from how they do in the whole text."""
    # A special token may be cut off there, or a word whose end depends on the two characters after it.
    return max([4, *(len(token.content) for token in tokenizer.get_added_tokens_decoder().values())])


class PartEncoder:
    """Encodes many short strings with a tokenizer that splits words from the left.

    A second library merges the same vocabulary in a fraction of the time. It
    gets what the two surely split alike: strings of printable ASCII and
    Latin letters that hold no special token.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        special = tokenizer.get_added_tokens_decoder()
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        names = [name for i, name in sorted((i, name) for name, i in model["vocab"].items()) if i not in special]
        merged = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
        self.merge = None
        # The other library takes ids for the order of merging.
        if names[-len(merged) :] == merged and set(byte_of) == set(names[: -len(merged)]):
            ranks = {bytes(map(byte_of.__getitem__, name)): model["vocab"][name] for name in names}
            words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
            self.merge = tiktoken.Encoding("parts", pat_str=words, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        first = re.escape("".join({token.content[0] for token in special.values()}))
        self.plain = re.compile(rf"(?:[\n\x20-\x7e\u00c0-\u024f]{f'(?<![{first}])' if first else ''})*\Z")

    def __call__(self, parts: list[str]) -> list[list[int]]:
        out = [self.merge(part) if self.merge and self.plain.match(part) else None for part in parts]
        other = [i for i, ids in enumerate(out) if ids is None]
        for i, found in zip(other, self.tokenizer.encode_batch_fast([parts[i] for i in other], add_special_tokens=False), strict=True):
            out[i] = found.ids
        return out


def _load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Counter:
    """Counts tokens by the parts of texts between blanks."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.encode = PartEncoder(tokenizer)
        self.known: dict[str, int] = {}
        self.chars = 0

    def __call__(self, texts: list[str]) -> list[int]:
        # All parts but the first have the blank before them.
        parts = [BETWEEN.split(text) for text in texts]
        first = map(len, self.encode([p[0] for p in parts]))
        if self.chars > KNOWN_CHARS:
            self.known, self.chars = {}, 0
        new = list({part for p in parts for part in p[1:]}.difference(self.known))
        self.known.update(zip(new, map(len, self.encode([" " + part for part in new])), strict=True))
        self.chars += sum(map(len, new)) + 32 * len(new)
        return [n + sum(map(self.known.__getitem__, p[1:])) for n, p in zip(first, parts, strict=True)]


def _count(path: str, by_parts: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(path)
        count = Counter(tokenizer) if by_parts else lambda texts: map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            yield pa.record_batch(
                [batch.column("id"), batch.column("n_bytes"), pa.array(count(batch.column("text").to_pylist()), pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    return run


def _cut(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text"), strict=True):
                text, start, n = text.as_py(), 0, 0
                while start == 0 or start + overlap < len(text):
                    piece = text[start : start + chunk]
                    yield pa.record_batch(
                        [pa.array([row.as_py()], pa.int64()), pa.array([n], pa.int64()), pa.array([start], pa.int64()),
                         pa.array([start + chunk >= len(text)]), pa.array([piece], pa.string())],
                        ["row", "chunk", "start", "last", "piece"],
                    )
                    start, n = start + chunk - overlap, n + 1

    return run


_EDGES = "row bigint, chunk bigint, last boolean, tokens bigint, head array<bigint>, head_tokens array<bigint>, tail array<bigint>, tail_tokens array<bigint>"


def _edges(path: str, chunk: int, overlap: int):
    """Of each chunk its tokens, and where words start in the overlaps, with the tokens before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(path)
        unsure = unsure_end(tokenizer)
        for batch in batches:
            for row, n, start, last, piece in zip(*(batch.column(c) for c in ("row", "chunk", "start", "last", "piece")), strict=True):
                found = tokenizer.encode(piece.as_py(), add_special_tokens=False)
                word = np.array(found.word_ids, np.int64)
                tokens = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                places = np.array([at for at, _ in found.offsets], np.int64)[tokens]
                head, tail = places <= overlap - unsure, (places >= chunk - overlap) & (places <= chunk - unsure)
                lists = [x.tolist() for x in (places[head] + start.as_py(), tokens[head], places[tail] + start.as_py(), tokens[tail])]
                yield pa.record_batch(
                    [pa.array([row.as_py()], pa.int64()), pa.array([n.as_py()], pa.int64()), pa.array([last.as_py()]), pa.array([len(word)], pa.int64()),
                     *(pa.array([x], pa.list_(pa.int64())) for x in lists)],
                    ["row", "chunk", "last", "tokens", "head", "head_tokens", "tail", "tail_tokens"],
                )

    return run


def spliced(edges: DataFrame) -> DataFrame:
    """Tokens of each text from the edges of its chunks; null where two chunks do not align.

    A text has the tokens of its last chunk, and for each pair of neighbours
    what the left one counts up to the place where they meet beyond what the
    right one does.
    """
    after = edges.select("row", (F.col("chunk") - 1).alias("chunk"), F.col("head").alias("next"), F.col("head_tokens").alias("next_tokens"))
    meet = F.array_min(F.array_intersect("tail", "next"))

    def before(places: str, tokens: str) -> F.Column:
        return F.get(tokens, (F.array_position(places, F.col("meet")) - 1).cast("int"))

    pairs = edges.drop("head", "head_tokens").join(after, ["row", "chunk"], "left").withColumn("meet", meet)
    counted = F.when(F.col("last"), F.col("tokens")).otherwise(before("tail", "tail_tokens") - before("next", "next_tokens"))
    return pairs.select("row", counted.alias("n")).groupBy("row").agg(F.when(F.bool_and(F.col("n").isNotNull()), F.sum("n")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Count the UTF-8 bytes and the tokens of every text.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes and n_tokens for each row, repeated ones too: as many tokens as
    the tokenizers library gives for the whole text without adding any. A null
    text is empty and has none. An empty table gives an empty result.

    ``tokenizer_path`` names a file of that library which every machine can
    read; by default byte_bpe_50k.json in the folder of the environment
    variable TOKENIZER_DIR. Texts of more than ``chunk`` code points are cut,
    unless the tokenizer does more than split them into words from the left.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    by_parts = words_from_left(Tokenizer.from_file(path))

    def whole(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(_count(path, by_parts), f"id {id_type}, n_bytes bigint, n_tokens bigint")

    if not by_parts:
        return whole(texts).withColumnRenamed("id", "doc_id")
    huge = materialize(texts.filter(F.char_length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "huge-texts")
    done, left = [whole(texts.filter(F.char_length("text") <= chunk))], huge
    while not left.isEmpty():
        cut = left.select("row", "text").mapInArrow(_cut(chunk, overlap), "row bigint, chunk bigint, start bigint, last boolean, piece string")
        edges = materialize(cut.repartition("row", "chunk").mapInArrow(_edges(path, chunk, overlap), _EDGES), "edges")
        counted = materialize(spliced(edges), "spliced")
        done.append(huge.select("id", "n_bytes", "row").join(counted.filter("n_tokens is not null"), "row").select("id", "n_bytes", "n_tokens"))
        left = left.join(counted.filter("n_tokens is null").select("row"), "row", "left_semi")
        # Once a chunk holds a whole text there is nothing left to align.
        chunk, overlap = 4 * chunk, min(8 * overlap, chunk)
    return reduce(DataFrame.unionByName, done).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document, and mark those too long for a model's context."""
    counted = count_tokens(read_table(spark, folder, "documents", "doc_id", "text"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
