"""Align the tokens of two tokenizers and count which ones go together.

Both token sequences of a text spell the same bytes. Places where a token of
each one ends cut them into groups, and tokens of one group are linked.

A fragment is what a byte range of a text says about this: tokens before the
first place where both begin one (their group began earlier), whole groups, and
tokens from the last such place on (their group may go on). Two fragments
join by merging the open ends where they meet, and the order of joining does not
matter. So very long texts are cut into byte ranges for separate tasks, whose
fragments are then joined level by level.

How many texts link a pair of tokens is counted over the whole corpus. Texts are
kept in blocks that name each of their pairs once, so pairs that every text
has are counted and looked up once for each block.

Both tokenizers begin a token at a blank after another character. So what
stands between such blanks is aligned once and then remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.packing import byte_letters
from ledgerline.llm.tables import materialize, read_table
from ledgerline.llm.token_counts import BETWEEN, PartEncoder

#: Bytes of a range of a long text; shorter texts are one range.
RANGE_BYTES = 1 << 16
#: Fragments joined by one task on each level.
FAN = 16
#: Bytes of text in a block of texts, texts encoded at a time, and characters of the parts that a task remembers.
BLOCK_BYTES, ROWS, KNOWN_CHARS = 1 << 23, 256, 1 << 24
#: Links spelled out at a time; bounds the memory of a task.
LINKS = 1 << 22
#: A blank after a character that is surely none. Neither tokenizer has a token that goes on across it.
_WORD_START = re.compile(rb"(?:[\x21-\x7e]|[\xc3-\xdf][\x80-\xbf]|[\xe4-\xed][\x80-\xbf]{2})(?= )")


class Fragment(NamedTuple):
    """Tokens of a byte range in order, and how many of each tokenizer every group has.

    The first group began before the range, unless it is empty, and the last one may go on after it.
    """

    a: np.ndarray
    b: np.ndarray
    sizes: np.ndarray


def joined(parts: list[Fragment]) -> Fragment:
    """The fragment of neighbouring ranges, given in order."""
    sizes = [parts[0].sizes]
    for part in parts[1:]:
        sizes[-1] = sizes[-1].copy()
        sizes[-1][-1] += part.sizes[0]
        # Without a place where both begin a token the last group just grows.
        if len(part.sizes) > 1:
            sizes.append(part.sizes[1:])
    return Fragment(np.concatenate([p.a for p in parts]), np.concatenate([p.b for p in parts]), np.concatenate(sizes))


class Tokens(NamedTuple):
    """Ids of many texts, one after the other, and how many each has."""

    ids: np.ndarray
    sizes: np.ndarray

    def of(self, texts: np.ndarray) -> Tokens:
        """Only those of the texts that are marked."""
        return Tokens(self.ids[np.repeat(texts, self.sizes)], self.sizes[texts])


class Tokenizers:
    """Both tokenizers and the bytes that their tokens stand for."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        self.encode_parts = PartEncoder(self.a)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(byte_of.get(c, 0) for c in name) for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in table], np.int64) for table in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Ids of all texts by both tokenizers, and whether both spell each text, which gets a blank before it."""
        found = self.encode_parts([" " + text for text in texts]), self.b.encode(texts, num_threads=1)
        # The second tokenizer adds the blank itself.
        out = [Tokens(np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))) for ids in found]
        whole = " ".join(["", *texts]).encode()
        same = np.ones(len(texts), bool)
        if any(b"".join(map(table.__getitem__, side.ids.tolist())) != whole for table, side in zip((self.bytes_a, self.bytes_b), out, strict=True)):
            for i, text in enumerate(texts):
                same[i] = all(b"".join(map(table.__getitem__, ids[i])) == b" " + text.encode() for table, ids in zip((self.bytes_a, self.bytes_b), found, strict=True))
        return out[0], out[1], same

    def fragment(self, a: np.ndarray, b: np.ndarray, skip: int, length: int) -> Fragment:
        """The fragment of ``length`` bytes after the first ``skip``: of all tokens that start there."""
        starts_a, starts_b = np.cumsum(self.sizes_a[a]) - self.sizes_a[a], np.cumsum(self.sizes_b[b]) - self.sizes_b[b]
        in_a, in_b = (slice(*np.searchsorted(s, [skip, skip + length])) for s in (starts_a, starts_b))
        starts_a, starts_b = starts_a[in_a], starts_b[in_b]
        both = np.intersect1d(starts_a, starts_b, assume_unique=True)
        cuts = [np.concatenate([[0], np.searchsorted(s, both), [len(s)]]) for s in (starts_a, starts_b)]
        return Fragment(a[in_a], b[in_b], np.stack([np.diff(c) for c in cuts], axis=1))


def ranges(text: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges of a text, each with the start and end of the words around it, from which its tokens follow.

    A range ends near every multiple of ``size`` that has words starting on both sides nearby; long
    stretches without such places stay in one range.
    """
    near, borders = max(1, size // 4), [(0, 0, 0)]
    for border in range(size, len(text), size):
        before = [m.end() for m in _WORD_START.finditer(text, max(0, border - near), border + 1)]
        after = _WORD_START.search(text, border, border + near)
        if before and after:
            borders.append((border, before[-1], after.end()))
    borders.append((len(text), len(text), len(text)))
    for (low, start, _), (high, _, end) in zip(borders[:-1], borders[1:], strict=True):
        yield low, high, start, end


def _added_up(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of the times of each."""
    if not len(codes):
        return codes, times
    order = np.argsort(codes, kind="stable")
    codes, times = codes[order], times[order]
    new = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[new], np.add.reduceat(times, new)


def link_counts_of_parts(text: Fragment, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked pairs of each part, how often each occurs, and its part; ``part`` has the part of each group."""
    out = []
    links = text.sizes[:, 0] * text.sizes[:, 1]
    ends = np.cumsum(text.sizes, axis=0)
    bounds = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    small = np.add.reduceat(links, bounds) <= 64
    # Most parts have few links: spell them out for many parts at once.
    at = np.flatnonzero(small[np.searchsorted(bounds, np.arange(len(part)), "right") - 1])
    if len(at):
        sizes, first = text.sizes[at], ends[at] - text.sizes[at]
        a = _runs(first[:, 0], sizes[:, 0])
        partners, starts, own = (np.repeat(x, sizes[:, 0]) for x in (sizes[:, 1], first[:, 1], part[at]))
        codes, held = np.repeat(text.a[a], partners) << 32 | text.b[_runs(starts, partners)], np.repeat(own, partners)
        order = np.lexsort((codes, held))
        codes, held = codes[order], held[order]
        new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (held[1:] != held[:-1])))
        out.append((codes[new], np.diff(np.append(new, len(codes))), held[new]))
    for i in np.flatnonzero(~small).tolist():
        low, high = bounds[i], int(np.searchsorted(part, part[bounds[i]], "right"))
        first, last = ends[low] - text.sizes[low], ends[high - 1]
        codes, times = link_counts(text.a[first[0] : last[0]], text.b[first[1] : last[1]], text.sizes[low:high])
        out.append((codes, times, np.full(len(codes), part[low])))
    codes, times, held = map(np.concatenate, zip(*out, strict=True))
    order = np.argsort(held, kind="stable")
    return codes[order], times[order], held[order]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def link_counts(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of a text, as a << 32 | b, and how often each occurs."""
    codes, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    links = sizes[:, 0] * sizes[:, 1]
    ends = np.cumsum(sizes, axis=0)
    group, done = 0, np.concatenate([[0], np.cumsum(links)])
    while group < len(sizes):
        last = max(group + 1, int(np.searchsorted(done, done[group] + LINKS, "right")) - 1)
        low, high = ends[group] - sizes[group], ends[last - 1]
        if links[group] > LINKS:  # one huge group: each distinct pair at once
            (ids_a, n_a), (ids_b, n_b) = (np.unique(x[i:j], return_counts=True) for x, i, j in zip((a, b), low, high, strict=True))
            codes.append((ids_a[:, None] << 32 | ids_b).ravel())
            times.append((n_a[:, None] * n_b).ravel())
        else:
            own = sizes[group:last]
            partners = np.repeat(own[:, 1], own[:, 0])
            first = np.repeat(ends[group:last, 1] - own[:, 1], own[:, 0])
            found = np.unique(np.repeat(a[low[0] : high[0]], partners) << 32 | b[_runs(first, partners)], return_counts=True)
            codes.append(found[0])
            times.append(found[1])
        group = last
    if len(codes) == 2:
        return codes[1], times[1]
    return _added_up(np.concatenate(codes), np.concatenate(times))


class Speller:
    """Writes groups as text: ids in order, ``,`` within a side, ``|`` between sides and ``;`` between groups."""

    def __init__(self, ids: int) -> None:
        self.parts = np.array([b"%d%s" % (i, end) for end in (b",", b"|", b";", b"\n") for i in range(ids)], object)
        self.ids = ids

    def __call__(self, text: Fragment, last: np.ndarray) -> list[bytes]:
        """The texts whose groups follow one another in ``text``; ``last`` has the last group of each."""
        ends = np.cumsum(text.sizes, axis=0)
        group_a, group_b = (np.repeat(np.arange(len(ends)), text.sizes[:, side]) for side in (0, 1))
        spelled = np.empty(len(text.a) + len(text.b), np.int64)
        mark_a, mark_b = text.a.copy(), text.b.copy()
        mark_a[ends[:, 0] - 1] += self.ids
        mark_b[ends[:, 1] - 1] += 2 * self.ids
        mark_b[ends[last, 1] - 1] += self.ids
        # Before a token stand all those of earlier groups on the other side, and for the second side those of its own group.
        spelled[np.arange(len(text.a)) + (ends - text.sizes)[group_a, 1]] = mark_a
        spelled[np.arange(len(text.b)) + ends[group_b, 0]] = mark_b
        return b"".join(self.parts[spelled].tolist()).split(b"\n")[:-1]


class Aligned(NamedTuple):
    """What is kept of an aligned text."""

    n_a: int
    n_b: int
    n_groups: int
    groups_sha256: str
    pairs: np.ndarray
    times: np.ndarray


NOTHING = Aligned(0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


def summary(text: Fragment, speller: Speller) -> Aligned:
    """Close the last group of a whole text and describe it."""
    if not len(text.a):
        return NOTHING
    text = text._replace(sizes=text.sizes[1:])
    digest = sha256(speller(text, np.array([len(text.sizes) - 1]))[0]).hexdigest()
    return Aligned(len(text.a), len(text.b), len(text.sizes), digest, *link_counts(*text))


class PartAligner:
    """Aligns texts by their parts between blanks."""

    def __init__(self, both: Tokenizers) -> None:
        self.both, self.speller = both, Speller(max(len(both.bytes_a), len(both.bytes_b)))
        self.forget()

    def forget(self) -> None:
        """Start anew; part 0 stands for all that the tokenizers spell differently."""
        self.known: dict[str, int] = {}
        self.spelled, self.chars = [b""], 0
        self.numbers = np.zeros((1, 3), np.int64)  # tokens of both sides and groups
        self.pairs, self.times, self.ends = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)

    def learn(self, new: list[str]) -> None:
        """Align parts that were not seen before, all in one go: one after the other they are a text, too."""
        if not new:
            return
        a, b, same = self.both.encode(new)
        a, b = a.of(same), b.of(same)
        self.known.update(zip(new, np.where(same, len(self.spelled) + np.cumsum(same) - 1, 0).tolist(), strict=True))
        self.chars += sum(map(len, new)) + 64 * len(new)
        if not len(a.sizes):
            return
        text = self.both.fragment(a.ids, b.ids, 0, int(self.both.sizes_a[a.ids].sum()))
        text = text._replace(sizes=text.sizes[1:])
        last = np.searchsorted(np.cumsum(text.sizes[:, 0]), np.cumsum(a.sizes))
        self.spelled += self.speller(text, last)
        groups = np.diff(np.append(-1, last))
        self.numbers = np.concatenate([self.numbers, np.stack([a.sizes, b.sizes, groups], axis=1)])
        pairs, times, held = link_counts_of_parts(text, np.repeat(np.arange(len(groups)), groups))
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(held, minlength=len(groups)))])

    def __call__(self, texts: list[str]) -> Iterator[Aligned]:
        if self.chars > KNOWN_CHARS:
            self.forget()
        split = [BETWEEN.split(text) if text else [] for text in texts]
        self.learn(list({part for parts in split for part in parts}.difference(self.known)))
        for parts in split:
            at = list(map(self.known.__getitem__, parts))
            if not at or 0 in at:
                yield NOTHING
                continue
            digest = sha256(b";".join(map(self.spelled.__getitem__, at))).hexdigest()
            different, often = np.unique(at, return_counts=True)
            n_a, n_b, groups = (often @ self.numbers[different]).tolist()
            sizes = self.ends[different] - self.ends[different - 1]
            places = _runs(self.ends[different - 1], sizes)
            yield Aligned(n_a, n_b, groups, digest, *_added_up(self.pairs[places], self.times[places] * np.repeat(often, sizes)))


_BLOCK = {
    "ids": None, "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string",
    "n_pairs": "bigint", "pairs": "bigint", "texts": "bigint",
}
_FRAGMENT = "row bigint, part bigint, whole boolean, a binary, b binary, sizes binary"


class Block:
    """Gathers aligned texts until they are handed on as one row."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.bytes = 0

    def add(self, name: pa.Scalar, text: Aligned, size: int) -> None:
        self.bytes += size + 64
        self.id_type = name.type
        self.pairs.append(text.pairs)
        self.times.append(text.times)
        self.rows.append((name.as_py(), text.n_a, text.n_b, text.n_groups, int(text.times.sum()), text.groups_sha256, len(text.pairs)))

    def take(self) -> pa.RecordBatch:
        known, at, texts = np.unique(np.concatenate([np.empty(0, np.int64), *self.pairs]), return_inverse=True, return_counts=True)
        times = np.concatenate([np.empty(0, np.int64), *self.times])
        columns = [pa.array([list(c)], pa.list_(t)) for c, t in zip(
            zip(*self.rows, strict=True), [self.id_type, *[pa.int64()] * 4, pa.string(), pa.int64()], strict=True)]
        columns += [pa.array([x], pa.list_(pa.int64())) for x in (known, texts)]
        columns += [pa.array([x.astype("<i4" if x.max(initial=0) < 1 << 31 else "<i8").tobytes()], pa.binary()) for x in (at, times)]
        self.rows, self.pairs, self.times, self.bytes = [], [], [], 0
        return pa.record_batch(columns, [*_BLOCK, "places", "times"])


def _numbers(data: pa.Scalar, n: int) -> np.ndarray:
    data = data.as_buffer()
    return np.frombuffer(data, "<i8" if len(data) == 8 * n else "<i4")


def _blocks(paths: tuple[str, str]):
    """Blocks of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_parts, block = PartAligner(Tokenizers(*paths)), Block()
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            texts = batch.column("text").to_pylist()
            for name, text, found in zip(batch.column("id"), texts, align_parts(texts), strict=True):
                block.add(name, found, len(text))
            if block.bytes > BLOCK_BYTES:
                yield block.take()
        if block.rows:
            yield block.take()

    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text"), strict=True):
                data = b" " + text.as_py().encode()
                for part, (low, high, start, end) in enumerate(ranges(data, size)):
                    numbers = [row.as_py(), part, low - start, high - low]
                    yield pa.record_batch([*(pa.array([x], pa.int64()) for x in numbers), pa.array([data[start:end]], pa.binary())], ["row", "part", "skip", "length", "words"])

    return run


def _fragment_batch(row: int, part: int, text: Fragment | None) -> pa.RecordBatch:
    a, b, sizes = text or (np.empty(0, np.int64),) * 3
    return pa.record_batch(
        [pa.array([row], pa.int64()), pa.array([part], pa.int64()), pa.array([text is not None]), *(pa.array([x.astype("<i4").tobytes()], pa.binary()) for x in (a, b, sizes))],
        ["row", "part", "whole", "a", "b", "sizes"],
    )


def _read_fragment(row: dict) -> Fragment:
    a, b, sizes = (np.frombuffer(row[c].as_buffer(), "<i4").astype(np.int64) for c in ("a", "b", "sizes"))
    return Fragment(a, b, sizes.reshape(-1, 2))


def _fragments(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(*paths)
        for batch in batches:
            for row, part, skip, length, words in zip(*(batch.column(c) for c in ("row", "part", "skip", "length", "words")), strict=True):
                a, b, same = both.encode([words.as_py().decode()[1:]])
                yield _fragment_batch(row.as_py(), part.as_py(), both.fragment(a.ids, b.ids, skip.as_py(), length.as_py()) if same[0] else None)

    return run


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the neighbouring fragments of each text; rows come in order."""
    names = ("row", "part", "whole", "a", "b", "sizes")
    rows = (dict(zip(names, values, strict=True)) for batch in batches for values in zip(*(batch.column(c) for c in names), strict=True))
    for (row, part), group in groupby(rows, key=lambda r: (r["row"].as_py(), r["part"].as_py() // FAN)):
        group = list(group)
        fits = all(r["whole"].as_py() for r in group)
        yield _fragment_batch(row, part, joined([_read_fragment(r) for r in group]) if fits else None)


def _long_blocks(path_a: str, path_b: str):
    """Blocks of texts whose fragments are joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = None
        for batch in batches:
            for i, name in enumerate(batch.column("id")):
                speller = speller or Speller(max(Tokenizer.from_file(path_a).get_vocab_size(), SentencePieceProcessor(model_file=path_b).get_piece_size()))
                row, block = {c: batch.column(c)[i] for c in ("a", "b", "sizes")}, Block()
                block.add(name, summary(_read_fragment(row), speller) if batch.column("whole")[i].as_py() else NOTHING, 0)
                yield block.take()

    return run


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up for each text what the corpus says about its links."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            n_pairs = np.array(row["n_pairs"].as_py(), np.int64)
            total = int(n_pairs.sum())
            places, times = _numbers(row["places"], total), _numbers(row["times"], total).astype(np.int64)
            counts, best = np.zeros(len(row["pairs"]), np.int64), np.zeros(len(row["pairs"]), np.int64)
            if total:
                found = row["found"].values
                at = found.field("place").to_numpy(zero_copy_only=False)
                counts[at], best[at] = found.field("texts").to_numpy(), found.field("best").to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(n_pairs)), n_pairs)
            n_best, count_sum = np.zeros(len(n_pairs), np.int64), np.zeros(len(n_pairs), np.int64)
            np.add.at(n_best, text, times * best[places])
            np.add.at(count_sum, text, times * counts[places])
            yield pa.record_batch(
                [row["ids"].values, *(row[c].values for c in ("n_a", "n_b", "n_groups", "n_links")), pa.array(n_best), pa.array(count_sum), row["groups_sha256"].values],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )


def align(docs: DataFrame, path_a: str | None = None, path_b: str | None = None, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text, and count the texts that link each pair of tokens.

    ``docs`` has doc_id and text; other columns are ignored. ``path_a`` names
    the file of a byte-level tokenizer of the tokenizers library, ``path_b``
    that of a sentencepiece model with byte pieces; by default byte_bpe_50k.json
    and piece_bpe_32k.model in the folder of the environment variable
    TOKENIZER_DIR. Both see each text after one blank.

    Returns two tables. The first has a row for each row of ``docs``, repeated
    ones too: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    to the partner, or one of those, that the first tokenizer's token has in most texts),
    count_sum (for each link the texts with this pair, added up) and groups_sha256.
    Texts that are null or empty, or that either tokenizer spells differently,
    have zeros and an empty digest. The second has a, b, texts and best: each pair of
    ids, in how many texts it is linked, and whether no other pair of a is in more.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = path_a or os.path.join(folder, "byte_bpe_50k.json"), path_b or os.path.join(folder, "piece_bpe_32k.model")
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    kinds = ", ".join(f"{name} array<{kind or id_type}>" for name, kind in _BLOCK.items()) + ", places binary, times binary"

    short = texts.filter(F.octet_length("text") < range_bytes).mapInArrow(_blocks(paths), kinds)
    long = materialize(texts.filter(F.octet_length("text") >= range_bytes).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = long.select("row", "text").mapInArrow(_cut(range_bytes), "row bigint, part bigint, skip bigint, length bigint, words binary")
    fragments = materialize(parts.repartition("row", "part").mapInArrow(_fragments(paths), _FRAGMENT), "fragments")
    most = (fragments.agg(F.max("part")).first()[0] or 0) + 1
    while most > 1:
        level = F.floor(F.col("part") / FAN)
        fragments = fragments.repartition("row", level).sortWithinPartitions("row", "part").mapInArrow(_join, _FRAGMENT)
        most = -(-most // FAN)
    joined_texts = long.select("row", "id").join(fragments, "row").mapInArrow(_long_blocks(*paths), kinds)

    blocks = materialize(short.unionByName(joined_texts).withColumn("block", F.monotonically_increasing_id()), "aligned")
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("place", "p")).select("block", "place", "p.pairs", "p.texts")
    counted = held.groupBy("pairs").agg(F.sum("texts").alias("texts")).withColumn("a", F.shiftright("pairs", 32))
    most_texts = counted.groupBy("a").agg(F.max("texts").alias("most"))
    counts = materialize(counted.join(most_texts, "a").select("pairs", "a", "texts", (F.col("texts") == F.col("most")).alias("best")), "pair-counts")
    found = held.drop("texts").join(counts, "pairs").groupBy("block").agg(F.collect_list(F.struct("place", "texts", "best")).alias("found"))
    weighed = blocks.join(found, "block", "left").mapInArrow(
        _weigh, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    )
    return weighed, counts.select("a", F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b"), "texts", "best")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of all documents."""
    return align(read_table(spark, folder, "documents", "doc_id", "text"))[0]
