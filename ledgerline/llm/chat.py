"""Format conversations for training, with shared beginnings emitted once.

Conversations that begin with the same turns share them as a path from the root
of a prefix tree. The tree's turns are laid out depth-first as one stream of
tokens. Every turn carries the position of its first token within its
conversation and the stream intervals that it may attend to, its ancestors and
itself, so training on the stream equals training on each conversation alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ledgerline.llm.tables import laid_end_to_end, materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows < or [ in the control strings of this template and of other common ones.
_CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|<\/SYS>>)"
_ESCAPE = re.compile(rf"([<\[])(\\*){_CONTROL}")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_FORMATTED = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*){re.escape(END)}", re.S)
#: The role whose texts the model learns.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, and one more where there are some."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def load_tokenizer(path: str | None) -> tuple[str, Tokenizer]:
    """A tokenizer that restores any text exactly; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return path, tokenizer


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokenizer = load_tokenizer(path)
        for batch in batches:
            parts = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                parts += [TURN + escape(role) + TEXT, escape(text), END]
            ids = [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            turns = [np.concatenate(ids[i : i + 3]) for i in range(0, len(ids), 3)]
            learned = [role == LEARNED_ROLE for role in batch.column("role").to_pylist()]
            first = [len(ids[3 * i]) if yes else 0 for i, yes in enumerate(learned)]
            last = [n + len(ids[3 * i + 1]) if learned[i] else 0 for i, n in enumerate(first)]
            yield pa.record_batch(
                [batch.column("node"), batch.column("place"), batch.column("first"), pa.array([len(t) for t in turns], pa.int64()),
                 pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array([t.tobytes() for t in turns], pa.binary())],
                ["node", "place", "first", "length", "learn_from", "learn_to", "ids"],
            )

    return run


def _attend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation down the tree; its first visit to a turn describes it."""
    interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    rank, position, seen = None, 0, []
    for batch in batches:
        starts, positions, attention = [], [], []
        for row in zip(*(batch.column(c).to_pylist() for c in ("rank", "first", "start", "length")), strict=True):
            if row[0] != rank:
                rank, position, seen = row[0], 0, []
            _, first, start, length = row
            if seen and seen[-1]["end"] == start:
                seen[-1] = {"start": seen[-1]["start"], "end": start + length}
            else:
                seen.append({"start": start, "end": start + length})
            if first == rank:
                starts.append(start)
                positions.append(position)
                attention.append(list(seen))
            position += length
        yield pa.record_batch(
            [pa.array(starts, pa.int64()), pa.array(positions, pa.int64()), pa.array(attention, pa.list_(interval))],
            ["start", "position", "attention"],
        )


def format_conversations(conversations: DataFrame, tokenizer_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Lay out all conversations as one stream of tokens.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns go by turn, then role and text; repeated rows are
    turns, too. Null roles and texts are empty, and rows without conv_id form
    one conversation. Returns two tables, both empty for an empty input:

    * segments, a row for each turn of the tree: start (of its tokens in the
      stream), length, ids (binary, little-endian unsigned 32-bit), learn_from and
      learn_to (the tokens under the loss mask, within the turn), position (of
      the first token in its conversation) and attention (stream intervals of
      its ancestors and itself).
    * paths, a row for each turn of each conversation: conv_id, place (from 1)
      and the start of its segment.
    """
    path, _ = load_tokenizer(tokenizer_path)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("place", F.row_number().over(order))
    # A turn of the tree is named by a hash of all turns up to it.
    name = [F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(so_far)) for salt in (1, 2)]
    turns = materialize(turns.select("conv_id", "place", "role", "text", F.concat_ws("-", *name).alias("node")), "turns")
    # Conversations in the order of their paths: those with a shared beginning are neighbours.
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "node"))).alias("path"), F.lit(1).alias("one"))
    ranks = materialize(laid_end_to_end(paths, ["path", "conv_id"], "one").select("conv_id", F.col("place").alias("rank")), "ranks")
    ranked = turns.join(ranks.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    tree = ranked.groupBy("node").agg(F.min("rank").alias("first"), F.first("place").alias("place"), F.first("role").alias("role"), F.first("text").alias("text"))
    encoded = materialize(
        tree.mapInArrow(_encode(path), "node string, place int, first bigint, length bigint, learn_from bigint, learn_to bigint, ids binary"), "tree"
    )
    laid = laid_end_to_end(encoded.select("first", F.col("place").alias("depth"), "node", "length"), ["first", "depth"], "length")
    laid = laid.select("node", "first", "length", F.col("place").alias("start"))
    walks = materialize(ranked.select("conv_id", "place", "rank", "node").join(laid, "node").drop("node"), "walks")
    described = (
        walks.select("rank", "place", "first", "start", "length").repartition("rank").sortWithinPartitions("rank", "place")
        .mapInArrow(_attend, "start bigint, position bigint, attention array<struct<start:bigint,end:bigint>>")
    )
    segments = encoded.drop("place", "first", "length").join(laid, "node").join(described, "start").select(
        "start", "length", "ids", "learn_from", "learn_to", "position", "attention"
    )
    return segments, walks.select("conv_id", "place", "start")


def _digest(path: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "learn_from", "learn_to")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokenizer = load_tokenizer(path)
        out = []
        for conversation, turns in groupby(rows(batches), key=lambda r: r[0]):
            whole, learned, n, learned_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, ids, start, end in turns:
                ids = np.frombuffer(ids, "<u4")
                formatted = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                role, text = map(unescape, _FORMATTED.fullmatch(formatted).groups())
                whole.update(f"{role}\n{text}\n".encode())
                under_mask = unescape(tokenizer.decode(ids[start:end].tolist(), skip_special_tokens=False))
                learned.update(under_mask.encode())
                n, learned_chars, chars = n + 1, learned_chars + len(under_mask), chars + len(formatted)
            out.append((conversation, n, whole.hexdigest(), learned_chars, learned.hexdigest(), chars))
        columns = list(zip(*out, strict=True)) or [()] * 6
        kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        if out:
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return run


def conversation_digests(segments: DataFrame, paths: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Read every conversation back from the stream's tokens and summarise it.

    Returns a row for each conversation: conv_id, n_turns, turns_sha256 (of
    role, line feed, text, line feed for each turn), loss_chars and loss_sha256
    (of all text under the loss mask) and formatted_chars.
    """
    path, _ = load_tokenizer(tokenizer_path)
    id_type = paths.schema["conv_id"].dataType.simpleString()
    return (
        paths.join(segments.select("start", "ids", "learn_from", "learn_to"), "start")
        .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "ids", "learn_from", "learn_to")
        .mapInArrow(_digest(path), f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    )
