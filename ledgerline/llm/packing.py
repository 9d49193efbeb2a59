"""Pack documents into fixed-length token sequences, neighbours together.

Each document's token counts are a vector; random signs project it to a few
dimensions, and a Hilbert curve through that space gives one sort key.
Documents laid end to end along the curve and cut at multiples of the sequence
length fill every sequence but the last, and documents that share a sequence
have similar vocabulary.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import wordhash
from ledgerline.llm.tables import laid_end_to_end, materialize, read_table, releasing

SEQUENCE_LENGTH = 4096
#: Token that ends each document.
END_ID = 2
DIMENSIONS, BITS = 4, 8
#: Encoded words that a worker remembers, and the longest of them, in bytes.
CACHED_WORDS, CACHED_BYTES = 350_000, 48
#: Rows encoded at a time; bounds the memory of a task.
ROWS = 250


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for the letters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Right for tokenizers that lower-case, drop white space and split letters
    from punctuation before they merge.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self._merges()
        self.ends = {c.encode(): array("I", self.tokenizer.encode(c, add_special_tokens=False).ids).tobytes() for c in ".,;:!?"}
        self.known: dict[bytes, bytes] = {b"": b""}

    def _merges(self):
        """The merges alone, by a library that takes ids for their order; a zero byte stands for the end of a word."""
        model = json.loads(self.tokenizer.to_str())["model"]
        byte_of, end = {letter: byte for byte, letter in byte_letters().items()}, model["end_of_word_suffix"]
        ranks = {}
        for name, i in model["vocab"].items():
            letters = name.removesuffix(end)
            if set(letters) <= set(byte_of) and not name.startswith("<|"):
                ranks[bytes(map(byte_of.__getitem__, letters)) + b"\0" * name.endswith(end)] = i
        return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _word(self, part: bytes) -> bytes | None:
        """Ids of a whole lower-case word, which needs no step but the merges; None for all else."""
        word = part.decode()
        if word.isalpha() and word.islower() and (part.isalpha() or is_normalized("NFC", word)):
            return array("I", self.merge(word + "\0")).tobytes()
        return None

    def _learn(self, new: set[bytes]) -> None:
        known, other = self.known, []
        for part in new:
            ids = self._word(part)
            if ids is None and part[-1:] in self.ends:
                # Punctuation never joins the letters before it.
                ids = known.get(part[:-1]) or self._word(part[:-1])
                ids = ids and part[-2:-1].isalpha() and ids + self.ends[part[-1:]] or None
            if ids is None:
                other.append(part)
            else:
                known[part] = ids
        for part, found in zip(other, self.tokenizer.encode_batch_fast([p.decode() for p in other], add_special_tokens=False), strict=True):
            known[part] = array("I", found.ids).tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as unsigned 32-bit integers."""
        split = []
        for text in texts:
            data = text.encode()
            # Lower case may compose with a combining mark where upper case doesn't; special tokens keep their case.
            if not (b"\xcc" in data or b"\xcd" in data or b"<|" in data):
                data = data.lower()
            split.append(data.replace(b"\n", b" ").split(b" "))
        if len(self.known) >= CACHED_WORDS:
            self.known = {b"": b""}
        new = set().union(*split).difference(self.known)
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > CACHED_BYTES:
                del self.known[part]
        return out


class TextEncoder:
    """Encodes whole texts, with any tokenizer."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as unsigned 32-bit integers."""
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encoder(path: str) -> WordEncoder | TextEncoder:
    """The faster encoder that is right for a tokenizer."""
    settings = json.loads(Tokenizer.from_file(path).to_str())
    by_words = "Lowercase" in json.dumps(settings["normalizer"]) and settings["model"].get("end_of_word_suffix")
    return (WordEncoder if by_words else TextEncoder)(path)


def hilbert_key(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit integer coordinates.

    ``coordinates`` has a row per point. From the highest bit down, each level
    appends the Gray-code rank of the point's sub-cube, then turns and mirrors
    the coordinates so that the curve enters the next level where it left off.
    """
    x = coordinates.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def project(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Token counts of each document, scaled to length 1 and projected by random signs.

    ``ids`` has the tokens of all documents, one after the other, and ``sizes`` how many each has.
    """
    found = np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | ids)
    new = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    counts, doc = np.diff(np.append(new, len(found))).astype(float), found[new] >> 32
    signs = wordhash.mix((found[new] & 0xFFFFFFFF).astype(np.uint64) + np.uint64(1))
    length = np.sqrt(np.bincount(doc, counts**2, len(sizes)))
    along = [np.bincount(doc, counts * (((signs >> np.uint64(d)) & np.uint64(1)) * 2.0 - 1.0), len(sizes)) / length for d in range(DIMENSIONS)]
    return np.stack(along, axis=1)


def _encode(path: str, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path), np.array([END_ID], "<u4").tobytes()
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            found = [ids + end for ids in encode([text or "" for text in batch.column("text").to_pylist()])]
            sizes = np.array([len(ids) // 4 for ids in found], np.int64)
            points = project(np.frombuffer(b"".join(found), "<u4").astype(np.int64), sizes)
            cells = np.floor((1 << BITS) / (1 + np.exp(-1.7 * points))).clip(0, (1 << BITS) - 1)
            packed = [np.frombuffer(ids, "<u4").astype(width).tobytes() for ids in found]
            yield pa.record_batch(
                [batch.column("row"), batch.column("id"), pa.array(hilbert_key(cells, BITS)), pa.array(sizes), pa.array(packed, pa.binary())],
                ["row", "id", "curve", "doc_tokens", "ids"],
            )

    return run


def _cut(length: int, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            rows, starts, lengths, places, pieces = [], [], [], [], []
            for i, (ids, place) in enumerate(zip(batch.column("ids"), batch.column("place").to_pylist(), strict=True)):
                ids, start = np.frombuffer(ids.as_buffer(), width).astype("<u4"), 0
                while start < len(ids):
                    piece = ids[start : start + length - (place + start) % length]
                    rows.append(i)
                    starts.append(start)
                    lengths.append(len(piece))
                    places.append(place + start)
                    pieces.append(piece.tobytes())
                    start += len(piece)
            at, places = pa.array(rows, pa.int64()), np.array(places, np.int64)
            yield pa.record_batch(
                [batch.column("id").take(at), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()),
                 batch.column("doc_tokens").take(at), pa.array(places // length), pa.array(places % length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def pack(docs: DataFrame, tokenizer_path: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut documents into pieces of sequences of ``length`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    piece: doc_id, start (tokens of the document before it), length, ids
    (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and offset
    in the sequence. Every row of ``docs`` is packed once, repeated rows and
    rows without doc_id too. A null text is empty: only its end token is packed. An
    empty table gives an empty result. ``tokenizer_path`` names a file of the
    tokenizers library that every machine can read; by default
    word_bpe_49k.json in the folder of the environment variable TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    width = "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    encoded = materialize(
        texts.mapInArrow(releasing(_encode(path, width)), f"row bigint, id {id_type}, curve bigint, doc_tokens bigint, ids binary"), "tokens"
    )
    # Only keys and lengths are sorted.
    places = laid_end_to_end(encoded.select("curve", "row", "doc_tokens"), ["curve", "row"], "doc_tokens").select("row", "place")
    return encoded.select("row", "id", "doc_tokens", "ids").join(places, "row").mapInArrow(
        releasing(_cut(length, width)),
        f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all of ``docs``; ``folder`` is not read."""
    return pack(docs)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents; a checksum stands for the ids of each piece."""
    pieces = pack(read_table(spark, folder, "documents", "doc_id", "text"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
