"""Packing: exact ids, gapless sequences, and order along the curve."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.packing import WordEncoder, hilbert_key, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: case, marks, special tokens and odd white space side by side.
FRAGMENTS = ["The", "the,", " ", "\n", " ", "J̌", "É", "É", "it's", "'TIS", "x.y!?", "<|endoftext|>", "<|ENDOFTEXT|>", "Σ", "ΑΣ", "42", "日本", "\t", "...", "\x1c", "a", "İ", "w" * 90]


def test_words_are_encoded_as_whole_texts_are():
    rng, plain, encode = random.Random(5), Tokenizer.from_file(VOCABULARY), WordEncoder(VOCABULARY)
    for _ in range(1500):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_lies_in_one_piece(spark):
    texts = [None, "", "one two three", "word " * 300, "one two three"] + [f"text number {i}" for i in range(40)]
    rows = [(i if i != 3 else None, text, "extra") for i, text in enumerate(texts)] + [(2, "one two three", "extra")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    pieces = pack(docs, length=64).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    want = sorted(plain.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows)
    documents, stream = {}, sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    place, whole, got = 0, [], []
    for piece in stream:
        assert piece.sequence_id * 64 + piece.offset == place
        assert len(piece.ids) == 4 * piece.length
        place += piece.length
        whole += np.frombuffer(bytes(piece.ids), "<u4").tolist()
        assert piece.start == documents.get("n", 0)
        documents["n"] = (piece.start + piece.length) % piece.doc_tokens
        if documents["n"] == 0:
            got.append(whole)
            whole = []
    assert sorted(got) == want


def test_no_documents_make_no_pieces(spark):
    assert pack(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_other_tokenizers_see_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Some  Words,\nand more"
    piece = pack(spark.createDataFrame([(1, text)], "doc_id int, text string"), path).first()
    assert np.frombuffer(bytes(piece.ids), "<u4").tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
