"""Token counts, alignment of two tokenizers and ranked search against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm.alignment import Fragment, align, joined, link_counts, ranges
from ledgerline.llm.packing import byte_letters
from ledgerline.llm.ranked_search import search
from ledgerline.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts() -> list[str | None]:
    """Made-up texts that tokenizers treat in special ways, and long random ones."""
    rng = random.Random(5)
    parts = ["the", " of", "'re", "'", "r", "e", " ", "  ", "\n", "\n\n ", "\t", "12", ".", "...", "é", "ñandú", "語", "🙂", "<|endoftext|>", "<|end", " ", "ab" * 9, "\r", "</s>", "<s>"]
    plain = [p for p in parts if p not in (" ",)]
    texts: list[str | None] = [None, "", " ", "a", "  a", "a ", "<|endoftext|>", "▁", "a▁b", "x\u0000y", "ﬁ ½", "a" * 3000, " " * 700, "\n" * 900 + "x", "é" * 900]
    texts += ["".join(rng.choices(parts, k=rng.choice([3, 30, 900]))) for _ in range(40)]
    return texts + ["".join(rng.choices(plain, k=2000)) for _ in range(6)]


def test_counts_equal_the_library(spark):
    texts = odd_texts()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    want = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    want[0, 0, 0] += 1
    docs = spark.createDataFrame([(0, None, 1), *((i, t, 1) for i, t in enumerate(texts))], "doc_id bigint, text string, n_tokens int").repartition(3)
    # Short chunks put every kind of text at a border, and long words there need wider overlaps.
    for chunk, overlap in ((1 << 15, 1 << 9), (200, 40), (90, 30)):
        assert Counter(map(tuple, count_tokens(docs, chunk=chunk, overlap=overlap).collect())) == want
    assert count_tokens(docs.limit(0)).collect() == []


def test_counts_with_a_tokenizer_that_changes_texts(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    text = "Some  WORDS and \n more, é " * 50
    want = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    assert [r.n_tokens for r in count_tokens(spark.createDataFrame([(1, text)], "doc_id int, text string"), path, 100, 20).collect()] == [want]


def plain_alignment(texts: list[str | None]) -> dict[int, tuple]:
    """Alignment by plain loops over whole texts."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    groups, holders = {}, Counter()
    for i, text in enumerate(texts):
        groups[i] = []
        if not text:
            continue
        a = [(t, bytes(byte_of[c] for c in first.id_to_token(t))) for t in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t) else second.id_to_piece(t).replace("▁", " ").encode()) for t in second.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            continue
        own, at_a, at_b = ([], []), 0, 0
        while a or b:
            side = 0 if at_a <= at_b else 1
            token, data = (a, b)[side].pop(0)
            own[side].append(token)
            at_a, at_b = at_a + len(data) * (not side), at_b + len(data) * side
            if at_a == at_b:
                groups[i].append(own)
                own = ([], [])
        holders.update({(x, y) for g in groups[i] for x in g[0] for y in g[1]})
    most = Counter()
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    out = {}
    for i, found in groups.items():
        links = [(x, y) for g in found for x in g[0] for y in g[1]]
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        out[i] = (
            sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links), sum(holders[p] == most[p[0]] for p in links),
            sum(holders[p] for p in links), hashlib.sha256(spelled.encode()).hexdigest() if found else "",
        )
    return out


def test_alignment_equals_plain_loops(spark):
    texts = odd_texts()
    want = plain_alignment(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    for size in (1 << 16, 64):
        found, pairs = align(docs, range_bytes=size)
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    assert pairs.filter("best").count() >= pairs.select("a").distinct().count() > 0
    assert align(docs.limit(0))[0].collect() == []


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(3)
    parts = [Fragment(rng.integers(0, 9, s[:, 0].sum()), rng.integers(0, 9, s[:, 1].sum()), s) for s in (rng.integers(0, 3, (n, 2)) for n in (1, 3, 1, 1, 4, 2))]
    whole = joined(parts)
    for i in range(1, len(parts)):
        again = joined([joined(parts[:i]), joined(parts[i:])])
        assert all(np.array_equal(x, y) for x, y in zip(again, whole, strict=True))


def test_ranges_cover_texts_without_blanks():
    for text in (b" " + b"x" * 1000, b" ab" * 300, b" " + "語".encode() * 200 + b" x" * 90):
        found = list(ranges(text, 64))
        assert found[0][0] == 0 and found[-1][1] == len(text)
        assert all(a[1] == b[0] for a, b in zip(found[:-1], found[1:], strict=True))
        assert all(start <= low < high <= end and text[start : start + 1] == b" " for low, high, start, end in found)


def test_link_counts_of_huge_groups(monkeypatch):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 40, (60, 2))
    a, b = rng.integers(0, 20, sizes[:, 0].sum()), rng.integers(0, 20, sizes[:, 1].sum())
    want = link_counts(a, b, sizes)
    monkeypatch.setattr("ledgerline.llm.alignment.LINKS", 300)
    assert all(np.array_equal(x, y) for x, y in zip(link_counts(a, b, sizes), want, strict=True))


def plain_ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    found = [(i, Counter(terms(t))) for i, t in docs]
    filled, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holders, out = Counter(t for _, c in found for t in c), []
    for item, text in queries:
        scores = []
        for i, own in found:
            length = 10 + 90 * own.total() * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length)) for t in set(terms(text)) & own.keys())
            scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows", [4096, 7])
def test_ranking_equals_scoring_everything(spark, monkeypatch, rows):
    monkeypatch.setattr("ledgerline.llm.ranked_search.SEGMENT_ROWS", rows)
    monkeypatch.setattr("ledgerline.llm.ranked_search.GROUP", 9)
    rng = random.Random(6)
    words = ["the", "The", "É", "é", "x1", "語", "_", "a-b", *(f"w{i}" for i in range(300))]
    texts = [" ".join(rng.choices(words, [40, 9, *[3] * 6, *(90 / (i + 3) for i in range(300))], k=rng.choice([1, 5, 40, 300]))) for _ in range(500)]
    docs = [*enumerate(texts), (500, texts[0]), (500, texts[0]), (501, None), (502, ""), (503, "- _")]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 30])))) for i in range(25)] + [(25, None), (26, ""), (27, "the"), (28, "the"), (29, "zzz"), (30, texts[7])]
    found = search(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(3),
        spark.createDataFrame(queries, "item_id int, text string"), 6,
    )
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, queries, 6)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_search_in_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([], "doc_id int, text string")
    assert search(none, docs.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert search(docs, none.withColumnRenamed("doc_id", "item_id")).collect() == []
