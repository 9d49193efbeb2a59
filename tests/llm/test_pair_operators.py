"""Set join, fingerprints and benchmark search against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerline.llm import wordhash
from ledgerline.llm.decontaminate import contaminated, drop_contaminated
from ledgerline.llm.minhash import near_duplicates, signature
from ledgerline.llm.set_join import forest, keep_one_of_each_group, segment_keys, similar_text_groups


def texts(n: int, seed: int) -> list[str | None]:
    """Random texts, many of them edited copies of others, and odd ones."""
    rng, out = random.Random(seed), [None, "", " \n", "a", "A", "a b", "a  b"]
    while len(out) < n:
        words = out[rng.randrange(7, len(out))].split() if len(out) > 20 and rng.random() < 0.7 else [f"w{rng.randrange(999)}" for _ in range(rng.choice([3, 9, 12, 40, 150]))]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"W{rng.randrange(999)}"
        out.append(" ".join(words))
    return out


def brute_force(rows: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets, group = {}, {i: i for i in rows}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    for _ in rows:
        before = dict(group)
        for a in rows:
            for b in rows:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return {i: (len(sets[i]), group[i]) for i in rows}
    return {}


def test_groups_equal_brute_force(spark):
    rows = dict(enumerate(texts(160, 3)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id bigint, text string, set_id string")
    for size, percent in ((3, 90), (5, 80)):
        found = similar_text_groups(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, percent)
    kept = keep_one_of_each_group(docs, 3, 90)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in brute_force(rows, 3, 90).items() if i == group}


def test_groups_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")], "doc_id bigint, text string")
    assert sorted(str(r.component_id) for r in similar_text_groups(docs).collect()) == ["1"] * 4
    assert similar_text_groups(docs.limit(0)).collect() == []


def test_texts_that_share_an_id_are_kept_for_themselves(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (2, "p q r s t"), (2, "p q r s t"), (None, "a b c d e"), (3, None), (3, "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:1] + rows[2:])


def needed_keys(shingles: np.ndarray, percent: int, common: int) -> set[int]:
    """Keys of a set without those it can spare; ``common`` picks an order of all keys."""
    left = set()
    for keys, spare in segment_keys(shingles, percent):
        left.update(sorted(np.unique(keys).tolist(), key=lambda k: hash((k, common)))[spare:])
    return left


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for size in [*range(5, 60), 300, 1000]:
            base = rng.integers(0, 1 << 62, size).astype(np.uint64)
            for gone in range(size * (100 - percent) // 100 + 1):
                # Whatever keys are common, those left when each set drops its most common ones still meet.
                left = [needed_keys(part, percent, common=gone) for part in (base, base[gone:])]
                assert left[0] & left[1]


def test_forest_connects_what_all_pairs_connect():
    rng = np.random.default_rng(6)
    common, sets = rng.integers(0, 1 << 62, 30).astype(np.uint64), []
    for _ in range(150):
        new = rng.integers(0, 1 << 62, int(rng.choice([1, 4, 20, 80]))).astype(np.uint64)
        base = sets[rng.integers(len(sets))] if sets and rng.random() < 0.6 else np.union1d(new, common)
        sets.append(np.union1d(base[rng.random(len(base)) > 0.05], new[:2]))

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return len(set(label)), [label.index(x) for x in label]

    for percent in (80, 90):
        pairs = [(a, b) for a in range(len(sets)) for b in range(a)
                 if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
        links = forest(sets, percent)
        assert groups(links) == groups(pairs)
        assert len(links) == len(sets) - groups(pairs)[0]


def test_fingerprints_estimate_similarity():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 62, 1000).astype(np.uint64)
    for shared in (0, 300, 800, 1000):
        b = np.concatenate([a[:shared], rng.integers(0, 1 << 62, 1000 - shared).astype(np.uint64)])
        assert abs((signature(a) == signature(b)).mean() - shared / (2000 - shared)) < 0.17


def test_bands_find_near_duplicates(spark):
    rows = dict(enumerate(texts(120, 5)))
    docs = spark.createDataFrame(list(rows.items()), "doc_id bigint, text string")
    want = brute_force(rows, 5, 80)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert sum(found[i] == want[i] for i in rows) >= 0.97 * len(rows)


def test_words_do_not_depend_on_their_neighbours():
    import pyarrow as pa

    rows = ["é b", "", None, "b  É\n", "x" * 3_000_000 + " b", "b"]
    found = [set(block.hashes[i:j].tolist()) for block in wordhash.words(pa.array(rows)) for i, j in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
    assert [len(f) for f in found] == [2, 0, 0, 2, 2, 1]
    assert all(found[5] < found[i] for i in (0, 3, 4))


def test_benchmark_items_are_found_whole_and_nearly_whole(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(rng.choice([15, 30, 31, 60])) for _ in range(12)]
    edited = items[3][:1] + ["other"] + items[3][2:]
    docs = [words(80) + items[0] + words(9), edited + words(5), items[2], items[4][: len(items[4]) // 2] + words(70), words(200), items[5] + items[6]]
    rows = [(i, " ".join(d), "x") for i, d in enumerate(docs)] + [(90, None, "x"), (91, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item string")
    benchmark = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in enumerate(items)] + [(50, None), (51, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in contaminated(docs, benchmark).collect()}
    want = {(0, 0): 80, (2, 2): 0, (5, 5): 0, (5, 6): len(items[5])}
    assert {k: v for k, v in found.items() if k[0] != 1} == want
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {3, 4, 90, 91} <= {r.doc_id for r in clean.collect()} <= {1, 3, 4, 90, 91}
    assert contaminated(docs, benchmark.limit(0)).collect() == contaminated(docs.limit(0), benchmark).collect() == []


def test_fingerprints_find_what_comparing_all_windows_finds(spark):
    rng = random.Random(11)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([15, 24, 40, 59]))] for _ in range(60)]
    docs = []
    for item in items * 5:
        edited = [w if rng.random() > 0.04 else "new" for w in item]
        docs.append([f"x{rng.randrange(99)}" for _ in range(rng.randrange(30))] + edited + ["after"] * rng.randrange(9))
    shingles = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    own = [set(shingles(item)) for item in items]
    holders = Counter(s for found in own for s in found)
    weight = lambda found: sum(np.log1p(len(items) / holders[s]) for s in found)
    want = set()
    for i, doc in enumerate(docs):
        text = shingles(doc)
        for j, item in enumerate(own):
            span = len(items[j]) - 4
            if item & set(text) and max(weight(item & set(text[k : k + span])) for k in range(max(1, len(text) - span + 1))) >= 0.8 * weight(item) - 1e-9:
                want.add((i, j))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert found <= want and len(found) >= 0.99 * len(want) > 100


def test_every_item_with_just_enough_in_common_is_found(spark):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(9000)}" for _ in range(40)] for _ in range(200)]
    # Seven of an item's 36 shingles hold one of the two new words.
    docs = [["before"] * 9 + w[:1] + ["new"] + w[2:20] + ["new"] + w[21:] + ["after"] * 9 for w in items]
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} bigint, text string")
    found = contaminated(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, round(r.similarity, 6)) for r in found) == [(i, i, round(29 / 36, 6)) for i in range(200)]
