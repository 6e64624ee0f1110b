"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from tablework.llm import near_duplicates as near


def _brute(rows):
    """[(doc_id, set size, smallest id of the component)] of rows with ids."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((d, len(s), smallest[find(i)] if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def _documents():
    pick = random.Random(4)
    words = lambda n: [f"w{pick.randrange(10**5)}" for _ in range(n)]
    rows, line = [], " ".join(words(12))
    base = words(120)
    for i in range(330):  # one large group of edited copies
        copy = list(base)
        for _ in range(pick.randrange(5)):
            copy[pick.randrange(120)] = "changed" + str(i)
        rows.append((1000 + i, " ".join(copy)))
    for i in range(40):
        short = words(pick.choice([1, 3, 5, 6, 9, 30, 60]))
        rows += [(i * 3, " ".join(short)), (i * 3 + 1, " ".join(short + words(pick.randrange(4)))),
                 (i * 3 + 2, line + "\n" + " ".join(words(20)))]
    return rows + [(500, None), (501, ""), (502, " \n"), (503, "A b"), (504, "a B"), (505, "a b"), (506, "x " * 30_000)]


def test_matches_all_pairs(spark):
    rows = _documents()
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component int")
    assert sorted(map(tuple, near.near_duplicate_components(table).collect())) == _brute(rows)


def test_tree_keeps_every_similar_pair():
    rng = np.random.default_rng(5)
    base = rng.choice(10**6, 300, replace=False)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:rng.integers(200, 300)], rng.integers(10**6, 10**7, rng.integers(0, 80))]))
            for _ in range(90)]
    bits = np.zeros((90, near.BITS), bool)
    for row, s in zip(bits, sets):
        row[s % near.BITS] = True
    sizes = np.array([len(s) for s in sets])
    a, b, _ = near.tree_pairs(sizes, np.packbits(bits, axis=1).view(np.uint64), np.arange(90))
    found = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    for i in range(90):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 75 * (sizes[i] + sizes[j] - common):
                assert frozenset((i, j)) in found


def test_stage_keeps_one_of_each(spark):
    text = " ".join(f"v{i}" for i in range(40))
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (9, text + " more", "c"), (7, "other text", None), (None, text, "d"), (8, None, "e")]
    kept = near.keep_one_of_each_component(spark, spark.createDataFrame(rows, "doc_id long, text string, n_shingles string"), "")
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 7, 8]
    assert near.near_duplicate_components(kept.limit(0)).count() == 0


def test_stage_keeps_different_texts_under_one_id(spark):
    one, other = (" ".join(f"{kind}{i}" for i in range(40)) for kind in "ab")
    rows = [(1, one), (1, other), (2, other + " more"), (1, one), (3, None), (3, None), (3, "")]
    kept = near.keep_one_of_each_component(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, other), (3, None), (3, "")], key=str)
