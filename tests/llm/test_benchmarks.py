"""Copies of benchmark items in texts of invented words."""

from __future__ import annotations

import random

import numpy as np

from tablework.llm import benchmarks


def test_alignment_matches_plain_recurrence():
    rng = np.random.default_rng(6)
    for _ in range(30):
        a, b = (rng.integers(0, 5, rng.integers(1, 14)).astype(np.uint64) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert benchmarks.alignment_score(a, b) == table.max()


def test_finds_copies_and_leaves_others(spark):
    pick = random.Random(7)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    items = [words(40) for _ in range(6)]
    edited = items[1][:10] + ["new"] + items[1][11:20] + items[1][22:30] + ["one", "more"] + items[1][30:]
    docs = [(1, words(50) + items[0] + words(9)), (2, words(5) + edited), (3, words(300)), (4, items[2][:12] + words(80)),
            (5, items[3]), (5, items[3])] + [(i, words(3) + items[4]) for i in range(100, 180)]
    table = spark.createDataFrame([(i, " ".join(w), "x") for i, w in docs] + [(6, None, "x"), (7, "", "x"), (None, " ".join(items[5]).upper(), "x")],
                                  "doc_id long, text string, leaks string")
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] * 2 + [(90, None), (91, "w1 w2"), (92, "")],
                                  "item_id long, text string")
    got = {(r["doc_id"], x["item_id"]): x["share"] for r in benchmarks.with_leaks(table, asked).collect() for x in r["leaks"]}
    assert got.keys() == {(1, 0), (2, 1), (5, 3), (None, 5)} | {(i, 4) for i in range(100, 180)}
    assert got[1, 0] == 1 and 0.7 < got[2, 1] < 1
    assert benchmarks.with_leaks(table, asked.limit(0)).where("size(leaks) > 0").count() == 0
    assert benchmarks.with_leaks(table.limit(0), asked).count() == 0


def test_finds_copies_that_keep_few_seeds(spark):
    pick = random.Random(8)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    alone, beside, short, longer = words(40), words(40), words(5), words(40)
    every_fifth = lambda item: [f"new{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    added = longer[:6] + [w for pair in zip(longer[6:], words(34)) for w in pair][:50] + longer[31:]
    docs = [(1, words(30) + every_fifth(alone) + words(30)), (2, words(9) + every_fifth(beside)), (3, beside),
            (4, words(20) + short[:3] + ["new"] + short[4:] + words(20)), (5, words(20) + added + words(20))]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([alone, beside, short, longer])], "item_id long, text string")
    got = {(r["doc_id"], x["item_id"]): x["share"] for r in benchmarks.with_leaks(table, asked).collect() for x in r["leaks"]}
    assert got == {(1, 0): 57 / 80, (2, 1): 57 / 80, (3, 1): 1, (4, 2): 0.7, (5, 3): 55 / 80}
