"""Importance sampling on texts of invented words, with labels for a part of them."""

from __future__ import annotations

import random

from tablework.llm import quality

LABELS = "doc_id long, quality int, toxic int"


def _documents(n=1200):
    pick = random.Random(8)
    plain, bad = [f"w{i}" for i in range(400)], [f"insult{i}" for i in range(6)]
    rows = []
    for i in range(n):
        words = [pick.choice(plain) for _ in range(pick.randrange(20, 120))]
        if i % 5 == 0:
            words[::12] = [pick.choice(bad) for _ in words[::12]]
        rows.append((i, " ".join(words), "x"))
    return rows


def test_held_out_documents_are_divided(spark):
    rows = _documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, good string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 1200, 2)] + [(None, 1, 0), (2, None, None)], LABELS)
    kept = {r["doc_id"] for r in quality.importance_sample(docs, labels).collect()}
    unseen = range(1, 1200, 2)
    assert sum(i in kept for i in unseen if i % 5) > 0.97 * sum(i % 5 > 0 for i in unseen)
    assert sum(i in kept for i in unseen if i % 5 == 0) < 0.05 * 120
    assert quality.importance_sample(docs, labels, keep=100).count() == 100


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "", "b"), (2, "word", "c"), (2, "word", "c")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], LABELS)
    assert quality.importance_sample(docs, none).select(*docs.columns).count() == 4
    assert quality.importance_sample(docs.limit(0), none).count() == 0


def test_kth_largest(spark):
    values = [0.5] * 9000 + [float(i) for i in range(8000)] + [1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 7000, 8001, 9000, 17001):
        assert quality.kth_largest(table, k) == sorted(values, reverse=True)[k - 1]
