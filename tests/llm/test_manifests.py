"""Manifests against trees built with hashlib."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tablework.llm import manifests

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf its siblings level by level as (those before, those after)."""
    nodes, where, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for path, at in zip(paths, where):
            path.append((runs[at // 2][:at % 2], runs[at // 2][at % 2 + 1:]))
        nodes, where = [H(*run) for run in runs], [at // 2 for at in where]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for group, key, leaf, changed in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf, changed))
    trees = {group: _tree([leaf for _, leaf, _ in found]) for group, found in groups.items()}
    root, tops = _tree([top for top, _ in trees.values()])
    out = []
    for (group, found), above in zip(groups.items(), tops):
        for (key, leaf, changed), path in zip(found, trees[group][1]):
            current = changed
            for before, after in path + above:
                current = H(*before, current, *after)
            out.append((group, key, leaf, changed, trees[group][0], root, H(*[s for b, a in path + above for s in b + a]), current))
    return out


def _rows(sizes):
    pick = random.Random(3)
    rows = []
    for group, size in sizes.items():
        for key in range(size):
            leaf = H(str(group), str(key))
            rows.append((group, key - 2, leaf, H(leaf) if pick.random() < 0.2 else leaf))
    return rows


@pytest.mark.parametrize("height,sizes", [
    (2, {"de": 37, "é": 1, None: 5, "": 16, "a": 17, "b": 2, "c": 4, "d": 64, "e": 65}),
    (12, {"en": 4100, "fr": 3}), (12, {"en": 1}), (12, {"en": 2}), (1, {str(i): 1 for i in range(9)})])
def test_matches_hashlib(spark, height, sizes):
    rows = _rows(sizes)
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, doc_id long, leaf string, replacement string, tree string")
    got = manifests.prove_rows(table, "lang", "doc_id", height=height).collect()
    order = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, got), key=order) == sorted(_expected(rows), key=order)


def test_odd_rows(spark):
    rows = [("en", None, H("a"), H("a")), ("en", 1, H("b"), H("c")), ("en", 1, H("b"), H("c")), ("en", None, H("0"), H("a"))]
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, replacement string")
    assert sorted(map(str, map(tuple, manifests.prove_rows(table, "lang", "doc_id").collect()))) == sorted(map(str, _expected(rows)))
    assert manifests.prove_rows(table.limit(0), "lang", "doc_id").count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(-5, None, "é:"), (1, "", "x" * 300_000)], "n long, a string, b string")
    assert [r[0] for r in row.select(manifests.row_digest("n", "a", "b")).collect()] == [H("2:-5-3:é:"), H("1:10:300000:" + "x" * 300_000)]


def test_kept_states_are_those_of_the_hash():
    leaves = np.arange(24, dtype=np.uint32).reshape(8, 3)
    levels, states = manifests.grown(leaves, -1)
    names = manifests._names(leaves)
    assert manifests._names(levels[1]) == [H(names[0], names[1]), H(names[2])]
    resumed = manifests.resumed(states[0][1][:, :1], manifests._text(leaves[:, 1:2]))
    assert manifests._names(manifests.resumed(resumed, manifests._end(np.array([2])))) == [H(names[0], names[1])]
