"""Repeated passages in texts of invented words, and the windows behind them."""

from __future__ import annotations

import random
import time

import numpy as np

from tablework.llm import passages
from tablework.llm.storage import written


def test_windows_cover_every_stretch_once():
    rng = np.random.default_rng(1)
    for size in (0, 5, 9, 40, 120):
        values = rng.integers(0, 10**6, size).astype(np.uint64)
        windows = passages.compact_windows(values, 6)
        for i in range(size):
            for j in range(i + 5, size):
                at = [w for w in windows if w[0] <= i <= w[1] <= j <= w[2]]
                assert len(at) == 1 and values[at[0][1]] == values[i:j + 1].min()


def _parts(own, first):
    return passages.matching_parts(passages.equal_runs(own, first, np.array([0]), np.array([0])))


def test_matching_parts():
    same = np.array([True] * 60 + [False] * 5 + [True] * 60 + [False] * 80 + [True] * 30)
    own = np.arange(len(same))
    assert _parts(own, np.where(same, own, -1)) == [(0, 125, 0)]
    assert _parts(np.arange(80), np.full(80, -1)) == [] == _parts(own[:0], own[:0])
    same = np.array([True] * 300 + [False] * 90 + [True] * 55)  # the long part does not hide the short one
    own = np.arange(len(same))
    assert _parts(own, np.where(same, own, -1)) == [(0, 300, 0), (390, 445, 390)]
    # Two short runs are one part if that shares enough.
    assert _parts(own[:50], np.where(own[:50] // 5 == 4, -1, own[:50])) == [(0, 50, 0)]


def test_parts_by_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(300):
        lengths, gaps = rng.integers(1, 12, 6), rng.integers(1, 6, (6, 2))
        runs, own, first = [], 0, 0
        for length, (a, b) in zip(lengths.tolist(), gaps.tolist()):
            runs.append((own, first, length))
            own, first = own + length + a, first + length + b
        fits = [(i, k) for i in range(6) for k in range(i, 6) if 7 * sum(lengths[i:k + 1]) >= 3 * (
            runs[k][0] + runs[k][2] - runs[i][0] + runs[k][1] + runs[k][2] - runs[i][1])]
        longest = max(runs[k][0] + runs[k][2] - runs[i][0] for i, k in fits)
        assert max(end - start for start, end, _ in passages.matching_parts(runs, 1)) == longest


def test_short_edited_passages_and_partial_first_documents(spark):
    pick = random.Random(5)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    rows, edited, repeats = [], set(), set()
    for i in range(0, 1200, 6):
        text = words(pick.randrange(54, 120))
        places = [len(text) // 2] if len(text) < 105 else [len(text) // 3, 2 * len(text) // 3]
        rows += [(i, words(30) + text + words(30)), (i + 1, words(9) + [f"new{i}" if k in places else w for k, w in enumerate(text)] + words(40))]
        edited.add((i + 1, i))
        whole = words(60)
        rows += [(i + 2, words(20) + whole[:45] + words(20)), (i + 3, words(10) + whole + words(20)), (i + 4, words(30) + whole)]
        repeats.add((i + 4, i + 3))
    found = passages.find_repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    got = {(r["doc_id"], r["first_id"]) for r in found.collect()}
    assert len(got & edited) >= 0.9 * len(edited) and len(got & repeats) >= 0.95 * len(repeats), (len(got & edited), len(got & repeats))
    assert got <= edited | repeats


def test_added_and_missing_words(spark):
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    one, two, three = words(90), words(90), words(450)
    added = [w for i in range(0, 450, 45) for w in [*three[i:i + 45], f"new{i}"]][:-1]
    rows = [(1, one), (2, words(20) + one[:45] + ["new"] + one[45:] + words(9)), (3, two), (4, words(7) + two[:45] + two[46:]),
            (5, words(30) + three), (6, words(3) + added + words(3))]
    found = passages.find_repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(2, 20, 111, 1, 0), (4, 7, 96, 3, 0), (6, 3, 462, 5, 30)]


def test_planted_passages(spark):
    pick = random.Random(2)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    shared, edited = words(60), words(90)
    changed = edited[:45] + ["other"] + edited[46:]
    rows = [(1, words(30) + shared + words(200)), (2, words(100) + shared), (3, shared + words(10)), (4, words(400)),
            (5, edited + words(20)), (6, words(50) + changed), (7, words(20) + shared[:40] + words(70))]
    copies = [(i, rows[3][1]) for i in range(100, 140)]
    table = [(i, " ".join(w), "x") for i, w in rows + copies] + [(8, None, "x"), (9, "", "x"), (None, " ".join(shared), "x"), (4, " ".join(rows[3][1]), "x")]
    found = passages.find_repeated_passages(spark.createDataFrame(table, "doc_id long, text string, low string")).collect()
    got = {(r["doc_id"], r["first_id"]): (r["start"], r["end"], r["first_start"]) for r in found}
    assert got[2, 1] == (100, 160, 30) and got[3, 1] == (0, 60, 30) and got[6, 5] == (50, 140, 0)
    assert {k for k in got} == {(2, 1), (3, 1), (6, 5)} | {(i, 4) for i in range(100, 140)}
    assert got[120, 4] == (0, 400, 0)


def test_copies_name_the_first_document(spark):
    pick = random.Random(4)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    own, other, short = words(80), words(70), words(20)
    rows = [(1, other + words(60)), (2, own + other), (3, own + other), (3, own + other), (3, words(90)), (4, short), (5, short)]
    table = [(i, " \t" + " ".join(w)) for i, w in rows] + [(6, " "), (7, " ")]
    found = passages.find_repeated_passages(spark.createDataFrame(table, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(2, 80, 150, 1, 0), (3, 0, 150, 2, 0)]


def test_empty(spark):
    assert passages.find_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_written_step_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.endswith(".data")}

    before, setting = shuffled(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    kept = spark.conf.get(setting)
    table = written(spark.range(1000).repartition(3, "id"), "shuffled")
    until = time.monotonic() + 10  # files are removed in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and spark.conf.get(setting) == kept
    assert table.count() == 1000
