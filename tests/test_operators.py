"""Skew-safe operators against brute-force Python on built rows with a hot key, ties and nulls."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tablework.operators.relational import (consecutive_index, intersect_by_key, latest_per_key, one_per_key,
                                            ranks_within_groups, remove_matching_rows)


def _rows(seed: int = 5, n: int = 3000):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 40)}"
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 40), minutes=rnd.choice([0, 0, 30]))
        amount = None if rnd.random() < 0.05 else rnd.randint(-50, 500)
        rows.append((i, key, ts, amount))
    return rows


SCHEMA = "id long, k string, ts timestamp_ntz, amount long"


def test_latest_per_key_and_dedupe(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "b"), ("b", 2, "z"), ("b", 2, "z")]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], [-F.col("t"), F.col("v")]).collect()}
    assert got == {"a": (3, "b"), "b": (2, "z")}
    assert one_per_key(df.where("k = 'b'"), ["k"]).count() == 1


def test_consecutive_index_and_ranks(spark):
    rows = [(i, "g" if i % 3 else "h", (i * 7) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    idx = {r["id"]: r["row_index"] for r in consecutive_index(df, ["v", "id"]).collect()}
    assert [i for i, _ in sorted(idx.items(), key=lambda t: t[1])] == [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]
    ranks = {r["id"]: r for r in ranks_within_groups(df, "g", "v", "id").collect()}
    for grp in ("g", "h"):
        members = sorted([r for r in rows if r[1] == grp], key=lambda r: (-r[2], r[0]))
        vals = [m[2] for m in members]
        for pos, m in enumerate(members, start=1):
            got = ranks[m[0]]
            assert got["row_number"] == pos
            assert got["rank"] == vals.index(m[2]) + 1
            assert got["dense_rank"] == len(set(vals[: vals.index(m[2]) + 1]))


def test_row_removal_and_intersection(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b"), (3, "b")], "x long, y string")
    right = spark.createDataFrame([(1, None), (3, "b")], "x long, y string")
    assert sorted(tuple(r) for r in remove_matching_rows(left, right).collect()) == [(2, "a")]
    a = spark.createDataFrame([(1, "l1"), (1, "l2"), (2, "l3")], "k long, v string")
    b = spark.createDataFrame([(1, "r1"), (5, "r2")], "k long, v string")
    assert sorted(tuple(r) for r in intersect_by_key(a, b, "k").collect()) == [(1, "l1"), (1, "l2"), (1, "r1")]


def test_range_lookup_sorted_path_matches_broadcast_path(spark):
    from tablework.operators.relational import range_lookup

    # Bounds and keys made up for the test, including keys equal to bounds and keys past the last bound.
    bounds = spark.createDataFrame([("B99", "b"), ("D99", "d"), ("K00", "k"), ("Q50", "q")], "ub string, c string")
    keys = spark.createDataFrame([(x,) for x in ["A10", "B99", "C00", "D99", "D990", "J", "K00", "Q50", "Z00", None]],
                                 "p string")
    small = {r["p"]: r["c"] for r in range_lookup(keys, "p", bounds, "ub", "c").collect()}
    large = {r["p"]: r["c"] for r in range_lookup(keys, "p", bounds, "ub", "c", max_bounds=0).collect()}
    assert small == large
    assert small["B99"] == "b" and small["C00"] == "d" and small["D990"] == "k" and small["Z00"] is None


def test_range_lookup_sorted_across_buckets(spark):
    from tablework.operators.relational import _range_lookup_sorted, range_lookup

    # Made-up bounds and keys; buckets of two rows force answers to come from later buckets.
    bounds = spark.createDataFrame([("C", "c"), ("M", "m"), ("T", "t")], "ub string, c string")
    keys = spark.createDataFrame([(x,) for x in "ABDEFGHKLNOPRSUVZ"], "p string")
    want = {r["p"]: r["c"] for r in range_lookup(keys, "p", bounds, "ub", "c").collect()}
    got = {r["p"]: r["c"] for r in _range_lookup_sorted(keys, "p", bounds, "ub", "c", bucket_rows=2).collect()}
    assert got == want
