"""Settlement, visits, order-line and audit jobs against DuckDB, and their operators on rows that are hard for them."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.operators.categories import category_values
from tablework.operators.similar import closest_strings
from tablework.operators.together import pair_counts
from tablework.plans import callsigns, charges, lineitems
from tests.support import assert_same, duck_for


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_strings_by_full_comparison(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("AB1Ｑ😀") for _ in range(pick.randrange(1, 8)))
    known, texts = {word() for _ in range(60)} | {""}, {word() for _ in range(300)} | {"A" * 200, "AB" * 5}
    got = closest_strings(spark.createDataFrame([(t,) for t in texts], "t string"), "t",
                          spark.createDataFrame([(k,) for k in known], "k string"), "k")
    best = {t: min((_edits(t, k), k.encode(), k) for k in known) for t in texts}
    assert {r["t"]: (r["distance"], r["suggestion"]) for r in got.collect()} == {t: (d, k) for t, (d, _, k) in best.items() if d <= 2}
    assert got.schema["distance"].dataType.simpleString() == "int"


def test_callsign_corrections(spark, odd):
    con = duck_for(odd)
    signs = {r[0] for r in con.execute("SELECT DISTINCT upper(callsign) FROM qso_records").fetchall()}
    tokens = Counter(t.upper() for (line,) in con.execute("SELECT line FROM callsign_lines").fetchall() for t in line.split(" ") if t)
    got = {r["token"]: r for r in callsigns.callsign_corrections(spark, odd).collect()}
    assert got.keys() == tokens.keys() - signs
    for token in random.Random(2).sample(sorted(got), min(len(got), 150)):
        distance, _, sign = min((_edits(token, s), s.encode(), s) for s in signs)
        want = (tokens[token], sign, distance) if distance <= 2 else (tokens[token], None, None)
        assert tuple(got[token])[1:] == want, token


def test_pair_counts_of_a_large_basket(spark):
    rows = [(1, i) for i in range(60)] + [(2, i) for i in (3, 5, 58)] + [(3, 7)]
    want = Counter(p for o in (1, 2, 3) for p in itertools.combinations(sorted(i for b, i in rows if b == o), 2))
    held = spark.createDataFrame(rows, "o long, p long")
    got = pair_counts(held, "o", "p", part=8)
    assert {(r["a"], r["b"]): r["together"] for r in got.collect()} == want


def test_pair_counts_dealt_out_by_their_first_item(spark):
    rows = [(1, i) for i in range(60)] + [(2, i) for i in (3, 5, 58)] + [(3, 7)]
    want = Counter(p for o in (1, 2, 3) for p in itertools.permutations([i for b, i in rows if b == o], 2))
    held = spark.createDataFrame(rows, "o long, p long")
    got = pair_counts(held, "o", "p", part=8, tasks=5, spread=F.col("b") % 3)
    assert {(r["a"], r["b"]): r["together"] for r in got.collect()} == want
    assert len(got.collect()) == len(want)


def test_parts_bought_together_are_counted_and_ranked_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lineitems, "COMMON", 20)
    monkeypatch.setattr(lineitems, "PAIRS", 20)
    rnd = random.Random(4)
    # Part 0 is in most orders; some lines come twice, some lack their part or order.
    rows = [(o, p) for o in range(60) for p in [0] * (o % 5 > 0) + [None] * (o % 7 == 0) + [rnd.randint(1, 30) for _ in range(o % 6)]]
    rows += rows[::9] + [(None, 1), (None, 2)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "l_orderkey long, l_partkey long").write.parquet(f"{folder}/lineitem.parquet")
    found = lineitems.parts_bought_together(spark, folder)
    plan = found._jdf.queryExecution().executedPlan().toString()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lineitem AS SELECT * FROM read_parquet('{folder}/lineitem.parquet/*.parquet') WHERE l_orderkey IS NOT NULL")
    assert_same(found, con, lineitems.PARTS_BOUGHT_TOGETHER_SQL)
    held = {r for r in rows if None not in r}
    pairs = sum(n * (n - 1) for n in Counter(o for o, _ in held).values())
    # Pairs are moved once, to tasks whose number follows theirs.
    moved = re.findall(r"hashpartitioning\(a#\d+, \w+#\d+, (\d+)\)", plan)
    assert moved == [str(max(spark.sparkContext.defaultParallelism, -(-pairs // 20)))]


def test_columns_with_too_many_values_end_early(spark):
    rows = spark.range(5000, numPartitions=4).select(
        (F.col("id") % 20).alias("few"), (F.col("id") % 21).alias("many"), F.col("id").alias("all"),
        F.when(F.col("id") > 4990, F.col("id") / 2).alias("late"), F.lit(None).cast("int").alias("none"),
        F.floor(F.col("id") / 240).alias("spread"))
    got = category_values(rows, ["few", "many", "all", "late", "none", "spread"]).groupBy("column_name").agg(
        F.count("*"), F.sum("lines")).collect()
    assert sorted(map(tuple, got)) == [("few", 20, 5000), ("late", 9, 9)]


def test_audit_sample(spark, sf001, sf0001):
    con = duck_for(sf001)
    rows = charges.charge_audit_sample(spark, sf001).collect()
    population = con.execute("SELECT DISTINCT charge_id, imsi, item, amount, charged_at FROM charges").fetchall()
    assert len(rows) == 1000 == len({r["charge_id"] for r in rows}) and set(map(tuple, rows)) <= set(population)
    drawn, shares = Counter(r["item"] for r in rows), Counter(r[2] for r in population)
    for item, n in shares.items():
        p = n / len(population)
        assert abs(drawn[item] - 1000 * p) <= 5 * np.sqrt(1000 * p * (1 - p)) + 1
    few = duck_for(sf0001).execute("SELECT COUNT(DISTINCT charge_id) FROM charges").fetchone()[0]
    assert charges.charge_audit_sample(spark, sf0001, few + 5).count() == few


def test_chi_square_tail(spark):
    for half, x in ((1, 3.0), (4, 7.5), (4, 40.0)):
        t = np.linspace(x, x + 400, 2_000_001)
        density = t ** (half - 1) * np.exp(-t / 2) / (2 ** half * np.prod(np.arange(1, half)))
        got = spark.range(1).select(charges.chi_square_tail(F.lit(x), half)).first()[0]
        assert got == pytest.approx(np.trapezoid(density, t), rel=1e-5)


def test_large_amounts_are_held_for_certain(spark):
    # Two huge amounts carry the sum, as a few charges of a bill run do.
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 2, 3_000_000_000).otherwise(F.col("id") % 97 * 13 + 5).alias("amount")).cache()
    n, total = rows.agg(F.count("*"), F.sum("amount")).first()
    exact, hits = {"count": n, "sum": total, "mean": total / n}, Counter()
    for trial in range(40):
        for name, estimate, low, high in charges.estimate_totals(
                rows, "id", "amount", 0.1, seed=f"trial{trial}", certain=F.col("amount") >= 10_000):
            hits[name] += low <= exact[name] <= high
            assert abs(exact[name] - estimate) <= 2.5 * (high - estimate)
    assert all(hits[name] >= 34 for name in exact), hits
