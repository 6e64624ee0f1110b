"""Model jobs: exact metrics against DuckDB, fitted models against NumPy optimality conditions."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.plans import models
from tests.support import assert_same, duck_for

CASES = [
    (models.price_prediction_metrics, models.PRICE_PREDICTION_METRICS_SQL),
    (models.part_ranking_metrics, models.PART_RANKING_METRICS_SQL),
    (models.event_multilabel_metrics, models.EVENT_MULTILABEL_METRICS_SQL),
    (models.operator_index, models.OPERATOR_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck_for(sf001), sql, digits=8)


def _lineitem(sf):
    rows = duck_for(sf).execute("SELECT l_extendedprice, l_quantity, l_discount, l_tax FROM lineitem "
                                "WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL "
                                "AND l_discount IS NOT NULL AND l_tax IS NOT NULL").fetchall()
    a = np.array(rows, dtype=float)
    return a[:, 0], a[:, 1:]


def test_price_regression_is_least_squares(spark, sf001):
    y, x = _lineitem(sf001)
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in models.lineitem_price_regression(spark, sf001).collect()}
    names = ["intercept"] + models.PRICE_FEATURES
    assert np.allclose([got[n] for n in names], want, rtol=1e-6, atol=1e-6)


def test_poisson_glm_score_equations(spark, sf001):
    y, x = _lineitem(sf001)
    q, design = x[:, 0], np.column_stack([np.ones(len(y)), x[:, 1:]])
    got = {r["term"]: r["coefficient"] for r in models.quantity_poisson_glm(spark, sf001).collect()}
    beta = np.array([got["intercept"], got["l_discount"], got["l_tax"]])
    score = design.T @ (q - np.exp(design @ beta))
    assert np.all(np.abs(score) < 1e-4 * len(q))


def test_isotonic_fit_is_pooled_means(spark, sf0001):
    y, x = _lineitem(sf0001)
    q = x[:, 0]
    keys = np.unique(q)
    blocks = [[float(np.sum(y[q == k])), float(np.sum(q == k)), [k]] for k in keys]
    merged = []
    for b in blocks:
        merged.append(b)
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] > merged[-1][0] / merged[-1][1]:
            s, w, ks = merged.pop()
            merged[-1][0] += s
            merged[-1][1] += w
            merged[-1][2] += ks
    want = {k: s / w for s, w, ks in merged for k in ks}
    got = {r["quantity"]: r["fitted"] for r in models.price_isotonic_fit(spark, sf0001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 * max(1.0, abs(want[k])) for k in want)


def test_logistic_stationary_point(spark, sf001):
    rows = duck_for(sf001).execute("SELECT label, embedding FROM embeddings").fetchall()
    y = np.array([1.0 if r[0] == 0 else 0.0 for r in rows])
    x = np.array([r[1] for r in rows], dtype=float)
    got = {r["term"]: r["coefficient"] for r in models.embedding_logistic(spark, sf001).collect()}
    b = got["intercept"]
    w = np.array([got[f"w{i}"] for i in range(x.shape[1])])
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + 2 * 0.005 * w
    grad_b = np.mean(p - y)
    assert np.max(np.abs(grad_w)) < 1e-4 and abs(grad_b) < 1e-4


def test_brand_itemsets_brute_force(spark, sf0001):
    con = duck_for(sf0001)
    rows = con.execute("SELECT l.l_orderkey, p.p_brand FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey "
                       "WHERE p.p_brand IS NOT NULL").fetchall()
    baskets = {}
    for o, b in rows:
        baskets.setdefault(o, set()).add(b)
    n = len(baskets)
    counts = Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    want = {k: v for k, v in counts.items() if v >= 0.01 * n}
    got = {tuple(r["items"]): r["freq"] for r in models.brand_itemsets(spark, sf0001).collect()}
    assert got == want


@pytest.mark.parametrize("query", [models.tree_regressors, models.embedding_svm, models.embedding_kmeans,
                                   models.embedding_mixture, models.tree_classifiers, models.perceptron_classifier,
                                   models.part_recommendations, models.sales_model_search,
                                   models.survival_regression])
def test_model_jobs_run(spark, sf0001, query):
    out = query(spark, sf0001)
    assert out.count() > 0


def test_tree_regressors_fit_cells_that_keep_all_rows(spark, tmp_path):
    n = 30_000
    lines = spark.range(n).select(  # no two lines have the same quantity
        F.col("id").alias("l_orderkey"), F.lit(1).alias("l_linenumber"), (F.col("id") / 100).alias("l_quantity"),
        (F.col("id") % 2 / 10).alias("l_discount"), F.lit(0.05).alias("l_tax"),
        (F.floor(F.col("id") / 7500) * 1000 + F.when(F.col("id") % 4 < 2, 100).otherwise(-100)).cast("double").alias("l_extendedprice"))
    cells = models.price_cells(lines, 3).persist()
    every = cells.where("sample < 1").agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label")),
                                          F.sum(F.expr("weight * (variance + label * label)"))).first()
    price = F.col("l_extendedprice")
    assert tuple(every) == pytest.approx(tuple(lines.agg(F.count("*"), F.sum(price), F.sum(price * price)).first()))
    sizes = {r["sample"]: r for r in cells.groupBy("sample").agg(F.count("*").alias("cells"), F.sum("weight").alias("rows")).collect()}
    assert sorted(sizes) == [-1, 0, 1, 2, 3] and all(r["cells"] <= 200 for r in sizes.values())
    assert all(r["rows"] == pytest.approx(sizes[0]["rows"], rel=0.05) for k, r in sizes.items() if k > 0)
    lines.write.parquet(f"{tmp_path}/lineitem.parquet")
    got = {r["model"]: r for r in models.tree_regressors(spark, str(tmp_path)).collect()}
    # Four price levels can be learned; the 100 above and below them cannot.
    assert got["decision_tree"]["rmse"] == pytest.approx(100, rel=0.1) and got["boosted_trees"]["rmse"] == pytest.approx(100, rel=0.1)
    assert got["decision_tree"]["r2"] > 0.98 and got["random_forest"]["r2"] > 0.5


def test_sales_forecast_is_least_squares_on_training_days(spark, sf001):
    rows = models.sales_forecast(spark, sf001).collect()
    days = duck_for(sf001).execute("SELECT CAST(o_orderdate AS DATE), SUM(o_totalprice), COUNT(*) FROM orders "
                                   "WHERE o_orderdate IS NOT NULL GROUP BY 1").fetchall()
    want = {day: (float(revenue), orders, int(day.weekday() >= 5)) for day, revenue, orders in days}
    assert len(rows) == len(want)
    got = np.array([(r["revenue"], r["orders"], r["weekend"]) for r in rows], dtype=float)
    assert np.allclose(got, [want[r["day"]] for r in rows])
    train = np.array([r["in_train"] for r in rows])
    assert 0.5 <= train.mean() <= 0.7
    design = np.column_stack([np.ones(len(rows)), got[:, 1:]])
    fit = np.linalg.lstsq(design[train], got[train, 0], rcond=None)[0]
    assert np.allclose([r["prediction"] for r in rows], design @ fit, rtol=1e-6)


def test_event_sequences_brute_force(spark, sf0001):
    days = {}
    for user, day, kind in duck_for(sf0001).execute(
            "SELECT DISTINCT user_id, CAST(ts AS DATE), event_type FROM events "
            "WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL").fetchall():
        days.setdefault(user, {}).setdefault(day, set()).add(kind)
    kinds = sorted({k for sets in days.values() for s in sets.values() for k in s})
    sets = [c for size in (1, 2, 3) for c in itertools.combinations(kinds, size)]
    patterns = [p for length in (1, 2, 3) for p in itertools.product(sets, repeat=length) if sum(map(len, p)) <= 3]

    def holds(sequence, pattern):
        later = iter(sequence)
        return all(any(day.issuperset(part) for day in later) for part in pattern)

    sequences = [[by_day[d] for d in sorted(by_day)] for by_day in days.values()]
    counts = {p: sum(holds(s, p) for s in sequences) for p in patterns}
    want = {p: n for p, n in counts.items() if n >= 0.1 * len(sequences)}
    got = {tuple(map(tuple, r["pattern"])): r["freq"] for r in models.event_sequences(spark, sf0001).collect()}
    assert got == want


def test_poisson_glm_takes_few_steps(spark, sf0001, monkeypatch):
    steps = []
    fit = models.GeneralizedLinearRegression.fit
    monkeypatch.setattr(models.GeneralizedLinearRegression, "fit", lambda self, data: steps.append(fit(self, data)) or steps[-1])
    models.quantity_poisson_glm(spark, sf0001)
    assert steps[0].summary.numIterations < 10
