"""Penalised regression, one-vs-rest, word presence and service offers: optimality conditions, DuckDB and held-out error."""

from __future__ import annotations

import numpy as np
import pytest

from tablework.plans import models
from tests.support import assert_same, duck_for


@pytest.mark.parametrize("query,sql", [(models.event_label_scores, models.EVENT_LABEL_SCORES_SQL),
                                       ])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql, digits=8)


def _days(folder):
    a = np.array(duck_for(folder).execute(
        "SELECT SUM(COALESCE(o_totalprice, 0)), COUNT(*), COUNT(*) FILTER (WHERE o_orderpriority = '1-URGENT'), "
        "COUNT(*) FILTER (WHERE o_orderstatus = 'F'), MAX(CASE WHEN dayofweek(o_orderdate) IN (0, 6) THEN 1 ELSE 0 END) "
        "FROM orders WHERE o_orderdate IS NOT NULL GROUP BY CAST(o_orderdate AS DATE)").fetchall(), float)
    return (a - a.mean(0)) / a.std(0, ddof=1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drivers_are_at_the_minimum(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = _days(path)
    y, x = rows[:, 0], rows[:, 1:]
    got = {(r["penalty"], r["predictor"]): r["coefficient"] for r in models.sales_drivers(spark, path).collect()}
    assert len(got) == 12
    for penalty, share in models.PENALTIES.items():
        w = np.array([got[penalty, name] for name in models.DRIVERS])
        # The slope of the error must be balanced by the penalty's, which can take any value up to its share at 0.
        slope = x.T @ (x @ w - y) / len(y) + 0.3 * (1 - share) * w
        for s, c in zip(slope, w):
            assert abs(s + 0.3 * share * np.sign(c)) < 1e-5 if c else abs(s) <= 0.3 * share + 1e-5, (penalty, slope, w)


def test_predictor_without_spread(spark):
    rows = spark.createDataFrame([(1.0 * i, 2.0 * i, 7.0) for i in range(9)], "y double, a double, b double")
    a, b = models.penalised_coefficients(rows, "y", ["a", "b"], 0.0, 0.0)
    assert a == pytest.approx(1) and b == 0.0
    assert models.penalised_coefficients(rows, "b", ["a", "y"], 0.3, 1.0) == [0.0, 0.0]


def test_one_vs_rest_models_are_stationary(spark, odd):
    got = {r["vec_id"]: r for r in models.embedding_one_vs_rest(spark, odd).collect()}
    rows = [(i, np.array(x, float), label) for i, x, label in duck_for(odd).execute(
        "SELECT vec_id, embedding, label FROM embeddings WHERE embedding IS NOT NULL").fetchall()]
    assert got.keys() == {i for i, _, _ in rows}
    x = np.array([v for _, v, _ in rows])
    design = np.column_stack([np.ones(len(x)), x])
    labelled = np.array([label is not None for _, _, label in rows])
    classes = sorted({label for _, _, label in rows if label is not None})
    probabilities = []
    for c in classes:
        y, d, w = np.array([label == c for _, _, label in rows], float)[labelled], design[labelled], np.zeros(design.shape[1])
        ridge = np.diag([0.0] + [0.01] * x.shape[1])
        for _ in range(50):  # Newton's method
            p = 1 / (1 + np.exp(-d @ w))
            w -= np.linalg.solve(d.T * (p * (1 - p)) @ d / len(y) + ridge, d.T @ (p - y) / len(y) + ridge @ w)
        probabilities.append(1 / (1 + np.exp(-design @ w)))
    for (i, _, label), p in zip(rows, np.array(probabilities).T):
        assert got[i]["label"] == label and got[i]["probability"] == pytest.approx(p.max(), abs=1e-4)
        assert p[classes.index(got[i]["prediction"])] > p.max() - 1e-4


def test_service_offers(spark, sf001):
    rows = models.service_offers(spark, sf001).collect()
    used = {tuple(r) for r in duck_for(sf001).execute(
        "SELECT DISTINCT item, imsi FROM charges WHERE imsi IS NOT NULL AND item IS NOT NULL").fetchall()}
    tests = [r for r in rows if r["place"] is None]
    offers = [r for r in rows if r["place"] is not None]
    assert {(r["item"], r["imsi"]) for r in tests} <= used and not {(r["item"], r["imsi"]) for r in offers} & used
    assert 0.12 * len(used) < len(tests) < 0.25 * len(used)
    ratings, predicted = (np.array([r[c] for r in tests]) for c in ("rating", "predicted"))
    assert np.sqrt(np.mean((ratings - predicted) ** 2)) < 0.95 * ratings.std()
    for item in {item for item, _ in used}:
        places = sorted((r["place"], -r["predicted"]) for r in offers if r["item"] == item)
        assert [p for p, _ in places] == list(range(1, 11)) and places == sorted(places, key=lambda p: p[1])
