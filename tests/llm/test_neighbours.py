"""The pivot index finds what a full comparison finds."""

from __future__ import annotations

import math

import numpy as np

from tablework.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def _brute(rows, every, k=10):
    kept = {(i, tuple(math.floor(1024 * float(np.float32(x))) for x in v)) for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in kept:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in kept if i != q and len(a) == len(b))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_matches_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + rng.normal(size=8) * 0.2).tolist(), 0) for i in range(1500)]
    rows += [(i, [0.5] * 8, 0) for i in range(1500, 2300)]  # many equal vectors, so many ties
    rows += [rows[0], rows[100], (None, [1.0] * 8, 0), (9000, None, 0), (9001, [math.nan] * 8, 0), (9002, [None] * 8, 0),
             (9003, [math.inf] * 8, 0), (9100, [1.0, 2.0], 0), (9101, [3.0, -1.0], 0), (9200, [0.0] * 8, 0)]
    vectors = neighbours.quantized(spark.createDataFrame(rows, SCHEMA))
    got = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == _brute(rows, 50)


def test_bounds_spare_far_annuli():
    import pandas as pd

    rng = np.random.default_rng(4)
    near, far = rng.integers(900, 1100, (2000, 8)), rng.integers(-1100, -900, (2000, 8))
    points = np.vstack([near, far])
    pivots = points[[0, 2000]]
    to = neighbours._distances(points, pivots)
    index = pd.DataFrame({"vec_id": range(4000), "v": list(points), "pivot": to.argmin(1), "distance": to.min(1)})
    index = index.sort_values(["pivot", "distance", "vec_id"])
    best = neighbours.Best(1, 10)
    taken = neighbours.search_batch(index, np.array([0]), points[:1], to[:1], best)
    assert taken <= 2000
    scores = points[1:] @ points[0]
    assert best.scores[0].tolist() == sorted(scores.tolist(), reverse=True)[:10]


def test_pieces_of_the_index_in_any_order():
    import pandas as pd

    points = np.random.default_rng(5).normal(size=(1400, 8))
    points = np.rint(1000 * points / np.linalg.norm(points, axis=1)[:, None]).astype(np.int64)
    to = neighbours._distances(points, points[:1])
    index = pd.DataFrame({"vec_id": range(1400), "v": list(points), "pivot": 0, "distance": to[:, 0]}).sort_values("distance")
    best = neighbours.Best(1, 10)
    neighbours.search_batch(pd.concat([index[700:], index[:700]]), np.array([0]), points[:1], to[:1], best)
    assert best.scores[0].tolist() == sorted((points[1:] @ points[0]).tolist(), reverse=True)[:10]


def test_empty(spark):
    vectors = neighbours.quantized(spark.createDataFrame([], SCHEMA))
    assert neighbours.nearest(vectors, vectors).count() == 0


def test_large_components_stay_exact():
    a = np.array([[2**30 + 1, 3]]), np.array([[2**30 + 3, 5]])
    assert neighbours.inner_products(*a)[0, 0] == (2**30 + 1) * (2**30 + 3) + 15
