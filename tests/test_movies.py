"""Keyed film-table jobs against DuckDB."""

from __future__ import annotations

import pytest

from tablework.plans import movies
from tests.support import assert_same, duck_for

CASES = [
    (movies.keyed_upsert, movies.KEYED_UPSERT_SQL),
    (movies.keyed_get, movies.KEYED_GET_SQL),
    (movies.keyed_patch, movies.KEYED_PATCH_SQL),
    (movies.keyed_increment, movies.KEYED_INCREMENT_SQL),
    (movies.keyed_update_if, movies.KEYED_UPDATE_IF_SQL),
    (movies.keyed_delete, movies.KEYED_DELETE_SQL),
    (movies.keyed_index, movies.KEYED_INDEX_SQL),
    (movies.keyed_export, movies.KEYED_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def _brute_force(movies_rows, request_rows):
    items = {(m["year"], m["title"]): (m["info"].asDict() if m["info"] else None) for m in movies_rows}
    seen = set()
    reqs = []
    for r in sorted(request_rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if r["year"] is None or r["title"] is None or r["op"] not in movies.VALID_OPS:
            continue
        reqs.append(r)
    for r in reqs:
        k, op = (r["year"], r["title"]), r["op"]
        if op == "put":
            items[k] = r["info"].asDict() if r["info"] else None
        elif op == "delete":
            items.pop(k, None)
        elif k in items:
            info = items[k]
            if op == "patch":
                info = dict(info) if info else {f: None for f in movies.INFO_FIELDS}
                info.update(rating=r["rating"], plot=r["plot"], actors=r["actors"])
            elif info is not None and op == "increment" and info["rating"] is not None and r["delta"] is not None:
                info = dict(info, rating=info["rating"] + r["delta"])
            elif info is not None and op == "remove_first_actor" and info["actors"] is not None \
                    and len(info["actors"]) >= 3:
                info = dict(info, actors=info["actors"][1:])
            elif info is not None and op == "set_rating_if" and info["rating"] is not None \
                    and info["rating"] == r["expected_rating"]:
                info = dict(info, rating=r["rating"])
            items[k] = info
    return items


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_requests_apply_matches_sequential_fold(spark, request, folder):
    path = request.getfixturevalue(folder)
    base = spark.read.parquet(f"{path}/movies.parquet").collect()
    reqs = spark.read.parquet(f"{path}/movie_requests.parquet").collect()
    want = _brute_force(base, reqs)
    got = {(r["year"], r["title"]): (r["info"].asDict() if r["info"] else None)
           for r in movies.movie_requests_apply(spark, path).collect()}
    assert set(got) == set(want)
    for k in want:
        a, b = got[k], want[k]
        if a is None or b is None:
            assert a is None and b is None, k
            continue
        for f in movies.INFO_FIELDS:
            x, y = a[f], b[f]
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) < 1e-9, (k, f)
            else:
                assert (list(x) if isinstance(x, (list, tuple)) else x) == (list(y) if isinstance(y, (list, tuple)) else y), (k, f)
