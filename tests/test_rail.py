"""Rail graph jobs against DuckDB and brute-force computations."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pytest

from tablework.operators import graph
from tablework.plans import rail
from tests.support import assert_same, duck_for

CASES = [
    (rail.rail_components, rail.RAIL_COMPONENTS_SQL),
    (rail.station_triangles, rail.STATION_TRIANGLES_SQL),
    (rail.order_chain_closure, rail.ORDER_CHAIN_CLOSURE_SQL),
    (rail.station_group_cogroup, rail.STATION_GROUP_COGROUP_SQL),
    (rail.station_pagerank, rail.STATION_PAGERANK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_pagerank_brute_force(spark, sf001):
    con = duck_for(sf001)
    edges = set()
    for s, d in con.execute("SELECT src, dst FROM rail_links").fetchall():
        edges.add((s, d))
        edges.add((d, s))
    verts = {v for e in edges for v in e}
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    rank = {v: 1.0 for v in verts}
    for _ in range(10):
        acc = defaultdict(float)
        for s, ds in out.items():
            for d in ds:
                acc[d] += rank[s] / len(ds)
        rank = {v: 0.15 + 0.85 * acc[v] for v in verts}
    got = {r["station_id"]: r["rank"] for r in rail.station_pagerank(spark, sf001).collect()}
    assert set(got) == verts
    assert all(abs(got[v] - rank[v]) < 1e-9 for v in verts)


def _routes(stations, links):
    known = {s for s, _, _ in stations}
    names = {s: n for s, _, n in stations}
    adj = defaultdict(set)
    for line, s, d in links:
        if 28001 <= line <= 28010 and s != d and s in known and d in known:
            adj[s].add((d, 1))
            adj[d].add((s, 1))
    for s, g, _ in stations:
        if g != s and g in known:
            adj[s].add((g, 0))
            adj[g].add((s, 0))
    start = rail.ROUTE_START
    best = {}
    # All cheapest walks of each number of edges up to 20, with every path they spell.
    layer = {start: (0, {names[start]})}
    best[start] = (0, 0, names[start])
    for k in range(1, 21):
        nxt = {}
        for u, (c, paths) in layer.items():
            for v, w in adj[u]:
                cost, more = c + w, {p + ("->" + names[v] if w else "") for p in paths}
                if v not in nxt or cost < nxt[v][0]:
                    nxt[v] = (cost, more)
                elif cost == nxt[v][0]:
                    nxt[v] = (cost, nxt[v][1] | more)
        for v, (c, paths) in nxt.items():
            best[v] = min(best.get(v, (c, k, min(paths))), (c, k, min(paths)))
        layer = nxt
    return best


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_route_search_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck_for(path)
    stations = con.execute("SELECT station_id, group_id, name FROM stations").fetchall()
    if rail.ROUTE_START not in {s for s, _, _ in stations}:
        pytest.skip("start station absent")
    links = con.execute("SELECT line_id, src, dst FROM rail_links").fetchall()
    want = _routes(stations, links)
    got = {r["station_id"]: (r["cost"], r["steps"], r["path"]) for r in rail.route_search(spark, path).collect()}
    assert got == want


def test_station_clusters_cover_linked_stations(spark, sf001):
    got = rail.station_clusters(spark, sf001).collect()
    assert len({r["station_id"] for r in got}) == len(got) > 0
    assert all(0 <= r["cluster"] < 5 for r in got)


def test_route_search_on_built_network(spark):
    # A small network made up for the test: two lines, a transfer group, a self-loop,
    # an unknown station, a line outside the selection and a name with a trailing blank.
    s = rail.ROUTE_START
    stations = [(s, s, "Start"), (2, 2, "B"), (3, 3, "C"), (4, 4, "D"), (5, 4, "D "), (6, 6, "F"), (7, 7, "G")]
    links = [(28001, s, 2), (28001, 2, 3), (28002, 3, 4), (28003, 5, 6), (28001, 2, 2), (28001, 3, 99),
             (28040, s, 7), (28002, s, 3), (28001, 6, 7)]
    sdf = spark.createDataFrame(stations, "station_id long, group_id long, name string")
    ldf = spark.createDataFrame(links, "line_id int, src long, dst long")
    edges = rail.route_edges(sdf, ldf, rail.ROUTE_LINES)
    names = sdf.select(sdf.station_id.alias("id"), "name")
    got = {r["id"]: (r["cost"], r["steps"], r["path"]) for r in
           rail.graph.cheapest_routes(s, edges, names, 20).collect()}
    want = _routes(stations, links)
    assert got == want
    assert got[6] == (3, 4, "Start->C->D->F")


def test_route_search_with_tied_names_that_differ_by_a_blank(spark):
    s = rail.ROUTE_START
    stations = [(s, s, "Start"), (2, 4, "Foo"), (3, 4, "Foo "), (4, 4, "Hub"), (5, 5, "X")]
    links = [(28001, s, 2), (28001, s, 3), (28002, 4, 5)]
    sdf = spark.createDataFrame(stations, "station_id long, group_id long, name string")
    edges = rail.route_edges(sdf, spark.createDataFrame(links, "line_id int, src long, dst long"), rail.ROUTE_LINES)
    got = {r["id"]: (r["cost"], r["steps"], r["path"]) for r in
           rail.graph.cheapest_routes(s, edges, sdf.select(sdf.station_id.alias("id"), "name"), 20).collect()}
    assert got == _routes(stations, links)
    assert got[4][2] == "Start->Foo" and got[5][2] == "Start->Foo ->X"


def test_closure_of_cycles_branches_and_long_chains(spark):
    edges = [(i, i + 1) for i in range(37)] + [(50, 51), (51, 52), (52, 50), (52, 3), (60, 60), (0, 20)]
    want, step = set(edges), set(edges)
    while step:
        step = {(a, d) for a, b in step for c, d in edges if b == c} - want
        want |= step
    got = graph.transitive_closure(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
