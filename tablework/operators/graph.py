"""Graph algorithms as iterated DataFrame joins and aggregations.

Graphs are edge tables ``(src, dst)`` of long vertex ids.  Every iterative
algorithm checkpoints its working table each round (to the session's
checkpoint folder), so plans do not grow with the number of rounds and a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def undirected(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(a, b)`` with ``a < b``; self-loops and repeats dropped."""
    return (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a != b").distinct()


def _small_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e).where(F.col("v") < F.col("u"))
    m = both.groupBy("u").agg(F.min("v").alias("m"))
    out = (both.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
           .unionByName(m.select(F.col("u").alias("x"), F.col("m").alias("y"))))
    return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a != b").distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` with the smallest vertex id of each component.

    Alternates the large-star and small-star edge rewrites (Kiveris et al.,
    2014) until the edge set stops changing; it converges in a
    logarithmic number of rounds and never gathers a component's members
    into one row.  At the fixed point every vertex is joined to its
    component's minimum.
    """
    e = _cut(undirected(edges))
    while True:
        nxt = _cut(_small_star(_large_star(e)))
        # The edge sets differ if some edge is on one side only: one outer join, stopped at the first hit.
        diff = (nxt.withColumn("_n", F.lit(True)).join(e.withColumn("_o", F.lit(True)), ["a", "b"], "full")
                .where(F.col("_n").isNull() | F.col("_o").isNull()))
        changed = diff.limit(1).count()
        e = nxt
        if changed == 0:
            break
    parent = _both_ways(e).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (vertices.select("id").distinct().join(parent.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def pagerank(edges: DataFrame, rounds: int = 10, reset: float = 0.15, damping: float = 0.85) -> DataFrame:
    """Unnormalised PageRank ``(id, rank)``: ranks start at 1; each round ``reset + damping * sum(rank/outdeg)``.

    Every vertex of the edge table keeps at least ``reset``.
    """
    e = edges.select("src", "dst").distinct()
    deg = e.groupBy("src").agg(F.count("*").alias("deg"))
    ew = _cut(e.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    verts = _cut(e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct())
    ranks = verts.withColumn("rank", F.lit(1.0))
    for i in range(rounds):
        contrib = (ew.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = (verts.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
                 .select("id", (F.lit(reset) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank")))
        ranks = _cut(ranks)
    return ranks


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """``(id, triangles)`` for every vertex with an edge in the undirected simple graph.

    Edges are oriented from lower to higher (degree, id), which bounds every
    vertex's out-degree by about the square root of the edge count; each
    triangle is then found exactly once from its lowest-ranked vertex by
    closing oriented wedges against the edge set.
    """
    e = undirected(edges)
    both = _both_ways(e)
    deg = both.groupBy("u").agg(F.count("*").alias("d"))
    ranked = (e.join(deg.select(F.col("u").alias("a"), F.col("d").alias("da")), "a")
              .join(deg.select(F.col("u").alias("b"), F.col("d").alias("db")), "b"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _cut(ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                                  F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y")))
    wedges = (oriented.alias("p").join(oriented.alias("q"), F.col("p.x") == F.col("q.x"))
              .where(F.col("p.y") < F.col("q.y"))
              .select(F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("q.y").alias("z")))
    pairs = e.select(F.col("a").alias("lo"), F.col("b").alias("hi"))
    tri = wedges.join(pairs, (F.least("y", "z") == F.col("lo")) & (F.greatest("y", "z") == F.col("hi")), "left_semi")
    per_vertex = (tri.select(F.explode(F.array("x", "y", "z")).alias("id"))
                  .groupBy("id").agg(F.count("*").alias("triangles")))
    verts = both.select(F.col("u").alias("id")).distinct()
    return verts.join(per_vertex, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All ``(src, dst)`` pairs joined by a directed path of one or more edges.

    Path doubling: a round begins with ``far``, the pairs whose shortest path has exactly 2^i edges, and ``known``, those
    below 2^(i+1).  It finds the pairs at exactly 2^(i+1), and goes on from their ends by the known ones.  So a path of
    length L is found after about log2(L) rounds, and a shortest path is put together in one way only.
    """
    known = far = _cut(edges.select("src", "dst").distinct())

    def beyond(first: DataFrame, then: DataFrame, seen: DataFrame) -> DataFrame:
        steps = first.select("src", F.col("dst").alias("mid")).join(then.select(F.col("src").alias("mid"), "dst"), "mid")
        return _cut(steps.select("src", "dst").distinct().join(seen, ["src", "dst"], "left_anti"))

    while True:
        far = beyond(far, far, known)
        if far.isEmpty():
            return known
        seen = known.unionByName(far)
        known = seen.unionByName(beyond(far, known, seen))


def cheapest_routes(start: int, edges: DataFrame, names: DataFrame, max_steps: int = 20) -> DataFrame:
    """Best route from ``start`` to every reachable vertex within ``max_steps`` edges.

    ``edges`` holds directed ``(src, dst, c)`` with cost ``c`` of 0 or 1; ``names``
    holds ``(id, name)``.  Routes are ranked by cost, then number of edges,
    then the path text, where the path is the start's name followed by
    ``->name`` for every vertex entered by a cost-1 edge.  Layer k keeps,
    per vertex, the best (cost, path) over walks of exactly k edges; each
    layer is one join of the previous layer with the edges.  Beside the smallest
    path it keeps the one that is smallest once ``->`` follows (``onward``): of
    "A" and "A " the first comes first at the end of a path, but not within it.
    """
    start_name = names.where(F.col("id") == start).select("name")
    layer = _cut(start_name.limit(1).select(F.lit(start).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("cost"),
                                   F.col("name").alias("path"), F.concat("name", F.lit("->")).alias("onward")))
    best = layer.select("id", F.struct("cost", F.lit(0).alias("steps"), "path").alias("r"))
    e = edges.join(names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name")), "dst")
    entered = F.concat("onward", "dst_name")
    for k in range(1, max_steps + 1):
        step = (layer.join(e.withColumnRenamed("src", "id"), "id")
                .select(F.col("dst").alias("id"), (F.col("cost") + F.col("c")).alias("cost"),
                        F.when(F.col("c") == 1, entered).otherwise(F.col("path")).alias("path"),
                        F.when(F.col("c") == 1, F.concat(entered, F.lit("->")))
                        .otherwise(F.col("onward")).alias("onward")))
        layer = _cut(step.groupBy("id").agg(F.min(F.struct("cost", "path")).alias("m"),
                                            F.min(F.struct("cost", "onward")).alias("o"))
                     .select("id", "m.cost", "m.path", "o.onward"))
        best = _cut(best.unionByName(layer.select("id", F.struct("cost", F.lit(k).alias("steps"), "path").alias("r")))
                    .groupBy("id").agg(F.min("r").alias("r")))
        if layer.limit(1).count() == 0:
            break
    return best.select("id", F.col("r.cost").alias("cost"), F.col("r.steps").cast("int").alias("steps"),
                       F.col("r.path").alias("path"))
