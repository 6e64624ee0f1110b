"""Rail network analysis: components, PageRank, triangles, route search, group summaries, clustering.

``stations`` lists stations and their transfer group; ``rail_links`` lists
two-way track between stations per line.  Repeated links, links listed in
both directions and self-loops are normalised by each job.
"""

from __future__ import annotations

from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators import graph
from tablework.operators.ordered import previous_in_order
from tablework.sources.tables import read_table

ROUTE_START = 9000000000000000
ROUTE_LINES = (28001, 28010)


def rail_components(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest station id of the connected component of every station (links undirected)."""
    links = read_table(spark, folder, "rail_links").select("src", "dst")
    stations = read_table(spark, folder, "stations").select(F.col("station_id").alias("id"))
    verts = stations.unionByName(links.select(F.col("src").alias("id"))).unionByName(
        links.select(F.col("dst").alias("id")))
    cc = graph.connected_components(verts, links)
    return cc.select(F.col("id").alias("station_id"), "component")


RAIL_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM rail_links UNION SELECT dst, src FROM rail_links),
     v AS (SELECT station_id AS id FROM stations UNION SELECT a FROM e),
     r(s, t) AS (SELECT id, id FROM v UNION SELECT r.s, e.b FROM r JOIN e ON r.t = e.a)
SELECT s AS station_id, MIN(t) AS component FROM r GROUP BY s
"""


def station_pagerank(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Unnormalised PageRank of stations over links taken in both directions, ten rounds."""
    links = read_table(spark, folder, "rail_links").select("src", "dst")
    directed = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return graph.pagerank(directed, rounds).select(F.col("id").alias("station_id"), "rank")


STATION_PAGERANK_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM rail_links UNION ALL
                                                     SELECT dst, src FROM rail_links)),
     d AS (SELECT src, COUNT(*) AS deg FROM e GROUP BY src),
     v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
     r(it, id, rank) AS (
       SELECT 0, id, CAST(1.0 AS DOUBLE) FROM v
       UNION ALL
       SELECT it + 1, v2.id,
              0.15 + 0.85 * COALESCE((SELECT SUM(r2.rank / d.deg) FROM r r2 JOIN e ON e.src = r2.id
                                      JOIN d ON d.src = e.src WHERE e.dst = v2.id), 0)
       FROM (SELECT DISTINCT it FROM r) x, v v2 WHERE x.it < 10)
SELECT id AS station_id, rank FROM r WHERE it = 10
"""


def station_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through every station of the undirected simple rail graph."""
    links = read_table(spark, folder, "rail_links").select("src", "dst")
    return graph.triangles_per_vertex(links).select(F.col("id").alias("station_id"), "triangles")


STATION_TRIANGLES_SQL = """
WITH e AS (SELECT DISTINCT LEAST(src, dst) AS a, GREATEST(src, dst) AS b FROM rail_links WHERE src <> dst),
     t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
           JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b),
     v AS (SELECT a AS id FROM e UNION SELECT b FROM e),
     c AS (SELECT id, COUNT(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
           GROUP BY id)
SELECT v.id AS station_id, COALESCE(c.n, 0) AS triangles FROM v LEFT JOIN c ON v.id = c.id
"""


LAST_DATE = "9999-12-31 00:00:00"


def order_chain_edges(orders: DataFrame) -> DataFrame:
    """Edges from each order to the same customer's next order by (o_orderdate, o_orderkey), nulls last.

    Orders without a customer belong to no chain.

    The predecessor of every order is found per (customer, day) bucket, so
    a customer with a large share of the orders does not land in one task.
    """
    od = F.coalesce(F.col("o_orderdate"), F.lit(LAST_DATE).cast("timestamp_ntz"))
    keyed = orders.where(F.col("o_custkey").isNotNull()).select("o_custkey", "o_orderkey", od.alias("_od"))
    prev = previous_in_order(keyed, "o_custkey", ["_od", "o_orderkey"], "o_orderkey", "prev_key",
                             bucket=F.to_date("_od"))
    return prev.where(F.col("prev_key").isNotNull()).select(F.col("prev_key").alias("src"), F.col("o_orderkey").alias("dst"))


def order_chain_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of orders joined by a path of next-order edges."""
    orders = read_table(spark, folder, "orders").select("o_custkey", "o_orderkey", "o_orderdate")
    closure = graph.transitive_closure(order_chain_edges(orders))
    return closure.where(F.col("src") != F.col("dst"))


ORDER_CHAIN_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT o_orderkey AS src, LEAD(o_orderkey) OVER (PARTITION BY o_custkey
                                                     ORDER BY o_orderdate NULLS LAST, o_orderkey NULLS LAST) AS dst
  FROM orders WHERE o_custkey IS NOT NULL),
  r(src, dst) AS (SELECT src, dst FROM e WHERE dst IS NOT NULL
                  UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src WHERE e.dst IS NOT NULL)
SELECT src, dst FROM r WHERE src <> dst
"""


def route_edges(stations: DataFrame, links: DataFrame, lines: tuple[int, int]) -> DataFrame:
    """Directed ``(src, dst, c)``: selected links both ways at cost 1, group transfers both ways at cost 0."""
    known = stations.select("station_id")
    sel = (links.where(F.col("line_id").between(*lines) & (F.col("src") != F.col("dst")))
           .join(known.withColumnRenamed("station_id", "src"), "src", "left_semi")
           .join(known.withColumnRenamed("station_id", "dst"), "dst", "left_semi")
           .select("src", "dst"))
    track = sel.unionByName(sel.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumn("c", F.lit(1))
    grp = stations.where(F.col("group_id") != F.col("station_id")).join(
        known.withColumnRenamed("station_id", "group_id"), "group_id", "left_semi")
    transfer = grp.select(F.col("station_id").alias("src"), F.col("group_id").alias("dst")).unionByName(
        grp.select(F.col("group_id").alias("src"), F.col("station_id").alias("dst"))).withColumn("c", F.lit(0))
    return track.unionByName(transfer).distinct()


def route_search(spark: SparkSession, folder: str, start: int = ROUTE_START, max_steps: int = 20) -> DataFrame:
    """Cheapest route (fewest hops, transfers free) from the start station to every reachable station."""
    stations = read_table(spark, folder, "stations").select("station_id", "group_id", "name")
    links = read_table(spark, folder, "rail_links").select("line_id", "src", "dst")
    edges = route_edges(stations, links, ROUTE_LINES)
    names = stations.select(F.col("station_id").alias("id"), "name")
    r = graph.cheapest_routes(start, edges, names, max_steps)
    return r.select(F.col("id").alias("station_id"), "cost", "steps", "path")


def station_group_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per transfer group: member stations and the lines touching them, side by side."""
    stations = read_table(spark, folder, "stations").select("station_id", "group_id")
    links = read_table(spark, folder, "rail_links").select("line_id", "src", "dst")
    ends = links.select("line_id", F.col("src").alias("station_id")).unionByName(
        links.select("line_id", F.col("dst").alias("station_id")))
    lines = (ends.join(stations, "station_id").select("group_id", "line_id").distinct()
             .groupBy("group_id").agg(F.sort_array(F.collect_list("line_id")).alias("lines")))
    members = stations.groupBy("group_id").agg(F.sort_array(F.collect_list("station_id")).alias("members"))
    return members.join(lines, "group_id", "left").select(
        "group_id", "members", F.coalesce("lines", F.array().cast("array<int>")).alias("lines"))


STATION_GROUP_COGROUP_SQL = """
WITH ends AS (SELECT line_id, src AS station_id FROM rail_links UNION ALL SELECT line_id, dst FROM rail_links),
     l AS (SELECT s.group_id, LIST(DISTINCT e.line_id ORDER BY e.line_id) AS lines
           FROM ends e JOIN stations s ON e.station_id = s.station_id GROUP BY s.group_id),
     m AS (SELECT group_id, LIST(station_id ORDER BY station_id) AS members FROM stations GROUP BY group_id)
SELECT m.group_id, m.members, COALESCE(l.lines, []) AS lines FROM m LEFT JOIN l ON m.group_id = l.group_id
"""


def station_clusters(spark: SparkSession, folder: str, k: int = 5, iterations: int = 20) -> DataFrame:
    """Power-iteration clustering of stations; similarity = number of lines linking two stations."""
    links = read_table(spark, folder, "rail_links").where(F.col("src") != F.col("dst"))
    sim = (links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "line_id")
           .groupBy("src", "dst").agg(F.count_distinct("line_id").cast("double").alias("weight")))
    pic = PowerIterationClustering(k=k, maxIter=iterations, weightCol="weight", initMode="degree")
    return pic.assignClusters(sim).select(F.col("id").alias("station_id"), "cluster")
