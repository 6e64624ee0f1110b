"""What order lines say about products: parts bought together, steady sellers, and which columns hold categories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.categories import category_values
from tablework.operators.ordered import top_k_per_key
from tablework.operators.together import pair_counts
from tablework.session import cut_lineage
from tablework.sources.tables import read_table

#: Parts in more orders than this have their partners ranked by several tasks.
COMMON = 10_000
#: Pairs of parts that one task counts and ranks; they must fit in its memory.
PAIRS = 250_000


def parts_bought_together(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` parts ordered with each part most above what chance would give.

    Chance gives n(p) n(q) / N orders with both.  Places follow the exact value together * N - n(p) n(q), so no
    rounding breaks ties.  Every part carries its n through the pairing, so pairs need no further joins.  The partners of a part are
    counted and ranked in one task.  A very common part has many partners; these are ranked in several tasks first.
    """
    held = cut_lineage(read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey").dropna().distinct())
    sizes = held.groupBy("l_partkey").agg(F.count("*").alias("n"))
    orders, pairs = held.groupBy("l_orderkey").agg(F.count("*").alias("parts")).agg(
        F.count("*"), F.coalesce(F.sum(F.expr("parts * (parts - 1)")), F.lit(0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS))
    parts = held.join(sizes, "l_partkey").select("l_orderkey", F.struct("l_partkey", "n").alias("part"))
    spread = F.when(F.col("a.n") > COMMON, F.pmod(F.hash("b.l_partkey"), F.lit(64))).otherwise(0)
    both = pair_counts(parts, "l_orderkey", "part", tasks=tasks, spread=spread)
    # No product exceeds the square of the number of orders.
    exact = lambda c: F.col(c).cast("bigint" if orders < 3_000_000_000 else "decimal(19,0)")
    above = exact("together") * F.lit(orders) - exact("a.n") * exact("b.n")
    ranked = top_k_per_key(both.withColumn("above", above), "a", [F.desc("above"), F.asc("b.l_partkey")], k, F.col("spread"), "place")
    return ranked.select(F.col("a.l_partkey").alias("partkey"), F.col("place").cast("int"), F.col("b.l_partkey").alias("other_partkey"), "together",
                         (F.col("a.n") * F.col("b.n") / F.lit(orders)).alias("expected"))


PARTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
     n AS (SELECT p, COUNT(*) AS n FROM h GROUP BY p), t AS (SELECT COUNT(DISTINCT o) AS total FROM h),
     c AS (SELECT a.p, b.p AS q, COUNT(*) AS together FROM h a JOIN h b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2),
     r AS (SELECT c.*, x.n * y.n / total AS expected, ROW_NUMBER() OVER (
             PARTITION BY c.p ORDER BY CAST(together AS HUGEINT) * total - CAST(x.n AS HUGEINT) * y.n DESC, c.q) AS place
           FROM c JOIN n x ON x.p = c.p JOIN n y ON y.p = c.q, t)
SELECT p AS partkey, CAST(place AS INTEGER) AS place, q AS other_partkey, together, expected FROM r WHERE place <= 5
"""


def steady_best_sellers(spark: SparkSession, folder: str, least: int = 50) -> DataFrame:
    """Parts that sold ``least`` pieces or more in two successive months, with the value of both months' sales."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", F.trunc("o_orderdate", "month").alias("month")).dropna()
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_quantity").dropna()
    sold = (lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"]).groupBy("l_partkey", "month")
            .agg(F.sum("l_quantity").alias("quantity")).where(F.col("quantity") >= least))
    # A part has one row per month.
    months = Window.partitionBy("l_partkey").orderBy("month")
    pairs = (sold.withColumn("previous", F.lag("month").over(months)).withColumn("previous_quantity", F.lag("quantity").over(months))
             .where(F.col("previous") == F.add_months("month", -1)))
    part = read_table(spark, folder, "part").select("p_partkey", "p_name", "p_retailprice")
    return pairs.join(part, pairs["l_partkey"] == part["p_partkey"]).select(
        "p_partkey", "p_name", "month", "previous_quantity", "quantity",
        (F.col("p_retailprice") * (F.col("previous_quantity") + F.col("quantity"))).alias("sales"))


STEADY_BEST_SELLERS_SQL = """
WITH s AS (SELECT l_partkey AS p, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, SUM(l_quantity) AS quantity
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey
           WHERE o_orderdate IS NOT NULL AND l_quantity IS NOT NULL GROUP BY 1, 2)
SELECT p_partkey, p_name, b.month, a.quantity AS previous_quantity, b.quantity, p_retailprice * (a.quantity + b.quantity) AS sales
FROM s a JOIN s b ON a.p = b.p AND b.month = a.month + INTERVAL 1 MONTH JOIN part ON p_partkey = a.p
WHERE a.quantity >= 50 AND b.quantity >= 50
"""


MEASURED_COLUMNS = ["l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric columns of order lines with at most 20 values, and a code for each value: 0 for 0, then by size."""
    values = category_values(read_table(spark, folder, "lineitem"), MEASURED_COLUMNS)
    order = Window.partitionBy("column_name").orderBy(F.col("value") != 0, "value")
    return values.withColumn("code", F.row_number().over(order) - 1)


LINEITEM_CATEGORY_CODES_SQL = """
WITH l AS (UNPIVOT (SELECT CAST(l_linenumber AS DOUBLE) AS l_linenumber, CAST(l_quantity AS DOUBLE) AS l_quantity,
                           CAST(l_extendedprice AS DOUBLE) AS l_extendedprice, CAST(l_discount AS DOUBLE) AS l_discount,
                           CAST(l_tax AS DOUBLE) AS l_tax FROM lineitem)
           ON l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax INTO NAME column_name VALUE value),
     v AS (SELECT column_name, value, COUNT(*) AS lines, COUNT(*) OVER (PARTITION BY column_name) AS k FROM l GROUP BY 1, 2)
SELECT column_name, value, lines,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value <> 0, value) - 1 AS INTEGER) AS code FROM v WHERE k <= 20
"""
