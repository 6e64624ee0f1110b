"""How often items occur together: the product of a sparse basket-by-item matrix with its transpose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = 1000


def pair_counts(held: DataFrame, basket: str, item: str, part: int = PART, tasks: int | None = None,
                spread: Column | None = None) -> DataFrame:
    """``(a, b, together)`` with ``a < b``: the baskets that hold both items, for all pairs that occur.

    ``held`` names every item of a basket once.  A basket of more than ``part`` items is cut into parts, and each pair of parts is
    joined by itself, so a very large basket is spread over many tasks.

    With ``tasks``, pairs come in both orders, and the pairs of an ``a`` with the same ``spread`` are counted in one of so many tasks,
    for callers who go on to compare them.
    """
    large = held.groupBy(basket).agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).where("parts > 1")
    rows = held.join(large, basket, "left").select(
        basket, item, F.coalesce("parts", F.lit(1)).alias("parts")).withColumn("own", F.pmod(F.hash(item), F.col("parts")))
    one = rows.select(basket, F.col(item).alias("a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("own"))
    other = rows.select(basket, F.col(item).alias("b"), "own")
    if not tasks:
        return one.join(other, [basket, "own"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("together"))
    one, other = (side.repartition(tasks, basket, "own") for side in (one, other))
    return (one.join(other, [basket, "own"]).where("a <> b").select("a", spread.alias("spread"), "b").repartition(tasks, "a", "spread")
            .groupBy("a", "spread", "b").agg(F.count("*").alias("together")))
