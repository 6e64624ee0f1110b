"""Streaming jobs over landed sensor files: windowed outliers, streaming k-means, online regression.

Sensor lines arrive as files in arrival order.  Window scoring needs each
window's statistics and its rows, so usable readings are staged per batch
(as Parquet under the batch id) and the windows are scored from the staged
rows, which keeps every window exact even when readings arrive late.
The online models keep their parameters in small tables written per batch
id, so a replayed batch recomputes from the previous batch's parameters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.plans.sensors import with_channels
from tablework.streaming.common import batch_folder_writer, finish, params_upto, read_stream, save_params

SENSOR_SCHEMA = "reading_id bigint, device_id string, read_at timestamp_ntz, arrived_at timestamp_ntz, line string"


def window_outliers(rows: DataFrame, length_s: int = 20, slide_s: int = 5, k: float = 3.0) -> DataFrame:
    """Readings beyond ``k`` population deviations on any of c1..c3 within each sliding window."""
    win = F.window("read_at", f"{length_s} seconds", f"{slide_s} seconds")
    staged = rows.select("reading_id", "c1", "c2", "c3", win.start.alias("ws"))
    stats = staged.groupBy("ws").agg(*[e for i in (1, 2, 3) for e in (
        F.avg(f"c{i}").alias(f"m{i}"), F.stddev_pop(f"c{i}").alias(f"s{i}"))])
    j = staged.join(stats, "ws")
    devs = [F.abs(F.col(f"c{i}") - F.col(f"m{i}")) for i in (1, 2, 3)]
    outlier = None
    for i, d in enumerate(devs, start=1):
        term = d > F.lit(k) * F.col(f"s{i}")
        outlier = term if outlier is None else outlier | term
    return j.where(outlier).select(F.col("ws").cast("timestamp_ntz").alias("window_start"), "reading_id",
                                   *[d.alias(f"dev{i}") for i, d in enumerate(devs, start=1)])


def outliers(spark: SparkSession, source: str, staging: str, checkpoint: str) -> DataFrame:
    """Stage usable readings batch by batch, then score every 20 s window sliding by 5 s."""
    s = with_channels(read_stream(spark, source, SENSOR_SCHEMA)).select("reading_id", "read_at", "c1", "c2", "c3")
    q = (s.writeStream.foreachBatch(batch_folder_writer(staging)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    finish(q)
    staged = spark.read.parquet(staging).select("reading_id", "read_at", "c1", "c2", "c3")
    return window_outliers(staged)


def streaming_kmeans(spark: SparkSession, source: str, params: str, assignments: str, checkpoint: str,
                     k: int = 3, decay: float = 0.9) -> DataFrame:
    """k-means centres updated per batch with forgetting factor ``decay``; readings assigned per batch.

    New centre = (c * n * a + batch_sum) / (n * a + m) and weight n * a + m,
    where a is the decay, n the centre's weight and m the batch points
    assigned to it.  Per-batch sums are aggregated on the executors; only
    k centres travel to the driver.  Parameters are one small row per
    batch id in a Parquet folder.

    The first k readings are the first centres.  Readings of earlier batches wait until there
    are k of them and are then assigned together; with fewer in the whole stream there is no result.
    """
    waiting = f"{assignments}-waiting"
    s = with_channels(read_stream(spark, source, SENSOR_SCHEMA)).select("reading_id", "c1", "c2", "c3")

    def step(batch: DataFrame, batch_id: int) -> None:
        prev = params_upto(spark, params, batch_id)
        if prev is None:
            batch.write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")
            batch = spark.read.parquet(waiting).where(F.col("batch") <= batch_id).drop("batch")
            seeds = batch.orderBy("reading_id").limit(k).collect()
            if len(seeds) < k:
                return
            prev = {"centres": [[r["c1"], r["c2"], r["c3"]] for r in seeds], "weights": [0.0] * k}
        centres = np.array(prev["centres"])
        dist = [sum((F.col(f"c{d + 1}") - F.lit(float(c[d]))) ** 2 for d in range(3)) for c in centres]
        nearest = F.array_position(F.array(*dist), F.array_min(F.array(*dist))) - 1
        assigned = batch.withColumn("cluster", nearest.cast("int"))
        sums = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
            F.count("*").alias("m"), F.sum("c1").alias("s1"), F.sum("c2").alias("s2"), F.sum("c3").alias("s3")).collect()}
        new_c, new_w = [], []
        for i, c in enumerate(centres):
            n = prev["weights"][i] * decay
            r = sums.get(i)
            if r is None:
                new_c.append(c.tolist())
                new_w.append(n)
                continue
            total = n + r["m"]
            new_c.append(((c * n + np.array([r["s1"], r["s2"], r["s3"]])) / total).tolist())
            new_w.append(total)
        assigned.select("reading_id", "cluster", F.lit(batch_id).alias("batch_id")).write.mode("overwrite").parquet(
            f"{assignments}/batch={batch_id}")
        save_params(spark, params, batch_id, {"centres": new_c, "weights": new_w})

    finish(s.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    final = params_upto(spark, params)
    centres = spark.createDataFrame([(i, *c) for i, c in enumerate(final["centres"])] if final else [],
                                    "cluster int, x1 double, x2 double, x3 double")
    if final is None:
        return centres.select(F.lit(0).cast("long").alias("reading_id"), *centres.columns).select(
            "cluster", "reading_id", "x1", "x2", "x3")
    return spark.read.parquet(assignments).select("reading_id", "cluster").join(centres, "cluster")


def online_regression(spark: SparkSession, source: str, params: str, checkpoint: str) -> DataFrame:
    """Least-squares line c2 ~ c1 over all readings so far, brought up to date with every batch.

    Each batch adds its count, means and centred products to those of the
    batches before it, and the line follows from these sums; so after every batch it is the one that a fit over
    all readings would give.  While all c1 are equal the slope is 0.
    """
    s = with_channels(read_stream(spark, source, SENSOR_SCHEMA)).select("c1", "c2")

    def step(batch: DataFrame, batch_id: int) -> None:
        old = params_upto(spark, params, batch_id) or {"n": 0, "mx": 0.0, "my": 0.0, "xx": 0.0, "xy": 0.0}
        new = batch.agg(F.count("*").alias("n"), F.avg("c1").alias("mx"), F.avg("c2").alias("my"),
                        F.var_pop("c1").alias("xx"), F.covar_pop("c1", "c2").alias("xy")).first()
        if not new["n"]:
            return
        n = old["n"] + new["n"]
        dx, dy, both = new["mx"] - old["mx"], new["my"] - old["my"], old["n"] * new["n"] / n
        mx, my = old["mx"] + dx * new["n"] / n, old["my"] + dy * new["n"] / n
        xx = old["xx"] + new["xx"] * new["n"] + dx * dx * both
        xy = old["xy"] + new["xy"] * new["n"] + dx * dy * both
        slope = xy / xx if xx else 0.0
        save_params(spark, params, batch_id, {"n": n, "mx": mx, "my": my, "xx": xx, "xy": xy,
                                               "slope": slope, "intercept": my - slope * mx})

    finish(s.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    fields = F.from_json("params", "slope double, intercept double, n long")
    return spark.read.parquet(params).select(F.col("batch_id").cast("long"), fields.slope.alias("slope"),
                                             fields.intercept.alias("intercept"), fields.n.alias("readings"))
