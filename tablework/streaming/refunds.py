"""Refunds joined to the payments that they go back to, as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.ordered import latest_before
from tablework.streaming.charges import CHARGE_SCHEMA
from tablework.streaming.common import finish, read_stream

REACH_DAYS = 7
_SEEN = "charge_id long, imsi string, item string, amount long, charged_at timestamp_ntz, batch long, refund boolean, day date"
_MATCH = "refund_id long, paid_at timestamp_ntz, origin_id long, origin_amount long, batch long"


def _origins(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """For each refund the latest of ``payments`` at most a week before it; of several at one time the largest id."""
    known = payments.groupBy("imsi", "item", "charged_at").agg(F.max(F.struct("charge_id", "amount")).alias("paid"))
    found = latest_before(refunds, known.withColumnRenamed("charged_at", "paid_at"), ["imsi", "item"], "charged_at", "paid_at", "origin", F.to_date)
    return found.where(F.col("origin.paid_at") >= F.col("charged_at") - F.expr(f"INTERVAL {REACH_DAYS} DAYS")).select(
        F.col("charge_id").alias("refund_id"), "origin.paid_at", F.col("origin.paid.charge_id").alias("origin_id"),
        F.col("origin.paid.amount").alias("origin_amount"))


def refund_origins(spark: SparkSession, refund_source: str, payment_source: str, out: str, checkpoint: str,
                   files_per_trigger: int = 1) -> DataFrame:
    """Every refund with the payment that it goes back to, whichever of the two arrives first.

    Both streams are stored by batch and day.  A batch compares its refunds with all payments of the days in reach, and its payments with the
    refunds that may have waited for them, so a late payment corrects an earlier result.  The best match over all batches counts.  Nothing is
    held in memory between batches, nothing is dropped as late, and a repeated batch replaces its own files.
    """
    usable = F.col("imsi").isNotNull() & F.col("item").isNotNull()
    columns = ["charge_id", "imsi", "item", "amount", "charged_at", (F.col("amount") < 0).alias("refund"), F.to_date("charged_at").alias("day")]
    refunds = read_stream(spark, refund_source, CHARGE_SCHEMA, files_per_trigger).where(usable & (F.col("amount") < 0)).select(*columns)
    payments = read_stream(spark, payment_source, CHARGE_SCHEMA, files_per_trigger).where(usable & (F.col("amount") > 0)).select(*columns)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("refund", "day").parquet(f"{out}/seen/batch={batch_id}")
        seen = spark.read.schema(_SEEN).option("basePath", f"{out}/seen").parquet(f"{out}/seen").where(F.col("batch") <= batch_id)
        new = F.col("batch") == batch_id
        days = {r["refund"]: r for r in seen.where(new).groupBy("refund").agg(F.min("day").alias("first"), F.max("day").alias("last")).collect()}
        found = []
        if True in days:
            reach = F.col("day").between(F.date_sub(F.lit(days[True]["first"]), REACH_DAYS), F.lit(days[True]["last"]))
            found.append(_origins(seen.where(new & F.col("refund")), seen.where(~F.col("refund") & reach)))
        if False in days:
            reach = F.col("day").between(F.lit(days[False]["first"]), F.date_add(F.lit(days[False]["last"]), REACH_DAYS))
            found.append(_origins(seen.where(~new & F.col("refund") & reach), seen.where(new & ~F.col("refund"))))
        for i, part in enumerate(found):
            part.write.mode("append" if i else "overwrite").parquet(f"{out}/matches/batch={batch_id}")

    finish(refunds.unionByName(payments).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    best = spark.read.schema(_MATCH).parquet(f"{out}/matches").groupBy("refund_id").agg(
        F.max(F.struct("paid_at", "origin_id", "origin_amount")).alias("origin"))
    every = spark.read.schema(_SEEN).parquet(f"{out}/seen").where("refund").select(
        F.col("charge_id").alias("refund_id"), "imsi", "item", F.col("amount").alias("refund_amount")).distinct()
    return every.join(best, "refund_id", "left").select(
        "refund_id", "imsi", "item", "refund_amount", "origin.origin_id", "origin.origin_amount")
