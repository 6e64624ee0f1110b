"""Streaming jobs over landed charge files: ingestion, running totals, sliding windows, keyed balances.

Charges arrive as Parquet files in arrival order.  A charge can be delivered
twice (identical copies, same ``charge_id``); streams keep one per id with
Spark's streaming de-duplication, whose state lives in the checkpoint (use
the RocksDB state store on a cluster, where it spills to local disk).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.plans.billing import current_operator
from tablework.streaming.common import finish, overwrite_each_batch, read_stream

CHARGE_SCHEMA = ("charge_id bigint, imsi string, item string, amount bigint, charged_at timestamp_ntz, "
                 "loaded_at timestamp_ntz")
CHARGE_COLUMNS = ["charge_id", "imsi", "item", "amount", "charged_at", "loaded_at"]


def accepted(stream: DataFrame) -> DataFrame:
    """Charges with a SIM and an amount, one per ``charge_id`` across the whole stream."""
    return stream.where(F.col("imsi").isNotNull() & F.col("amount").isNotNull()).dropDuplicates(["charge_id"])


def ingest_charges(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                   files_per_trigger: int = 1) -> DataFrame:
    """Land charges into a ``charge_date``-partitioned Parquet table, unusable rows to a quarantine.

    Both outputs use the file sink, which commits each batch exactly once;
    re-running after a stop resumes from the checkpoint.  Late charges
    land in the partition of their own charge date.
    """
    s = read_stream(spark, source, CHARGE_SCHEMA, files_per_trigger)
    reason = F.when(F.col("imsi").isNull(), "missing imsi").otherwise("missing amount")
    bad = s.where(F.col("imsi").isNull() | F.col("amount").isNull()).withColumn("reason", reason)
    good = accepted(s).withColumn("charge_date", F.to_date("charged_at"))
    q1 = (good.writeStream.format("parquet").partitionBy("charge_date").option("path", target)
          .option("checkpointLocation", f"{checkpoint}/accepted").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    finish(q1, q2)
    return spark.read.parquet(target).select(*CHARGE_COLUMNS, F.col("charge_date").cast("date"))


def operator_running_totals(spark: SparkSession, source: str, subscribers: DataFrame, out: str, checkpoint: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Running charge count and amount per operator, each charge joined to its SIM's current operator.

    The register side is static (one row per SIM); the totals are a
    complete-mode streaming aggregation re-published after every batch.
    """
    ops = current_operator(subscribers).select("imsi", "operator_id")
    s = accepted(read_stream(spark, source, CHARGE_SCHEMA, files_per_trigger).select("charge_id", "imsi", "amount"))
    totals = s.join(ops, "imsi").groupBy("operator_id").agg(F.count("*").alias("charges"),
                                                            F.sum("amount").alias("amount"))
    q = (totals.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finish(q)
    return spark.read.parquet(out).select("operator_id", "charges", F.col("amount").cast("bigint"))


def sliding_windows(spark: SparkSession, source: str, out: str, checkpoint: str, length: str = "1 hour",
                    slide: str = "15 minutes", files_per_trigger: int = 1) -> DataFrame:
    """Charge counts and amounts per item over sliding event-time windows; late rows still count."""
    s = read_stream(spark, source, CHARGE_SCHEMA, files_per_trigger).dropDuplicates(["charge_id"])
    agg = s.groupBy(F.window("charged_at", length, slide).alias("w"), "item").agg(
        F.count("*").alias("charges"), F.sum("amount").alias("amount"))
    q = (agg.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finish(q)
    return spark.read.parquet(out).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "item",
                                          "charges", F.col("amount").cast("bigint"))


BALANCE_PIECE = ("imsi string, loaded_at timestamp_ntz, charge_id bigint, total bigint, lowest bigint, charges bigint, "
                 "since_lowest bigint")


def balance_pieces(charges: DataFrame) -> DataFrame:
    """What runs of one SIM's charges do to any balance before them: one row per SIM, task and Arrow batch.

    A balance that restarts at 0 whenever it falls to 0 or below only depends on the run's ``total``, on the ``lowest``
    running total in it, and on how many charges came in all and after the last lowest one.  So charges
    are dealt out by SIM and time, and a SIM with very many of them is shared by several tasks.
    ``loaded_at`` and ``charge_id`` are those of the first charge and tell the order of the pieces.
    """
    order = ["imsi", "loaded_at", "charge_id"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            running = batch.groupby("imsi", sort=False)["amount"].cumsum()
            lowest = running.groupby(batch["imsi"], sort=False).transform("min")
            place = batch.groupby("imsi", sort=False).cumcount() + 1
            rows = batch.assign(running=running, lowest=lowest, place=place, low_place=place.where(running == lowest, 0))
            out = rows.groupby("imsi", sort=False).agg(
                loaded_at=("loaded_at", "first"), charge_id=("charge_id", "first"), total=("running", "last"),
                lowest=("lowest", "first"), charges=("place", "last"), low_place=("low_place", "max")).reset_index()
            yield out.assign(since_lowest=out["charges"] - out["low_place"]).drop(columns="low_place")

    return (charges.select(*order, "amount").repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(pieces, BALANCE_PIECE))


def balances_of(pieces: DataFrame, *order: str) -> DataFrame:
    """``(imsi, balance, charges)`` after all pieces in ``order``, for SIMs whose balance is above 0."""
    def after(state, piece):
        restarts = state["balance"] + piece["lowest"] <= 0
        return F.struct(
            F.when(restarts, piece["total"] - piece["lowest"]).otherwise(state["balance"] + piece["total"]).alias("balance"),
            F.when(restarts, piece["since_lowest"]).otherwise(state["charges"] + piece["charges"]).alias("charges"))

    in_order = F.sort_array(F.collect_list(F.struct(*order, "total", "lowest", "charges", "since_lowest")))
    start = F.struct(F.lit(0).cast("bigint").alias("balance"), F.lit(0).cast("bigint").alias("charges"))
    return (pieces.groupBy("imsi").agg(in_order.alias("pieces")).select("imsi", F.aggregate("pieces", start, after).alias("state"))
            .select("imsi", "state.balance", "state.charges").where("balance > 0"))


def balances(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Running balance per SIM over a stream of charges; a balance at or below zero starts afresh.

    Every batch stores what its charges do to the balances of the SIMs it touched, under its batch id, so that
    a replay overwrites itself and a restart goes on from there.  The balances follow from these pieces in batch order.
    """
    s = accepted(read_stream(spark, source, CHARGE_SCHEMA, files_per_trigger)).select("charge_id", "imsi", "amount", "loaded_at")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # dealing out by range reads the batch twice
        try:
            (balance_pieces(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))
        finally:
            batch.unpersist()

    finish(s.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return balances_of(spark.read.parquet(out), "batch_id", "loaded_at", "charge_id")
