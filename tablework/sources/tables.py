"""Loading the named input tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading goes
through ``spark.read.parquet`` so Catalyst can prune columns and push filters
into the scan; callers select only the columns they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """The table as a DataFrame.

    ``spread=True`` is for CPU-heavy per-row work (tokenising long texts):
    when the scan yields fewer partitions than the cluster has task slots
    (a few large row groups), rows are dealt round-robin to all slots.  On a
    table stored as many splits this is a no-op, so it never adds a
    shuffle where the scan is already parallel.
    """
    df = spark.read.parquet(table_path(folder, name))
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots)
    return df
