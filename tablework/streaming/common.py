"""Shared pieces of the streaming jobs: file sources, run-to-completion, idempotent batch sinks.

Every job reads a folder of landed files with a declared schema, runs with
``trigger(availableNow=True)`` so it processes everything present and stops,
and keeps its progress in a checkpoint folder: running it again after a
stop resumes where it left off.  Sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writers that
overwrite a folder named by the batch id, so a replayed batch replaces its
own earlier output instead of adding to it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


def read_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """New files of ``source`` in arrival (modification time) order, ``files_per_trigger`` per batch."""
    return (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .load(source))


def finish(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to drain their sources; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def event_ts(col: Column | str) -> Column:
    """A zone-less time as ``timestamp`` for windows and watermarks (the session zone is applied
    consistently, so order and durations are kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp")


def to_ntz(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def overwrite_each_batch(path: str):
    """A ``foreachBatch`` writer that replaces ``path`` with the batch (for complete-mode results)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def batch_folder_writer(path: str, transform=None):
    """A ``foreachBatch`` writer that stores each batch under ``path/batch=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def params_upto(spark: SparkSession, path: str, before: int | None = None) -> dict | None:
    """Parameters stored by the latest batch (strictly before ``before`` when given)."""
    try:
        stored = spark.read.parquet(path).select("batch_id", "params")
    except AnalysisException:
        return None
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    row = stored.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return json.loads(row[0]["params"]) if row else None


def save_params(spark: SparkSession, path: str, batch_id: int, params: dict) -> None:
    """One small row per batch id; a replayed batch overwrites its own row."""
    (spark.createDataFrame([(batch_id, json.dumps(params))], "batch_id long, params string")
     .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
