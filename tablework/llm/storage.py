"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablework.session import checkpoint_root


def _new_folder(df: DataFrame, name: str) -> str:
    return f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Steps run in the ``with`` block remove their shuffle files at their end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write(df: DataFrame, path: str) -> None:
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and the plan stays short.
    """
    path = _new_folder(df, name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, for a table that only the ``with`` block reads: its new folder is removed behind the block."""
    spark, path = df.sparkSession, _new_folder(df, name)
    _write(df, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any spelling."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
