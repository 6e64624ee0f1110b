"""Whole-file and fixed-width binary sources, and JSON documents that may be arrays of items."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)``: every file of ``path`` read whole as one string."""
    return (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def read_fixed_records(spark: SparkSession, path: str, dtype: np.dtype, schema: str) -> DataFrame:
    """Fixed-width binary records decoded with a NumPy structured ``dtype`` into a frame.

    ``binaryRecords`` splits files into whole records across tasks (there is
    no DataFrame source for fixed-width records); each task decodes its
    records in one vectorised ``frombuffer`` call.
    """
    dt = np.dtype(dtype)
    rdd = spark.sparkContext.binaryRecords(path, dt.itemsize)

    def decode(records):
        buf = b"".join(records)
        if not buf:
            return iter(())
        arr = np.frombuffer(buf, dtype=dt)
        return iter([tuple(v.item() for v in row) for row in arr])

    return spark.createDataFrame(rdd.mapPartitions(decode), schema)


def read_json_documents(spark: SparkSession, path: str, schema: str, ntz_format: str | None = None) -> DataFrame:
    """Multi-line JSON files holding one object or an array of objects; one row per object."""
    reader = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
    if ntz_format:
        reader = reader.option("timestampNTZFormat", ntz_format)
    return reader.json(path)
