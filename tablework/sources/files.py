"""File sources and sinks: text, CSV, JSON, ORC, Avro, LIBSVM, key/value text and sequence files.

Thin, explicit settings over Spark's readers and writers, chosen so that a
write followed by a read returns the same rows: declared schemas instead of
inference, ``\\n`` as the only line separator, microsecond timestamp formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The Avro source ships inside Spark's SQL jar; it is addressed by class name
# when the short name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a single string column as text lines, optionally compressed (gzip, bzip2, ...)."""
    w = df.write.mode("overwrite").option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``line``) per ``\\n``-terminated line; carriage returns stay inside lines."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; fields holding separators, quotes or line breaks are quoted, nulls left empty."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("timestampNTZFormat", NTZ_FORMAT).option("timestampFormat", NTZ_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV under a declared schema; quoted fields may span lines."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("timestampNTZFormat", NTZ_FORMAT).option("timestampFormat", NTZ_FORMAT).csv(path))


def write_key_value_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """``key<TAB>value`` lines."""
    write_lines(df.select(F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value)).alias("value")), path)


def read_key_value_text(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` split at the first tab of every line; a line without a tab has an empty value."""
    parts = F.split(F.col("line"), "\t", 2)
    return read_lines(spark, path).select(parts[0].alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def write_libsvm(df: DataFrame, label: str, values: str, path: str) -> None:
    """LIBSVM lines: the label, then ``index:value`` for non-zero entries with 1-based indices."""
    pairs = F.filter(F.transform(F.col(values), lambda v, i: F.struct((i + 1).alias("i"), v.cast("double").alias("v"))),
                     lambda s: s["v"] != 0)
    text = F.transform(pairs, lambda s: F.concat(s["i"].cast("string"), F.lit(":"), s["v"].cast("string")))
    # A missing label is written as NaN (LIBSVM needs one) and read back as null.
    lab = F.coalesce(F.col(label).cast("double"), F.lit(float("nan")))
    line = F.concat_ws(" ", lab.cast("string"), F.array_join(text, " "))
    write_lines(df.select(F.trim(line).alias("value")), path)


def read_libsvm(spark: SparkSession, path: str, dimension: int) -> DataFrame:
    """``(label, features array<double>)`` through Spark's LIBSVM source."""
    from pyspark.ml.functions import vector_to_array

    d = spark.read.format("libsvm").option("numFeatures", dimension).load(path)
    label = F.when(~F.isnan("label"), F.col("label")).alias("label")
    return d.select(label, vector_to_array("features").alias("features"))
