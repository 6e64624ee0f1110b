"""Finding the columns that hold categories rather than measures."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_values(df: DataFrame, columns: Sequence[str], most: int = 20) -> DataFrame:
    """``(column_name, value, lines)`` for every column with at most ``most`` different non-null values.

    One pass serves all columns.  A task stops counting a column at the first value too many and only reports
    that, so at most ``most`` rows per column and task are shuffled, whatever the columns hold.
    """
    schema = pa.schema([("column_name", pa.string()), ("value", pa.float64()), ("lines", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, dict | None] = {name: {} for name in columns}
        for batch in batches:
            for name in [n for n, found in counts.items() if found is not None]:
                for entry in pc.value_counts(batch.column(name).drop_null()).to_pylist():
                    found = counts[name]
                    found[entry["values"]] = found.get(entry["values"], 0) + entry["counts"]
                    if len(found) > most:
                        counts[name] = None
                        break
        rows = [{"column_name": name, "value": value, "lines": lines}
                for name, found in counts.items() for value, lines in ({None: 0} if found is None else found).items()]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    found = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(count, "column_name string, value double, lines long")
    # A few rows per column: its values, and a null where some task gave up.
    column = Window.partitionBy("column_name")
    return (found.groupBy("column_name", "value").agg(F.sum("lines").alias("lines"))
            .withColumn("values", F.count("*").over(column)).withColumn("given_up", F.max(F.col("value").isNull()).over(column))
            .where((F.col("values") <= most) & ~F.col("given_up")).select("column_name", "value", "lines"))
