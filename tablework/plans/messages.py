"""Message-log selection: records of one topic within offset ranges, payloads decoded as UTF-8.

A message log has the shape of a message broker's records: ``topic``,
``partition``, ``offset`` and a binary ``value``.  Selecting offset ranges
is a filter that Parquet can push down; decoding is a JVM function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_ranges(messages: DataFrame, topic: str, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """Messages of ``topic`` with ``start <= offset < end`` for their partition, payload as text.

    Payloads that are not valid UTF-8 decode to null instead of failing the job.
    """
    cond = None
    for part, (start, end) in sorted(ranges.items()):
        term = (F.col("partition") == part) & (F.col("offset") >= start) & (F.col("offset") < end)
        cond = term if cond is None else cond | term
    picked = messages.where((F.col("topic") == topic) & (cond if cond is not None else F.lit(False)))
    text = F.when(F.try_validate_utf8(F.col("value").cast("string")).isNotNull(), F.col("value").cast("string"))
    return picked.select("partition", "offset", text.alias("text"))
