"""Document text jobs: word counts, top words and term weighting over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.sources.tables import read_table


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated token (single spaces only, empty tokens dropped)."""
    d = read_table(spark, folder, "documents", spread=True).select("text")
    words = d.select(F.explode(F.split("text", " ", -1)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count("*").alias("count"))


WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents
                                     WHERE text IS NOT NULL) WHERE word <> '' GROUP BY word
"""


def word_top(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent ASCII-alphanumeric tokens (split at space, comma, full stop)."""
    d = read_table(spark, folder, "documents", spread=True).select("text")
    words = (d.select(F.explode(F.split("text", "[ ,.]", -1)).alias("word"))
             .where(F.col("word").rlike(r"^[A-Za-z0-9]+$")))
    counts = words.groupBy("word").agg(F.count("*").alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # At most k rows: the ranking window runs on a bounded input.
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


WORD_TOP_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[ ,.]')) AS word FROM documents WHERE text IS NOT NULL),
     c AS (SELECT word, COUNT(*) AS count FROM w WHERE regexp_full_match(word, '[A-Za-z0-9]+') GROUP BY word)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 3
"""
