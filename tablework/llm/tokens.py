"""Exact token counts of a text collection for every context length.

Documents are tokenized whole and counted by their length in tokens.  That
histogram answers everything else: sums from its end give, for each length, how many
documents are at least that long and how many tokens remain if texts are cut there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.secrets import encoding, vocabulary_path
from tablework.llm.storage import written
from tablework.sources.tables import read_table

_BAND = 512
# The tokenizer's regular expression fails on a run of a million blanks.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}+")


def count_tokens(tokens: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of a text with white space of any length.

    The tokenizer takes a run of white space as one piece, but for its last character if a word follows.
    Long runs are counted as such pieces, and the texts between them as usual.
    """
    total, at = 0, 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(tokens.encode_ordinary(text[at:run.start()])) + len(tokens._encode_single_piece(text[run.start():end]))
        at = end
    return total + len(tokens.encode_ordinary(text[at:]))


def token_lengths(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """One column ``length``: the number of tokens of each row's whole text; null texts have 0."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoding(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"length": [count_tokens(tokens, t) if t else 0 for t in batch[text]]},
                               dtype="int64")

    return docs.select(text).mapInPandas(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``(length, documents)`` for every length that occurs."""
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def context_table(histogram: DataFrame) -> DataFrame:
    """What each context limit means, one row per length that occurs.

    ``documents`` have exactly this length, ``documents_from`` this or a greater one;
    ``tokens`` is what remains if every text is cut to the length; ``share_within`` is the share of
    documents that fit, so the first row at or above q is the q-quantile of
    the lengths.  An empty collection has no rows.

    The running sums are taken inside bands of lengths and over the totals of the bands, so no
    task gets all lengths.
    """
    h = histogram.withColumn("band", F.floor(F.col("length") / _BAND))
    weight = F.col("length") * F.col("documents")
    totals = h.groupBy("band").agg(F.sum("documents").alias("documents_in"), F.sum(weight).alias("tokens_in"))
    below, above = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy(F.desc("band"))
    offsets = totals.select(
        "band", F.coalesce(F.sum("tokens_in").over(below), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("documents_in").over(above.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("documents_after"),
        F.sum("documents_in").over(Window.partitionBy()).alias("all_documents"))
    up, down = Window.partitionBy("band").orderBy("length"), Window.partitionBy("band").orderBy(F.desc("length"))
    summed = h.join(offsets, "band").select(
        "length", "documents", "all_documents",
        (F.col("documents_after") + F.sum("documents").over(down)).alias("documents_from"),
        (F.col("tokens_before") + F.sum(weight).over(up) - weight).alias("tokens_shorter"))
    return summed.select(
        "length", "documents", "documents_from",
        (F.col("tokens_shorter") + F.col("length") * F.col("documents_from")).alias("tokens"),
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents"))
        .alias("share_within"))


def document_context_table(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that each context limit leaves, over all documents."""
    lengths = token_lengths(read_table(spark, folder, "documents"), vocabulary_path())
    return context_table(written(length_histogram(lengths), "length-histogram"))
