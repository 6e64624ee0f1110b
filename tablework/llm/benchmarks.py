"""Finds passages of benchmark items in documents, also edited ones.

An item and a document that share a word 3-gram are compared around that place by
Smith-Waterman alignment of their words, which bridges changed, added and missing words.
Of the seeds that both hold, the rarest lead: places with a 3-gram that few items have are aligned first.
Places with common ones only follow, because an edited copy may have lost its rare ones, but only where they hold enough
of the item's words to beat what is found by then.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.storage import free_name
from tablework.llm.words import text_hashes
from tablework.sources.tables import read_table

SEED_WORDS = 3
LEAST_SHARE = 0.6
ITEM_BLOCK = 10_000
BLOCK_CHARS = 20_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass
class Items:
    """A block of items: their words, and all seeds as sorted arrays (hash, item, place in the item, number of places with this hash)."""
    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, ids: pd.Series, texts: pd.Series) -> Items:
        words, grams = map(list, zip(*text_hashes(texts, SEED_WORDS)))
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        seeds = np.concatenate(grams)
        order = np.argsort(seeds, kind="stable")
        seeds = seeds[order]
        spread = np.searchsorted(seeds, seeds, "right") - np.searchsorted(seeds, seeds, "left")
        return cls(ids.to_numpy(), words, seeds, item[order], place[order], spread)

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text whose seed some item has, each with the entry of that seed; one row per pair."""
        low, high = np.searchsorted(self.seeds, grams, "left"), np.searchsorted(self.seeds, grams, "right")
        count = high - low
        at = np.repeat(np.arange(len(grams)), count)
        return at, np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """The best Smith-Waterman score of any part of ``item`` against any part of ``passage``."""
    steps = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        across = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(row + GAP, 0)
        row[1:] = np.maximum(row[1:], across)
        row = np.maximum.accumulate(row + steps) - steps
        best = max(best, int(row.max()))
    return best


def find_items(words: np.ndarray, grams: np.ndarray, items: Items) -> list[tuple[int, float]]:
    """``(item, share)`` for every item of which a copy is in the text; ``share`` is its score over that of a full copy."""
    at, entry = items.hits(grams)
    if not len(at):
        return []
    item, offset = items.item[entry], at - items.place[entry]
    order = np.lexsort((offset, item))
    item, offset, spread = item[order], offset[order], items.spread[entry][order]
    lengths = np.array([len(items.words[i]) for i in item])
    new = np.append(True, (item[1:] != item[:-1]) | (offset[1:] - offset[:-1] > lengths[1:] // 4 + 1))
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(item))
    found: dict[int, float] = {}
    for cluster in np.argsort(np.minimum.reduceat(spread, starts), kind="stable"):
        low, high = starts[cluster], ends[cluster]
        own = items.words[item[low]]
        slack = int(MATCH * (1 - LEAST_SHARE) * len(own)) + 1  # a copy with more added words scores too low
        passage = words[max(offset[low] - slack, 0):offset[high - 1] + len(own) + slack]
        possible = np.isin(own, passage).mean()  # only words that are in both add to a score
        if possible >= LEAST_SHARE and possible > found.get(int(item[low]), 0):
            share = alignment_score(own, passage) / (MATCH * len(own))
            if share >= LEAST_SHARE:
                found[int(item[low])] = max(share, found.get(int(item[low]), 0))
    return list(found.items())


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of about ``ITEM_BLOCK`` and ``BLOCK_CHARS`` characters, which bounds what is sent to the tasks."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-count // ITEM_BLOCK), -(-chars // BLOCK_CHARS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        if len(rows):
            yield Items.of(rows["item_id"], rows["text"])


def _leaks_column(items: Items, docs: DataFrame):
    """Column function: the items of one block of which a text holds a copy."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("array<struct<item_id long, share double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        own = shared.value
        return pd.Series([[{"item_id": own.ids[i], "share": share} for i, share in find_items(words, grams, own)]
                          for words, grams in text_hashes(texts, SEED_WORDS)])

    return leaks


def with_leaks(docs: DataFrame, items: DataFrame, into: str = "leaks") -> DataFrame:
    """``docs`` with an array of ``(item_id, share)`` for every item of which its text holds a copy.

    ``share`` is 1 for a whole copy and falls with every change; copies from ``LEAST_SHARE`` on are
    reported.  Null and empty texts hold none.  Items without text or with fewer than three words are not looked for,
    and repeated items are one.  Rows of ``docs`` stay as they are; a column named ``into`` is replaced.
    """
    found = [_leaks_column(block, docs)("text") for block in _item_blocks(items)]
    empty = F.array().cast("array<struct<item_id long, share double>>")
    return docs.withColumn(into, F.concat(*found) if found else empty)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, item_id, share)`` for every benchmark item found in a document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (with_leaks(docs, read_table(spark, folder, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share"))


def drop_documents_with_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` without the documents that hold a copy of a benchmark item."""
    found = free_name(docs, "leaks")
    return with_leaks(docs, read_table(spark, folder, "benchmark"), found).where(F.size(found) == 0).drop(found)
