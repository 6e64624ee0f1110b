"""Passages that documents repeat from other documents, in the same or nearly the same words.

Under one hash function, the smallest hash of a stretch of text is its signature.  The
positions with the smallest hashes form a Cartesian tree, and each of its nodes stands for all
stretches that lie in the node's subtree and hold the node's position: a compact window
``(low, at, high)``.  So few windows cover every stretch of a text.  Stretches with the
same signature under two hash functions lie in windows that overlap, which an interval join finds.
Documents that share such a pair are compared with the first of them by chains of equal n-grams,
which bridge changed, added and missing words.  Places where that finds no passage are grouped once more without the
first document.  What is left after that are short lines that very many documents share; a longer passage around such a line has
signatures outside it, and so is found in smaller groups.  Of documents with the same text only the first takes part in all this; the others repeat it whole.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.storage import written, written_for_now
from tablework.llm.words import SHINGLE_WORDS, mixed, text_hashes
from tablework.sources.tables import read_table

LEAST_WORDS = 50
HASHES = 4
# Two stretches of a Jaccard index of 0.75 share the signatures of one of these pairs with a chance of 0.91.
PAIRS = [(0, 1), (2, 3), (0, 2), (1, 3), (0, 3)]
WIDTH = LEAST_WORDS - SHINGLE_WORDS + 1


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of some run of ``width`` values, in order.

    The position takes the place of a value's last bits, so running minima tell where they lie.
    """
    runs = len(values) - width + 1
    if runs < 1:
        return np.empty(0, np.int64)
    places = np.uint64((1 << len(values).bit_length()) - 1)
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values & ~places | np.arange(len(values), dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    found = (np.minimum(back[:runs], ahead[width - 1:width - 1 + runs]) & places).astype(np.int64)
    return found[np.append(True, found[1:] != found[:-1])]


def compact_windows(values: np.ndarray, width: int = WIDTH) -> list[tuple[int, int, int]]:
    """``(low, at, high)`` of every node of the Cartesian tree of ``values`` whose subtree has ``width`` or more places.

    Such a node is the smallest value of some run of ``width``, and so are its ancestors; the tree is built of these only.
    """
    places = sliding_minima(values, width)
    windows, lows, ats, ranks = [], [], [], []
    # A rank below all others ends the nodes that are still open at the end of the text.
    for at, rank in zip([*places.tolist(), len(values)], [*values[places].tolist(), -1]):
        low = ats[-1] + 1 if ats else 0
        while ranks and ranks[-1] > rank:
            ranks.pop()
            low, place = lows.pop(), ats.pop()
            if at - low >= width:
                windows.append((low, place, at - 1))
        lows.append(low)
        ats.append(at)
        ranks.append(rank)
    return windows


def whole_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, first_id, words)``: documents whose text an earlier one has too, and the first such one.

    Each text counts as its 128-bit digest, so no text is shuffled, and a group of any size is summed up before the shuffle.
    """
    @F.pandas_udf("int")
    def word_count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(text.encode("utf-8", "surrogatepass").split()) for text in texts], dtype="int32")

    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.md5("text").alias("digest"), word_count("text").alias("words"))
    groups = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return (texts.join(groups.where("first_id < last_id").drop("last_id"), "digest").where("first_id < doc_id")
            .select("doc_id", "digest", "first_id", "words").distinct())


def document_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, hash, signature, low, at, high)``: the compact windows of every text under each hash function.

    ``digest`` tells texts apart; here it is the hash of the texts' ``digest``.
    """
    salts = mixed(np.arange(1, HASHES + 1, dtype=np.uint64))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches for _, part in whole.groupby(np.arange(len(whole)) // 500)):
            found, signatures, counts = [], [], []
            for _, grams in text_hashes(batch["text"]):
                for salt in salts:
                    values = mixed(grams ^ salt)
                    own = compact_windows(values)
                    found += own
                    counts.append(len(own))
                    signatures.append(values[[at for _, at, _ in own]] if own else values[:0])
            low, at, high = np.array(found, np.int32).reshape(-1, 3).T
            yield pd.DataFrame({"doc_id": np.repeat(np.repeat(batch["doc_id"].to_numpy(), HASHES), counts),
                                "digest": np.repeat(np.repeat(batch["digest"].to_numpy(), HASHES), counts),
                                "hash": np.repeat(np.tile(np.arange(HASHES, dtype=np.int32), len(batch)), counts),
                                "signature": np.concatenate(signatures).astype(np.int64), "low": low, "at": at, "high": high})

    return (docs.where("doc_id is not null").select("doc_id", "text", F.hash("digest").alias("digest"))
            .mapInPandas(windows, "doc_id long, digest int, hash int, signature long, low int, at int, high int"))


def _in_several(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys occur in more than one document, with the first of them as ``first``."""
    groups = rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "at", "low", "high")).alias("first"), F.max("doc_id").alias("last"))
    return rows.join(groups.where("first.doc_id < last").drop("last"), list(keys))


def overlapping_pairs(doc: np.ndarray, kind: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray,
                      pairs: list[tuple[int, int]] = PAIRS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of ``pairs`` the windows of both hash functions that share a stretch of ``WIDTH`` places with both signatures.

    Windows are ordered by document and place.  Signatures of one such stretch lie within ``WIDTH`` places, so each window
    is only compared with its neighbours, however long the text.
    """
    run = np.cumsum(np.append(0, doc[1:] != doc[:-1])) * (1 << 33) + at
    of = [np.flatnonzero(kind == k) for k in range(HASHES)]
    for number, (one, other) in enumerate(pairs):
        x, y = of[one], of[other]
        first, last = np.searchsorted(run[y], run[x] - WIDTH, "right"), np.searchsorted(run[y], run[x] + WIDTH, "left")
        count = last - first
        i = np.repeat(x, count)
        j = y[np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
        left, right = np.maximum(low[i], low[j]), np.minimum(high[i], high[j])
        fits = (left <= np.minimum(at[i], at[j])) & (right >= np.maximum(at[i], at[j])) & (right - left + 1 >= WIDTH)
        yield number, i[fits], j[fits]


def shared_windows(windows: DataFrame) -> DataFrame:
    """The windows whose signature some other text has too."""
    groups = windows.groupBy("signature").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
    return windows.join(groups.where("first < last").select("signature"), "signature")


def signature_pairs(shared: DataFrame, copies: DataFrame) -> DataFrame:
    """``(doc_id, signature, at, low, high)``: stretches with the signatures of two hash functions, these joined to one.

    The texts in ``copies`` have none.  A row without a hash function marks each of them, so they are left out where the
    windows of a document come together, and no text is shuffled for it.
    """
    marks = copies.select("doc_id", F.hash("digest").alias("digest"), F.lit(-1).alias("hash"), F.lit(0).cast("long").alias("signature"),
                          *(F.lit(-1).alias(c) for c in ("low", "at", "high")))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        texts = mixed(rows["doc_id"].to_numpy().astype(np.uint64)) ^ rows["digest"].to_numpy().astype(np.uint64)
        copied = rows["hash"].to_numpy() < 0
        if copied.any():
            rows = rows[~np.isin(texts, texts[copied])]
        doc, kind, at, low, high, signature = (rows[c].to_numpy() for c in ("doc_id", "hash", "at", "low", "high", "signature"))
        signature, parts = signature.astype(np.int64).view(np.uint64), []
        for number, i, j in overlapping_pairs(doc, kind, at, low, high):
            joined = mixed(mixed(signature[i] + np.uint64(number)) ^ signature[j]).view(np.int64)
            parts.append(pd.DataFrame({"doc_id": doc[i], "signature": joined, "at": at[i], "low": np.maximum(low[i], low[j]),
                                       "high": np.minimum(high[i], high[j])}))
        return pd.concat(parts, ignore_index=True)

    def by_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = int(np.searchsorted(rows["doc_id"].to_numpy(), rows["doc_id"].iloc[-1])) if len(rows) else 0
            if cut:
                yield join(rows.iloc[:cut])
            rest = rows.iloc[cut:]
        if rest is not None and len(rest):
            yield join(rest)

    return (shared.unionByName(marks).repartition("doc_id").sortWithinPartitions("doc_id", "at")
            .mapInPandas(by_document, "doc_id long, signature long, at int, low int, high int"))


def candidate_passages(pairs: DataFrame) -> DataFrame:
    """``(doc_id, first_id, low, high, first_low, first_high, places)``: where a document may repeat the first one of a group.

    The bounds hold all such places of the two documents and ``WIDTH`` more on each side, where an edited passage may go on.  ``places`` are
    ``(low, shift)``, and ``shift`` is the way from a place in the document to that in the first one.
    """
    wider = lambda low: F.greatest(F.min(low) - WIDTH, F.lit(0))
    return pairs.repartition("doc_id").groupBy("doc_id", F.col("first.doc_id").alias("first_id")).agg(
        wider("low").alias("low"), (F.max("high") + WIDTH).alias("high"), wider("first.low").alias("first_low"),
        (F.max("first.high") + WIDTH).alias("first_high"),
        F.sort_array(F.collect_set(F.struct("low", (F.col("first.at") - F.col("at")).alias("shift")))).alias("places"))


def equal_runs(own: np.ndarray, first: np.ndarray, lows: np.ndarray, shifts: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, first_start, length)`` of the runs of n-grams that both texts hold in the same order.

    Of several equal n-grams in ``first``, the one nearest to the shift that holds from the last of ``lows`` on is taken.
    """
    order = np.argsort(first, kind="stable")
    values = first[order]
    low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
    at = np.flatnonzero(high > low)
    if not len(at):
        return []
    low, high = low[at], high[at]
    target = at + shifts[np.maximum(np.searchsorted(lows, at, "right") - 1, 0)]
    keys = np.searchsorted(values, values, "left") * len(first) + order
    near = np.searchsorted(keys, low * len(first) + np.clip(target, 0, len(first) - 1))
    before, behind = order[np.maximum(near - 1, low)], order[np.minimum(near, high - 1)]
    to = np.where(np.abs(before - target) < np.abs(behind - target), before, behind)
    cuts = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(to) != 1)))
    return list(zip(at[cuts].tolist(), to[cuts].tolist(), np.diff(np.append(cuts, len(at))).tolist()))


def _in_order(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The runs with the most n-grams of those that stand in the same order in both texts."""
    ends, weights, last, before = [], [], [], []
    for k, (_, to, length) in enumerate(runs):
        at = bisect.bisect_right(ends, to)
        before.append(last[at - 1] if at else None)
        weight, end = length + (weights[at - 1] if at else 0), to + length
        at = bisect.bisect_left(ends, end)
        if at and weights[at - 1] >= weight:
            continue
        cut = at
        while cut < len(ends) and weights[cut] <= weight:
            cut += 1
        ends[at:cut], weights[at:cut], last[at:cut] = [end], [weight], [k]
    chain, k = [], last[-1] if last else None
    while k is not None:
        chain.append(runs[k])
        k = before[k]
    return chain[::-1]


def matching_parts(runs: list[tuple[int, int, int]], least: int = WIDTH) -> list[tuple[int, int, int]]:
    """Parts ``(start, end, first_start)`` of ``least`` or more places that share 0.75 of their n-grams with the first text.

    Of a and b n-grams, s shared ones are a Jaccard index of 0.75 if 7s = 3(a + b).  Sums up to the end of a run
    and up to the start of an earlier one tell at once whether the part between reaches it.  The longest part is taken, then
    the longest ones before and behind it.
    """
    parts, open_slices = [], [np.array(_in_order(runs), np.int64).reshape(-1, 3)]
    while open_slices:
        own = open_slices.pop()
        if not len(own):
            continue
        start, to, length = own.T
        shared = 7 * np.cumsum(length)
        at_start, at_end = shared - 7 * length - 3 * (start + to), shared - 3 * (start + to + 2 * length)
        # The first run from which the part up to the end of each run shares enough; a run alone always does.
        origin = np.searchsorted(-np.minimum.accumulate(at_start), -at_end, "left")
        sizes = start + length - start[origin]
        k = int(sizes.argmax())
        if sizes[k] >= least:
            first = int(origin[k])
            parts.append((int(start[first]), int(start[k] + length[k]), int(to[first])))
            open_slices += [own[:first], own[k + 1:]]
    return sorted(parts)


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end, first_id, first_start)``: passages of 50 or more words that repeat an earlier document.

    Places are word numbers, and ``end`` is behind the last word.  Words are runs without ASCII white space, A-Z as a-z.
    The passage and the one that starts at ``first_start`` in the document ``first_id`` share 0.75 of their
    word 5-grams or more.  Of all documents that hold a passage, the one with the smallest id is named and has no row
    for it.  Null, empty and short texts and rows without an id have no passages; different texts under one id
    count as one document's, and each of them is compared.  A passage inside another one is left out.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    copies = written(whole_copies(docs), "whole-copies")
    with written_for_now(document_windows(docs), "windows") as windows:
        shared = written(shared_windows(windows), "shared-windows")
    stretches = signature_pairs(shared, copies).select("signature", "doc_id", "at", "low", "high")
    with written_for_now(stretches, "stretches") as stretches:
        pairs = written(_in_several(stretches, "signature"), "signature-pairs")
    texts = written(text_ngrams(docs, pairs.select("doc_id").distinct(), copies), "passage-ngrams")
    later = pairs.where("doc_id > first.doc_id")
    parts = written(_compared(candidate_passages(later), texts), "repeated-passages")
    explained = parts.select(F.col("doc_id").alias("of"), "start", "end")
    left = later.drop("first").join(
        explained, (F.col("doc_id") == F.col("of")) & F.col("at").between(F.col("start"), F.col("end")), "left_anti")
    again = _in_several(written(left, "unexplained-pairs"), "signature").where("doc_id > first.doc_id")
    copied = copies.where(F.col("words") >= LEAST_WORDS).select(
        "doc_id", F.lit(0).alias("start"), F.col("words").alias("end"), "first_id", F.lit(0).alias("first_start"))
    everything = parts.unionByName(_compared(candidate_passages(again), texts)).unionByName(copied)
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_id", "first_start").rowsBetween(
        Window.unboundedPreceding, -1)
    return everything.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0))).where("end > reached").drop("reached")


def text_ngrams(docs: DataFrame, wanted: DataFrame, copies: DataFrame) -> DataFrame:
    """``(doc_id, ngrams)``: each different text of the ``wanted`` documents that is not among the ``copies``.

    One shuffle by document serves all of this.
    """
    def ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "ngrams": [g.astype(np.uint32).view(np.int32) for _, g in text_hashes(batch["text"])]})

    copied = copies.groupBy("doc_id").agg(F.collect_set("digest").alias("copied"))
    return (docs.where("text is not null").join(wanted.join(copied, "doc_id", "left"), "doc_id")
            .where("copied is null or not array_contains(copied, digest)").dropDuplicates(["doc_id", "digest"])
            .select("doc_id", "text").mapInPandas(ngrams, "doc_id long, ngrams array<int>"))


def _compared(places: DataFrame, texts: DataFrame) -> DataFrame:
    """``(doc_id, start, end, first_id, first_start)``: the matching parts of every document and its first one."""
    @F.pandas_udf("array<struct<start int, end int, first_start int>>")
    def compare(own: pd.Series, first: pd.Series, lows: pd.Series, shifts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "first_start": c} for a, b, c in matching_parts(equal_runs(*pair))]
                          for pair in zip(own, first, lows, shifts)])

    def part_of(low: str, high: str):
        return F.slice("ngrams", F.col(low) + 1, F.col(high) - F.col(low) + 1)

    # Without new column names on the texts, both joins read one shuffle of them.
    both = (places.join(texts, "doc_id").withColumn("own", part_of("low", "high")).drop("ngrams")
            .join(texts.alias("first"), F.col("first_id") == F.col("first.doc_id")).drop(F.col("first.doc_id"))
            .withColumn("other", part_of("first_low", "first_high")).drop("ngrams"))
    lows = F.transform("places", lambda x: x["low"] - F.col("low"))
    shifts = F.transform("places", lambda x: x["shift"] + F.col("low") - F.col("first_low"))
    return (both.select("doc_id", "first_id", "low", "first_low", F.explode(compare("own", "other", lows, shifts)).alias("part"))
            .select("doc_id", (F.col("low") + F.col("part.start")).alias("start"),
                    (F.col("low") + F.col("part.end") + SHINGLE_WORDS - 1).alias("end"), "first_id",
                    (F.col("first_low") + F.col("part.first_start")).alias("first_start")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of all documents that repeat an earlier document."""
    return find_repeated_passages(read_table(spark, folder, "documents"))
