"""Selection of documents that read like the labelled good ones.

Two generative models over hashed word n-grams are compared: one of the
labelled good documents (the target), one of the whole collection.  The
log-likelihood ratio of a document is its log importance weight, and the
documents are sampled by it without replacement: Gumbel noise is added and the
k largest sums stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablework.llm.storage import written
from tablework.llm.words import distinct, text_hashes
from tablework.sources.tables import read_table

BUCKETS = 1 << 20
MAX_LABELLED = 50_000
NOTHING_LOWER = -1e9


def ngram_buckets(texts: pd.Series) -> Iterator[np.ndarray]:
    """For each text a column of two buckets for every different word and pair of neighbouring words.

    The buckets lie in separate halves of one table.  Two n-grams seldom share both.
    """
    half = np.uint64(BUCKETS // 2)
    for words, pairs in text_hashes(texts, n=2, lower=False):
        grams = distinct(np.concatenate([words, pairs]))
        yield np.stack([grams % half, (grams >> np.uint64(32)) % half + half]).astype(np.int64)


def labelled_sample(labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, good, held_out)`` of at most ``limit`` labelled documents, chosen by a hash of the id.

    A document is good if every label row says quality 1 and none says toxic.
    Rows without an id or without a quality are left out.  Of the good ones a fifth is held
    out of the target model, to find the dividing line on texts that the model has not counted.
    """
    return (labels.where("doc_id is not null and quality is not null")
            .groupBy("doc_id").agg((F.min("quality") > F.max(F.coalesce("toxic", F.lit(0)))).alias("good"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
            .withColumn("held_out", ~F.col("good") | (F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(5)) == 0)))


def bucket_counts(docs: DataFrame, good: DataFrame) -> DataFrame:
    """``(bucket, everywhere, target)``: n-gram counts of all documents and of the good ones.

    ``good`` is a bounded table of ids and is sent to every task; each task adds up
    its own documents before anything is shuffled.
    """
    flagged = (docs.select("doc_id", "text")
               .join(F.broadcast(good.select("doc_id", F.lit(True).alias("is_target"))), "doc_id", "left")
               .select("text", F.coalesce("is_target", F.lit(False)).alias("is_target")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for is_target, found in zip(batch["is_target"], ngram_buckets(batch["text"])):
                for half in found:
                    np.add.at(totals[int(is_target)], half, 1)
        used = np.flatnonzero(totals.any(axis=0))
        for part in np.array_split(used, len(used) // 100_000 + 1):
            yield pd.DataFrame({"bucket": part, "everywhere": totals[:, part].sum(axis=0), "target": totals[1, part]})

    return (flagged.mapInPandas(count, "bucket long, everywhere long, target long")
            .groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("target").alias("target")))


def log_ratios(counts: DataFrame, deviations: float = 2.5, least: float = 0.7, smoothing: float = 0.5) -> np.ndarray:
    """For each bucket the log of its target count over the count expected from the whole collection.

    A count within ``deviations`` standard deviations of the expected one, or a log ratio
    nearer to 0 than ``least``, says nothing: the common run of words neither helps
    nor harms a long text.  Only the buckets that say something are fetched.
    """
    counts = written(counts, "ngram-counts")
    ratios = np.zeros(BUCKETS, np.float32)
    everywhere, target = counts.agg(F.sum("everywhere"), F.sum("target")).first()
    if target:
        expected = F.col("everywhere") * (target / everywhere)
        ratio = F.log((F.col("target") + smoothing) / (expected + smoothing))
        clear = (counts.where(F.abs(F.col("target") - expected) > deviations * F.sqrt(expected))
                 .select("bucket", ratio.alias("ratio")).where(F.abs("ratio") >= least).toPandas())
        ratios[clear["bucket"]] = clear["ratio"]
    return ratios


def log_weights(texts: pd.Series, ratios: np.ndarray) -> pd.Series:
    """Sum of the log ratios of each text's n-grams; of an n-gram's two buckets the one nearer to 0 counts."""
    sums = []
    for buckets in ngram_buckets(texts):
        first, second = ratios[buckets]
        sums.append(float(np.where(np.abs(first) < np.abs(second), first, second).sum(dtype=np.float64)))
    return pd.Series(sums, dtype=float)


def best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The score between good and other labelled documents with the highest mean of both hit rates."""
    if good.all() or not good.any():
        return NOTHING_LOWER
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    rest_below = np.cumsum(~good) / (~good).sum()
    good_below = np.cumsum(good) / good.sum()
    gain = np.where(np.append(scores[1:] > scores[:-1], False), rest_below - good_below, -1.0)
    at = int(gain.argmax())
    return float(scores[at] + scores[at + 1]) / 2 if gain[at] > 0 else NOTHING_LOWER


def kth_largest(values: DataFrame, k: int, bins: int = 2048, few: int = 5000) -> float:
    """The k-th largest value of a one-column table of finite doubles.

    Counts per bin narrow the range until at most ``few`` values (or one repeated
    value) are left in it; only these and the counts reach the driver.
    """
    x = F.col(values.columns[0])
    low, high = values.agg(F.min(x), F.max(x)).first()
    while low < high:
        width = (high - low) / bins
        inside = values.where((x >= low) & (x <= high))
        if width == 0 or low + width == low:
            return high
        at = F.least(F.floor((x - low) / width), F.lit(bins - 1))
        rows = sorted((r for r in inside.groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.min(x).alias("low"), F.max(x).alias("high")).collect()), reverse=True)
        for row in rows:
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        if row["n"] <= few:
            left = [r[0] for r in inside.where(at == row["bin"]).collect()]
            return sorted(left, reverse=True)[k - 1]
    return high


@F.pandas_udf(DoubleType())
def gumbel_noise(keys: pd.Series) -> pd.Series:
    """Standard Gumbel noise fixed by the key, so that a repeated task draws the same."""
    uniform = (np.array([xxhash.xxh3_64_intdigest(str(k), seed=17) >> 11 for k in keys], np.float64) + 0.5) / 2.0**53
    return pd.Series(-np.log(-np.log(uniform)))


def importance_sample(docs: DataFrame, labels: DataFrame, keep: int | None = None,
                      sharpness: float = 10.0) -> DataFrame:
    """The rows of ``docs`` sampled by importance weight, with two more columns.

    ``log_weight`` is the log-likelihood ratio of the text under both models, counted
    from the value that best divides the labelled documents and multiplied by
    ``sharpness``; ``sample_key`` adds the Gumbel noise.  The larger ``sharpness``, the
    fewer documents depend on the noise.  ``keep`` is the sample size; by default it is the number of
    rows with a positive weight.

    At most ``MAX_LABELLED`` labelled documents train the target model; the other
    model counts every document.  Null and empty texts have no n-grams and count as neutral.
    Without both good and other labels nothing can be told apart, and every row
    stays unless ``keep`` says otherwise.  Repeated rows draw the same noise and stay or go
    together, which may exceed ``keep``.  Columns of these names are replaced.
    """
    docs = docs.drop("log_weight", "sample_key")
    sample = written(labelled_sample(labels), "labelled")
    ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(bucket_counts(docs, sample.where("good and not held_out"))))

    @F.pandas_udf(DoubleType())
    def weight(texts: pd.Series) -> pd.Series:
        return log_weights(texts, ratios.value)

    known = (docs.select("doc_id", "text").join(F.broadcast(sample.where("held_out")), "doc_id")
             .select("good", weight("text").alias("weight")).toPandas())
    cut = best_cut(known["weight"].to_numpy(float), known["good"].to_numpy(bool))
    keyed = (docs.withColumn("log_weight", (weight("text") - F.lit(cut)) * F.lit(sharpness))
             .withColumn("sample_key", F.col("log_weight") + gumbel_noise(F.xxhash64("doc_id", "text"))))
    keys = written(keyed.select("log_weight", "sample_key"), "sample-keys")
    if keep is None:
        keep = keys.where("log_weight > 0").count()
    if keep <= 0:
        return keyed.limit(0)
    if keep >= keys.count():
        return keyed
    return keyed.where(F.col("sample_key") >= kth_largest(keys.select("sample_key"), keep))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that stay after importance resampling towards the labelled good ones."""
    return (importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
            .select("doc_id", "log_weight", "sample_key"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` without the documents that the resampling leaves out."""
    return importance_sample(docs, read_table(spark, folder, "labels")).select(*docs.columns)
