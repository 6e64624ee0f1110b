"""Rates at which to draw documents so that domains get their target shares of the tokens.

A naive Bayes classifier learns from labelled documents which words speak for which domain,
and gives every document its probability for each domain.  Then rates are fitted by
projected gradient steps: documents keep a rate of 1 as far as possible, no rate is negative, and the
expected tokens of each domain, summed over all documents by their
probabilities, meet the targets.  Everything runs in Spark expressions; only sums with one or two
places per domain come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.storage import free_name, written
from tablework.session import store_figures
from tablework.sources.tables import read_table

MAX_LABELLED = 20_000
MAX_WORDS = 400
SLOTS = 2048
SOFTNESS = 10.0


def _words(text: Column) -> Column:
    """The words of a text between white space; an empty array for a null or blank one."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def _doubles(values: list[float]) -> Column:
    """An array constant, which as text is much quicker to build than value by value."""
    return F.expr(f"array({', '.join(f'{v!r}D' for v in values)})")


def _sum_of(slots: Column, weights: list[float], start: float) -> Column:
    constant = _doubles(weights)
    return F.aggregate(slots, F.lit(start), lambda total, slot: total + F.element_at(constant, slot))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


@dataclass
class DomainModel:
    """For each domain a weight per known word, by the word's slot, and a start value."""
    domains: list[str]
    words: list[str]
    weights: list[list[float]]
    starts: list[float]

    def probabilities(self, words: Column) -> Column:
        """Array column with the probability of each domain for an array of words.

        Words of one text depend on each other, so together they count as at most ``SOFTNESS`` of them.
        """
        if len(self.domains) < 2:
            return F.array(*(F.lit(1.0) for _ in self.domains))
        def scores(slots: Column) -> Column:
            return F.array(*(_sum_of(slots, own, start) * SOFTNESS / (F.size(slots) + SOFTNESS)
                             for own, start in zip(self.weights, self.starts)))

        slots = F.transform(F.array_intersect(words, F.lit(self.words)), lambda w: _slot(w) + 1)
        likely = _with(_with(slots, scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        return _with(likely, lambda s: F.transform(s, lambda x: x / F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))


def learn_domains(labelled: DataFrame) -> DomainModel:
    """The classifier of ``labelled (text, domain)``; rows without a domain are left out.

    It knows the ``MAX_WORDS`` words that tell most about the domain.
    """
    rows = labelled.where("domain is not null").select("domain", F.array_distinct(_words(F.col("text"))).alias("words"))
    sizes = {r["domain"]: r["n"] for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return DomainModel(domains, [], [[] for _ in domains], [0.0 for _ in domains])
    total = sum(sizes.values())
    counts = rows.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    gain = sum((F.when(F.col(f"n{i}") > 0, F.col(f"n{i}") * F.log(F.col(f"n{i}") * total / (F.col("n") * sizes[d]))).otherwise(0.0)
                for i, d in enumerate(domains)), F.lit(0.0))
    best = (counts.withColumn("gain", gain).withColumn("slot", _slot(F.col("word")))
            .groupBy("slot").agg(F.max_by(F.struct(*counts.columns), F.struct("gain", "word")).alias("row"), F.max("gain").alias("gain"))
            .orderBy(F.desc("gain"), "slot").limit(MAX_WORDS).select("slot", "row.*").collect())
    weights, starts = [], []
    for i, domain in enumerate(domains):
        own, start = [0.0] * SLOTS, log(sizes[domain] / total)
        for row in best:
            share = (row[f"n{i}"] + 0.5) / (sizes[domain] + 1)
            own[row["slot"]] = log(share / (1 - share))
            start += log(1 - share)
        weights.append(own)
        starts.append(start)
    return DomainModel(domains, [row["word"] for row in best], weights, starts)


def _rate(probabilities: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the gradient steps so far: from 1, each step moves it and keeps it from falling below 0."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - F.aggregate(
        F.zip_with(probabilities, step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-6) -> tuple[list[list[float]], list[float]]:
    """Gradient steps for ``members (n_tokens, probabilities)`` towards the domains' ``targets``, which sum to 1.

    Errors are weighted by the inverse of the domains' shared tokens, so that the first step already meets
    the targets if no rate has to be held at 0.  The steps end where the targets are met or the largest error no longer falls by
    a tenth in ten steps, as with targets that no rates can meet.  The errors that remain, one per domain as a share of all tokens, come second.
    """
    places = range(len(targets))
    p = [F.col("probabilities")[i] for i in places]
    sums = members.agg(F.sum("n_tokens"), *(F.sum(F.col("n_tokens") * p[i] * p[j]) for i in places for j in places)).first()
    if not sums[0]:
        return [], [0.0] * len(targets)
    shared = np.array(sums[1:], float).reshape(len(targets), -1) / sums[0]
    steps: list[list[float]] = []
    largest: list[float] = []
    while True:
        rate = _rate(F.col("probabilities"), steps)
        now = members.withColumn("rate", rate).agg(*(F.sum(F.col("n_tokens") * p[i] * F.col("rate")) for i in places)).first()
        error = np.array(now, float) / sums[0] - np.array(targets)
        largest.append(float(np.abs(error).max()))
        if largest[-1] <= tolerance or len(largest) > 10 and largest[-1] > 0.9 * largest[-11]:
            return steps, error.tolist()
        steps.append([float(x) for x in np.linalg.lstsq(shared, error, rcond=1e-9)[0]])


def mix_domains(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``domains`` (a map of probabilities) and ``rate``, the expected number of draws.

    ``targets`` weighs the domains of ``labelled (text, domain)``, by default all alike; domains that it leaves out
    get none.  The rates keep the expected number of all tokens.  A text without words has no tokens
    and gets its rate by the domains' frequencies.  Each domain's remaining error is stored as a table of figures.  With fewer than two domains or no tokens every rate is 1.
    Rows stay as they are, repeated ones too; columns of the three names are replaced.
    """
    model = learn_domains(labelled)
    weights = [float((targets or {}).get(d, 0.0 if targets else 1.0)) for d in model.domains]
    if model.domains and not sum(weights) > 0:
        raise ValueError(f"no target for any of the domains {model.domains}")
    docs = docs.drop("n_tokens", "domains", "rate")
    words, p = free_name(docs, "words"), free_name(docs, "probabilities")
    told = (docs.withColumn(words, _words(F.col("text"))).withColumn("n_tokens", F.size(words).cast("long"))
            .withColumn(p, model.probabilities(F.col(words))).drop(words))
    steps = []
    if len(model.domains) > 1:
        members = written(told.select("n_tokens", F.col(p).alias("probabilities")), "domain-members")
        steps, errors = fit_rates(members, [w / sum(weights) for w in weights])
        store_figures(docs.sparkSession, "domain-errors", dict(zip(map(str, model.domains), errors)))
    return (told.withColumn("domains", F.map_from_arrays(F.lit(model.domains).cast("array<string>"), p))
            .withColumn("rate", _rate(F.col(p), steps)).drop(p))


def _labelled_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``(text, domain)`` of at most ``MAX_LABELLED`` documents that people have looked at: the domain is their language."""
    seen = (read_table(spark, folder, "labels").where("doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    documents = read_table(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("domain"))
    return documents.join(F.broadcast(seen), "doc_id").select("text", "domain")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document that gives all languages the same share of the tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_domains(docs, _labelled_languages(spark, folder)).drop("text")


def add_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` with the rate at which to draw each, for equal shares of the languages."""
    return mix_domains(docs, _labelled_languages(spark, folder))
