"""Groups of documents whose word 5-gram sets are alike, by an exact Jaccard join.

Documents with one and the same set are merged first.  Two sets with a Jaccard index of 0.75
or more share most of their 32 smallest hashes: fewer than 6 with a chance under
1e-11, which takes the place of the longer prefix that a join without randomness needs.  Sets are
therefore only compared where they share a hash, and each set's 5 most frequent hashes need not be
looked at, which are those of passages that many documents quote.

The sets that share a hash form a signature tree.  A node holds the combined bitmap of its sets and the
range of their sizes, and pairs of nodes are followed down from the root while the sets
below them can still overlap enough.  What is left is compared exactly.  Groups of copies are
linked up first with a few comparisons for each set, and then only sets of
different components are compared, so a group never costs the square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.storage import free_name, written
from tablework.llm.words import distinct, text_hashes
from tablework.operators.graph import connected_components
from tablework.sources.tables import read_table

SKETCH, SHARED = 32, 6
FIRST_KEYS, FIRST_BLOCK, BLOCK = 3, 256, 2048
BITS, FANOUT = 2048, 8


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``source`` (hash of the text), ``content`` (hash of the shingle set), its size and smallest hashes."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [distinct(grams) for _, grams in text_hashes(batch["text"])]
            with np.errstate(over="ignore"):
                content = [int((s * s + (s >> np.uint64(7))).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "content": content,
                                "n_shingles": [len(s) for s in sets], "keys": [s[:SKETCH].astype(np.int64) for s in sets]})

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("source"))
            .mapInPandas(sketch, "doc_id long, source long, content long, n_shingles long, keys array<long>"))


def shared_keys(classes: DataFrame) -> DataFrame:
    """``(content, keys)``: the hashes by which each set must be compared, from rare to frequent.

    Sets that share too few hashes with any other are left out.
    """
    keys = classes.select("content", "n_shingles", F.explode("keys").alias("key"))
    frequent = keys.groupBy("key").count().where("count > 1")
    least = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * 3 / 4)).cast("int")
    return (keys.join(frequent, "key").groupBy("content", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("found"))
            .where(F.size("found") >= least)
            .select("content", F.slice("found.key", F.lit(1), F.size("found") - least + 1).alias("keys")))


def shingle_sets(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``(content, n_shingles, shingles, bitmap)`` of the texts named by ``sources (source, content)``."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [distinct(grams) for _, grams in text_hashes(batch["text"])]
            bitmaps = []
            for s in sets:
                bits = np.zeros(BITS, bool)
                bits[(s >> np.uint64(20)) % np.uint64(BITS)] = True
                bitmaps.append(np.packbits(bits).tobytes())
            yield pd.DataFrame({"content": batch["content"], "n_shingles": [len(s) for s in sets],
                                "shingles": [s.astype(np.int64) for s in sets], "bitmap": bitmaps})

    texts = docs.select("text", F.xxhash64("text").alias("source")).join(sources, "source")
    return texts.select("content", "text").mapInPandas(
        compute, "content long, n_shingles long, shingles array<long>, bitmap binary").dropDuplicates(["content"])


def tree_pairs(sizes: np.ndarray, bitmaps: np.ndarray, components: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sets that can have a Jaccard index of 0.75, and the greatest overlap that their bitmaps allow.

    Every level of the tree combines ``FANOUT`` neighbours in the order of size.  A pair of nodes is followed if
    the greatest possible overlap reaches 3/7 of the smallest sizes' sum, the sizes are close enough and the
    nodes don't belong to one single component.
    """
    order = np.lexsort((components, sizes))
    excess = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
    levels = [tuple(x[order] for x in (bitmaps, sizes, sizes, excess, components, components))]
    while len(levels[-1][0]) > FANOUT:
        cuts = np.arange(0, len(levels[-1][0]), FANOUT)
        parts = zip((np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum), levels[-1])
        levels.append(tuple(f.reduceat(values, cuts, axis=0) for f, values in parts))
    top = len(levels[-1][0])
    a, b = np.triu_indices(top)
    for depth, (bits, least, most, spare, low, high) in reversed(list(enumerate(levels))):
        kept, overlaps = [], []
        for at in range(0, len(a), 1 << 16):
            x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            overlap = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64) + np.minimum(spare[x], spare[y])
            fits = ((7 * overlap >= 3 * (least[x] + least[y])) & (4 * most[x] >= 3 * least[y]) & (4 * most[y] >= 3 * least[x])
                    & ~((low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y])))
            kept.append(np.flatnonzero(fits) + at)
            overlaps.append(overlap[fits])
        keep = np.concatenate(kept) if kept else np.empty(0, int)
        a, b = a[keep], b[keep]
        if depth:
            below = len(levels[depth - 1][0])
            x, y = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            a, b = (a[:, None] * FANOUT + x).ravel(), (b[:, None] * FANOUT + y).ravel()
            inside = (a <= b) & (b < below)
            a, b = a[inside], b[inside]
    apart = a != b
    return order[a[apart]], order[b[apart]], np.concatenate(overlaps)[apart] if overlaps else np.empty(0, int)


def _pairs(everything: bool):
    """Task function: candidate pairs of every group of rows with one ``task``, which arrive together.

    Unless ``everything`` is asked for, each set is only paired with the most promising one before it.
    """
    def pairs_of(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        sizes, content = group["n_shingles"].to_numpy(), group["content"].to_numpy()
        bitmaps = np.frombuffer(b"".join(group["bitmap"]), np.uint64).reshape(len(group), -1)
        a, b, overlap = tree_pairs(sizes, bitmaps, group["component"].to_numpy())
        if not everything and len(a):
            a, b = np.minimum(a, b), np.maximum(a, b)
            best = np.lexsort((-overlap / (sizes[a] + sizes[b]), b))
            best = best[np.append(True, b[best][1:] != b[best][:-1])]
            a, b = a[best], b[best]
        return content[a], content[b]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(batch):
                continue
            cuts = np.flatnonzero(np.diff(batch["task"].to_numpy())) + 1
            bounds = [0, *cuts]
            yield _frame([pairs_of(batch.iloc[low:high]) for low, high in zip(bounds[:-1], bounds[1:])])
            rest = batch.iloc[bounds[-1]:]
        if rest is not None:
            yield _frame([pairs_of(rest)])

    return find


def _frame(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a = np.concatenate([x for x, _ in found]) if found else np.empty(0, np.int64)
    b = np.concatenate([y for _, y in found]) if found else np.empty(0, np.int64)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _candidates(members: DataFrame, sets: DataFrame, everything: bool) -> DataFrame:
    """Distinct candidate pairs among ``members (key, content, component)`` that share a key.

    Large groups are cut into blocks.  At first only sets of one block meet.  With ``everything``, the
    group's largest component and the others are cut apart, and every block of the others meets all blocks;
    the largest component's own blocks need not meet.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    groups = parts.groupBy("key").agg(F.sum("n").alias("size"), F.count("*").alias("components"),
                                      F.max(F.struct("n", "component")).alias("largest")).where("components > 1")
    if everything:
        own = F.col("component") == F.col("largest.component")
        main, others = (F.ceil(n / BLOCK).cast("int") for n in (F.col("largest.n"), F.col("size") - F.col("largest.n")))
        slot = F.pmod(F.xxhash64("content"), F.when(own, main).otherwise(others)).cast("int")
        to_others = F.transform(F.sequence(F.lit(0), others - 1), lambda j: F.when(own, F.struct(j.alias("i"), (others + slot).alias("j")))
                                .otherwise(F.struct(F.least(j, slot).alias("i"), F.greatest(j, slot).alias("j"))))
        to_main = F.transform(F.sequence(F.lit(0), main - 1), lambda j: F.struct(slot.alias("i"), (others + j).alias("j")))
        tasks = F.explode(F.when(own, to_others).otherwise(F.concat(to_others, to_main)))
    else:
        tasks = F.pmod(F.xxhash64("key", "content"), F.ceil(F.col("size") / FIRST_BLOCK))
    dealt = (members.join(groups, "key").select("key", "content", "component", tasks.alias("part"))
             .select(F.xxhash64("key", "part").alias("task"), "content", "component"))
    rows = dealt.join(sets.select("content", "n_shingles", "bitmap"), "content")
    return (rows.repartition("task").sortWithinPartitions("task")
            .mapInPandas(_pairs(everything), "a long, b long").distinct())


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(a, b, linked)``: whether the Jaccard index of each pair is 0.75 or more, counted exactly."""
    one, other = (sets.select(F.col("content").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
    both = pairs.join(one, "a").join(other, "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.select("a", "b", (100 * common >= 75 * (F.size("of_a") + F.size("of_b") - common)).alias("linked"))


def content_components(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """``(id, component)`` over the sets that have a link."""
    members = keys.select("content", F.posexplode(F.sort_array("keys")).alias("place", "key"))
    links = None
    components = keys.select(F.col("content").alias("id"), F.col("content").alias("component"))
    sets_in_all, everything = keys.count(), False
    while True:
        known = members.join(components.withColumnRenamed("id", "content"), "content")
        if links is None:
            known = known.where(F.col("place") < FIRST_KEYS)
        pairs = _candidates(known, sets, everything)
        if links is not None:
            pairs = pairs.join(links.select("a", "b"), ["a", "b"], "left_anti")
        tested = written(_links(pairs, sets), "similar-pairs")
        found = tested.where("linked").count()
        links = tested if links is None else links.unionByName(tested)
        if found:
            edges = links.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
            components = written(connected_components(keys.select(F.col("content").alias("id")), edges), "components")
        if everything:
            return components
        everything = found * 20 <= sets_in_all


def _row_components(docs: DataFrame) -> DataFrame:
    """Per row ``(doc_id, source, n_shingles, component, component_id)``: ``source`` is its text's hash, ``component`` is null without a set."""
    rows = written(shingle_sketches(docs), "sketches")
    classes = rows.where("n_shingles > 0").groupBy("content").agg(
        F.min("source").alias("source"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"))
    classes = written(classes, "shingle-classes")
    keys = written(shared_keys(classes), "shared-keys")
    sets = written(shingle_sets(docs, classes.select("source", "content").join(keys, "content", "left_semi")), "shingle-sets")
    found = (classes.select("content", "first_id")
             .join(content_components(keys, sets).withColumnRenamed("id", "content"), "content", "left")
             .withColumn("component", F.coalesce("component", "content")))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = found.join(smallest, "component").select("content", "component", "component_id")
    return (rows.withColumn("content", F.when(F.col("n_shingles") > 0, F.col("content"))).join(named, "content", "left")
            .select("doc_id", "source", "n_shingles", "component", "component_id"))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Words are runs without ASCII white space, A-Z as a-z; a set holds the different runs of five words,
    or the whole text if it has fewer.  Two rows are linked if 100 times their sets' overlap is at least 75 times
    their union; ``component_id`` is the smallest id that links lead to.  Null and empty texts have no set and link to
    nothing.  Rows without an id pass links on, and their component has an id if any row in it has one.
    Repeated rows stay; other columns are ignored.
    """
    return _row_components(docs).select("doc_id", "n_shingles", F.when(
        F.col("component").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def keep_one_of_each_component(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: of each group of near-duplicates, the document with the smallest id stays.

    Different texts under one id are different documents, and rows that repeat both are one.  Documents without an id stay.
    """
    text = free_name(docs, "source")
    rows = _row_components(docs).where("doc_id is not null")
    first = rows.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "source")).alias("first")).select("first.*")
    chosen = first.union(rows.where("component is null").select("doc_id", "source")).distinct()
    # A text is hashed here as it is in the sketches, where a null one has a hash too.
    named = docs.where("doc_id is not null").withColumn(text, F.xxhash64("text")).join(
        chosen.withColumnRenamed("source", text), ["doc_id", text], "left_semi")
    return named.dropDuplicates(["doc_id", text]).unionByName(
        docs.where("doc_id is null").withColumn(text, F.lit(0).cast("long"))).select(*docs.columns)
