"""Exact search for the vectors with the largest inner products.

Vectors are indexed by their nearest pivot and the distance to it, and stored in that
order.  A run of neighbours in this order is an annulus around a pivot.  For a query at
distance a from the pivot, every vector of an annulus from r to s is at least
max(r - a, a - s) away (triangle inequality), and with the vectors' norms that bounds
their inner products from above.  Annuli are visited by falling bound, until none can
hold a better result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.storage import written
from tablework.sources.tables import read_table

PIVOTS = 64
ANNULUS = 512
QUERY_BLOCK = 4096
NO_RESULT = -(2**62)


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, v)`` with integer components ``floor(scale * x)``; repeated rows count once.

    Rows without an id, null vectors and vectors that hold a null or non-finite component take no part.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")).distinct())


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; by floating point where every sum fits its 53 bits."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    p, q = points.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((p**2).sum(1)[:, None] + (q**2).sum(1) - 2 * (p @ q.T), 0))


def pivot_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``(vec_id, v, pivot, distance)`` written in the order of pivot and distance.

    Vectors are dealt out by ranges of pivot, distance and id, so many equal vectors also spread over tasks.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = _distances(_matrix(batch["v"]), pivots)
                yield batch.assign(pivot=far.argmin(1), distance=far.min(1))

    order = ["pivot", "distance", "vec_id"]
    placed = vectors.mapInPandas(place, "vec_id long, v array<long>, pivot int, distance double")
    return written(placed.repartitionByRange(*order).sortWithinPartitions(*order), "pivot-index")


class Best:
    """The k best results of each query so far: by falling score, then by id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), NO_RESULT)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offers to the queries ``rows`` their ``scores`` with the vectors ``ids``, which ascend."""
        few = np.argsort(-scores, axis=1, kind="stable")[:, :self.k]
        scores = np.hstack([self.scores[rows], np.take_along_axis(scores, few, 1)])
        ids = np.hstack([self.ids[rows], ids[few]])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_batch(batch: pd.DataFrame, ids: np.ndarray, queries: np.ndarray, to_pivots: np.ndarray, best: Best) -> int:
    """Searches a batch of one or more sorted pieces of the index; returns the number of products taken."""
    vectors, pivot, distance = _matrix(batch["v"]), batch["pivot"].to_numpy(), batch["distance"].to_numpy()
    names, norms, own = batch["vec_id"].to_numpy(), (vectors.astype(float)**2).sum(1), (queries.astype(float)**2).sum(1)
    seams = (np.diff(pivot) != 0) | (np.diff(distance) < 0)  # a batch may join files of the index in any order
    cuts = np.unique(np.concatenate([np.flatnonzero(seams) + 1, np.arange(0, len(batch), ANNULUS)]))
    annuli = list(zip(cuts, np.append(cuts[1:], len(batch))))
    bounds = []
    for low, high in annuli:
        to = to_pivots[:, pivot[low]]
        gap = np.maximum(np.maximum(distance[low] - to, to - distance[high - 1]) - 1e-3, 0)
        bounds.append((own + norms[low:high].max() - gap**2) / 2 + 1)
    taken = 0
    for at in np.argsort([-b.max() for b in bounds]):
        low, high = annuli[at]
        rows = np.flatnonzero(bounds[at] >= best.scores[:, -1])
        if len(rows):
            order = low + np.argsort(names[low:high])
            scores = inner_products(queries[rows], vectors[order])
            scores[ids[rows][:, None] == names[order]] = NO_RESULT
            best.add(rows, scores, names[order])
            taken += scores.size
    return taken


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the k vectors with the largest inner products.

    Both tables are ``(vec_id, v)`` with integer vectors, see ``quantized``.  A query's own id is no result of its
    own; equal scores go by the smaller id; fewer than k other vectors are all returned.  Vectors of another length
    than a query's are never its results.  Empty tables give no rows.

    Pivots come from a sample of at most ``PIVOTS`` vectors, but every vector is indexed.  Queries are taken in
    blocks of about ``QUERY_BLOCK``, each sent to all tasks.
    """
    spark = vectors.sparkSession
    results = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for (length,) in vectors.select(F.size("v")).distinct().collect():
        alike, asked = (t.where(F.size("v") == length) for t in (vectors, queries))
        sample = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
        index = pivot_index(alike, _matrix(sample["v"]))
        blocks = -(-asked.count() // QUERY_BLOCK)
        for block in range(blocks):
            own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
            if len(own):
                results = results.unionByName(_search(index, own, _matrix(sample["v"]), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(index: DataFrame, own: pd.DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    ids, asked = own["vec_id"].to_numpy(), _matrix(own["v"])
    shared = index.sparkSession.sparkContext.broadcast((ids, asked, _distances(asked, pivots)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked, to_pivots = shared.value
        best = Best(len(ids), k)
        for batch in batches:
            if len(batch):
                search_batch(batch, ids, asked, to_pivots, best)
        found = best.scores > NO_RESULT
        yield pd.DataFrame({"query_id": np.repeat(ids, k)[found.ravel()], "vec_id": best.ids[found], "score": best.scores[found]})

    return index.mapInPandas(search, "query_id long, vec_id long, score long")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    vectors = written(quantized(read_table(spark, folder, "embeddings")), "vectors")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
