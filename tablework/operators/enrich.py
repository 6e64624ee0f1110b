"""Per-partition enrichment through a client object, as for lookups against an external service.

One client is created per partition (not per row), each distinct key is
looked up once per partition, and keys the client answers with ``None``
are dropped.  The work runs in ``mapInPandas`` on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame


def enrich(df: DataFrame, key: str, client_factory: Callable[[], object], schema: str) -> DataFrame:
    """``(key, reply fields...)`` for every distinct key of ``df`` the client knows.

    ``client_factory()`` returns an object with ``lookup(keys: list) -> list`` giving
    one reply per key: a tuple of the schema's remaining fields, or ``None``.
    """
    keys = df.select(key).where(df[key].isNotNull()).distinct()

    def run(batches):
        client = client_factory()
        for pdf in batches:
            ks = pdf[key].tolist()
            replies = client.lookup(ks)
            rows = [(k, *r) for k, r in zip(ks, replies) if r is not None]
            if rows:
                yield pd.DataFrame.from_records(rows, columns=[key] + [f.split()[0] for f in schema.split(",")[1:]])

    return keys.mapInPandas(run, schema)


class SortedBoundLookup:
    """A lookup client over a sorted table of upper bounds: first bound at or above the key's prefix."""

    def __init__(self, bounds: list[str], labels: list[str], prefix_length: int = 3):
        order = sorted(range(len(bounds)), key=lambda i: bounds[i].encode("utf-8"))
        self.bounds = [bounds[i].encode("utf-8") for i in order]
        self.labels = [labels[i] for i in order]
        self.prefix_length = prefix_length

    def lookup(self, keys: list) -> list:
        import bisect

        out = []
        for k in keys:
            p = k.strip().upper()[: self.prefix_length].encode("utf-8")
            i = bisect.bisect_left(self.bounds, p)
            out.append((p.decode("utf-8"), self.labels[i]) if i < len(self.bounds) else None)
        return out
