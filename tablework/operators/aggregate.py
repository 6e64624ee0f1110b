"""User-defined mergeable aggregates: zero, add and merge functions run on Spark.

A spec supplies three vectorised pandas functions:

* ``partial(frame) -> frame``: states for one partition's rows, per key;
* ``merge(frame) -> frame``: one state from a key's partial states;
* ``finish(frame) -> frame``: result columns from merged states.

Partials run with ``mapInPandas`` on every partition (the map-side combine),
so each key reaches the shuffle as at most one row per partition, however
many rows it has.  Merging runs with ``applyInPandas`` per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class AggregateSpec:
    state_schema: str
    result_schema: str
    partial: Callable[[pd.DataFrame, list[str], str], pd.DataFrame]
    merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    finish: Callable[[pd.DataFrame, list[str]], pd.DataFrame]


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], value: str, spec: AggregateSpec) -> DataFrame:
    keys = list(keys)
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    state_schema = f"{key_fields}, {spec.state_schema}"
    result_schema = f"{key_fields}, {spec.result_schema}"

    def partials(batches):
        for pdf in batches:
            if len(pdf):
                yield spec.partial(pdf, keys, value)

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        return spec.finish(spec.merge(pdf, keys), keys)

    states = df.select(*keys, value).mapInPandas(partials, state_schema)
    return states.groupBy(*keys).applyInPandas(merged, result_schema)


def _sc_partial(pdf: pd.DataFrame, keys: list[str], value: str) -> pd.DataFrame:
    g = pdf.groupby(keys, dropna=False, sort=False)[value]
    out = pd.DataFrame({"total": g.sum().astype("int64"), "n": g.count().astype("int64")}).reset_index()
    return out


def _sc_merge(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    first = pdf[keys].iloc[:1].reset_index(drop=True)
    first["total"] = int(pdf["total"].sum())
    first["n"] = int(pdf["n"].sum())
    return first


def _sc_finish(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    pdf["average"] = pdf["total"] / pdf["n"]
    return pdf


sum_count_average = AggregateSpec(
    state_schema="total bigint, n bigint",
    result_schema="total bigint, n bigint, average double",
    partial=_sc_partial, merge=_sc_merge, finish=_sc_finish)
