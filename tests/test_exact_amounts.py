"""Jobs whose results must be exact at the edges, on tables that the tests write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablework.operators.relational import _range_lookup_sorted
from tablework.plans import billing, charges, rail

_padded = lambda name: F.lpad(F.col(name).cast("string"), 7, "0")
CHARGES = "charge_id long, imsi string, item string, amount long, charged_at timestamp, loaded_at timestamp"


def _charges(spark, folder, amounts):
    rows = [(i, "1", "DATA", a, None, None) for i, a in enumerate(amounts)]
    spark.createDataFrame(rows, CHARGES).write.parquet(f"{folder}/charges.parquet")
    return str(folder)


def test_histogram_puts_a_value_just_under_an_edge_below_it(spark, tmp_path):
    folder = _charges(spark, tmp_path, [0, 10**11 - 1, 10**11, 10**12])
    got = {r["bucket"]: r["count"] for r in charges.charge_amount_histogram(spark, folder).collect()}
    assert [got[b] for b in range(10)] == [2, 1, 0, 0, 0, 0, 0, 0, 0, 1]


def test_vat_of_large_amounts_is_exact(spark, tmp_path):
    amounts = [9 * 10**18 + 7, -9 * 10**18 - 7, 5, -5, 15, 16, -16, 0]
    got = {r["amount"]: r["vat_half_down"] for r in billing.charge_vat_split(spark, _charges(spark, tmp_path, amounts)).collect()}
    assert got == {9 * 10**18 + 7: 9 * 10**17 + 1, -9 * 10**18 - 7: -9 * 10**17 - 1, 5: 0, -5: 0, 15: 1, 16: 2, -16: -2, 0: 0}


def test_orders_without_customer_form_no_chain(spark):
    day = dt.datetime(2026, 1, 1)
    orders = spark.createDataFrame([(None, 1, day), (None, 2, day), (7, 3, day), (7, 4, day)],
                                   "o_custkey long, o_orderkey long, o_orderdate timestamp_ntz")
    assert [tuple(r) for r in rail.order_chain_edges(orders).collect()] == [(3, 4)]


def test_sorted_range_lookup_takes_one_pass(spark):
    keys = spark.range(200_000).select(_padded("id").alias("k"))
    bounds = spark.range(0, 190_000, 1000).select(_padded("id").alias("b"), "id")
    got = _range_lookup_sorted(keys, "k", bounds, "b", "id")
    assert got.where("id is null").count() == 200_000 - 189_001
    assert got.where("id is not null and id != ceil(cast(k as int) / 1000) * 1000").count() == 0
