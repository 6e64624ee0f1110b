"""Ranking, decimal, bit, cleaning, cube, positional-join, enrichment and key-by jobs against DuckDB."""

from __future__ import annotations

import pytest

from tablework.operators.enrich import SortedBoundLookup, enrich
from tablework.plans import billing, callsigns, charges, logs
from tests.support import assert_same, duck_for

CASES = [
    (billing.operator_sim_ranks, billing.OPERATOR_SIM_RANKS_SQL),
    (billing.charge_vat_split, billing.CHARGE_VAT_SPLIT_SQL),
    (billing.imsi_fields, billing.IMSI_FIELDS_SQL),
    (billing.register_cleaned, billing.REGISTER_CLEANED_SQL),
    (charges.charge_item_cube, charges.CHARGE_ITEM_CUBE_SQL),
    (charges.arrival_usage_pairs, charges.ARRIVAL_USAGE_PAIRS_SQL),
    (callsigns.callsign_country_enrich, callsigns.CALLSIGN_COUNTRY_ENRICH_SQL),
    (logs.short_lines_by_first_word, logs.SHORT_LINES_BY_FIRST_WORD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql, digits=9)


def test_enrich_drops_null_replies(spark):
    class FakeClient:
        """Made-up service client for the test: answers even keys, refuses odd ones."""

        def lookup(self, keys):
            return [(k * 10,) if k % 2 == 0 else None for k in keys]

    df = spark.createDataFrame([(i % 7,) for i in range(50)] + [(None,)], "k long")
    got = sorted(tuple(r) for r in enrich(df, "k", FakeClient, "k long, v long").collect())
    assert got == [(0, 0), (2, 20), (4, 40), (6, 60)]


def test_sorted_bound_lookup():
    client = SortedBoundLookup(["DZZ", "BZZ", "FZZ"], ["d", "b", "f"])
    assert client.lookup(["ab1", "c99", " e1 ", "zz"]) == [("AB1", "b"), ("C99", "d"), ("E1", "f"), None]
