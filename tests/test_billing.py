"""Billing and register jobs against DuckDB, plus edge cases on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tablework.plans import billing
from tests.support import assert_same, duck_for

CASES = [
    (billing.run_billing_rollup, billing.BILLING_ROLLUP_SQL),
    (billing.billing_per_subscriber, billing.BILLING_PER_SUBSCRIBER_SQL),
    (billing.top_spending_sims, billing.TOP_SPENDING_SIMS_SQL),
    (billing.subscriber_current_operator, billing.SUBSCRIBER_CURRENT_OPERATOR_SQL),
    (billing.orphan_charges, billing.ORPHAN_CHARGES_SQL),
    (billing.charges_without_orphans, billing.CHARGES_WITHOUT_ORPHANS_SQL),
    (billing.subscriber_charge_coverage, billing.SUBSCRIBER_CHARGE_COVERAGE_SQL),
    (billing.sim_operator_history, billing.SIM_OPERATOR_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_rollup_two_operators_and_refunds(spark):
    t = dt.datetime(2026, 1, 1)
    charges = spark.createDataFrame(
        [(1, "A", "DATA", 10, t, t), (1, "A", "DATA", 10, t, t), (2, "A", None, -4, t, t),
         (3, "B", "SMS", None, t, t), (4, None, "SMS", 7, t, t), (5, "C", "SMS", 3, t, t)],
        "charge_id long, imsi string, item string, amount long, charged_at timestamp_ntz, loaded_at timestamp_ntz")
    subs = spark.createDataFrame(
        [("A", "OP1", t), ("A", "OP1", t), ("A", "OP2", t), ("B", "OP1", t), ("C", None, t)],
        "imsi string, operator_id string, activated_at timestamp_ntz")
    rows = [tuple(r) for r in billing.billing_rollup(charges, subs).collect()]
    assert rows == [("OP1", 6, 1), ("OP2", 6, 1)]
