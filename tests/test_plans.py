"""Physical plans: filters and columns reach the scan, no accidental cross joins or single-partition windows."""

from __future__ import annotations

import pytest

from tablework.plans import billing, callsigns, charges, logs
from tablework.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_billing_pushes_filters_and_prunes_columns(spark, sf001):
    df = billing.billing_rollup(read_table(spark, sf001, "charges"), read_table(spark, sf001, "subscribers"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(imsi), IsNotNull(amount)]" in plan
    assert "ReadSchema: struct<charge_id:bigint,imsi:string,amount:bigint>" in plan
    assert "SortAggregate" not in plan


def _windows_partitioned(plan: str) -> list[bool]:
    """For every window expression of the plan, whether its specification has a PARTITION BY.

    A specification lists partition expressions first, then ordered
    expressions ("x ASC ...") and the frame; with no partition the first
    item is already an ordering or the frame.
    """
    flags = []
    for chunk in plan.split("windowspecdefinition(")[1:]:
        first = chunk.split(",", 1)[0]
        flags.append(not (" ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe")))
    return flags


@pytest.mark.parametrize("query", [charges.sim_charge_gaps, charges.sim_rolling_spend, charges.sim_latest_charges,
                                   charges.month_item_rollup, billing.subscriber_charge_coverage, logs.log_report])
def test_no_cross_join_or_unpartitioned_window_over_rows(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert all(_windows_partitioned(plan))


def test_range_lookup_theta_join_is_against_the_bound_table_only(spark, sf001):
    plan = _plan(callsigns.contacts_by_country(spark, sf001))
    assert "CartesianProduct" not in plan
    # The only unpartitioned window turns the few hundred bounds into intervals.
    assert _windows_partitioned(plan).count(False) == 1


def test_log_parse_reads_only_the_line(spark, sf001):
    plan = _plan(logs.parsed_log(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_range_lookup_broadcasts_the_bound_table(spark, sf001):
    plan = _plan(callsigns.sign_country_lookup(spark, sf001))
    assert "BroadcastExchange" in plan
