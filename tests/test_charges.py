"""Charge analytics against DuckDB, and invariants for the sampled and approximate jobs."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tablework.plans import charges
from tests.support import assert_same, duck_for

CASES = [
    (charges.sim_latest_charges, charges.SIM_LATEST_CHARGES_SQL),
    (charges.sim_charge_gaps, charges.SIM_CHARGE_GAPS_SQL),
    (charges.sim_rolling_spend, charges.SIM_ROLLING_SPEND_SQL),
    (charges.month_item_rollup, charges.MONTH_ITEM_ROLLUP_SQL),
    (charges.item_month_pivot, charges.ITEM_MONTH_PIVOT_SQL),
    (charges.charge_day_calendar, charges.CHARGE_DAY_CALENDAR_SQL),
    (charges.weekday_count, charges.WEEKDAY_COUNT_SQL),
    (charges.remove_outliers, charges.REMOVE_OUTLIERS_SQL),
    (charges.charge_amount_histogram, charges.CHARGE_AMOUNT_HISTOGRAM_SQL),
    (charges.charges_row_index, charges.CHARGES_ROW_INDEX_SQL),
    (charges.charge_amount_bins, charges.CHARGE_AMOUNT_BINS_SQL),
    (charges.item_average_custom_aggregate, charges.ITEM_AVERAGE_CUSTOM_AGGREGATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_quantiles_within_rank_error(spark, sf001):
    con = duck_for(sf001)
    values = sorted(v for (v,) in con.execute(
        "SELECT amount FROM (SELECT DISTINCT charge_id, amount FROM charges) WHERE amount IS NOT NULL").fetchall())
    n = len(values)
    for row in charges.charge_amount_quantiles_approx(spark, sf001).collect():
        p, a = row["probability"], row["amount"]
        lo, hi = math.floor((p - 0.001) * n), math.ceil((p + 0.001) * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == a]
        assert ranks and ranks[0] <= hi and ranks[-1] >= lo


def test_daily_unique_sims_close(spark, sf001):
    con = duck_for(sf001)
    exact = dict(con.execute("SELECT CAST(charged_at AS DATE), COUNT(DISTINCT imsi) FROM charges "
                             "WHERE imsi IS NOT NULL GROUP BY 1").fetchall())
    got = {r["day"]: r["sims"] for r in charges.daily_unique_sims_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errs) <= 0.15 and sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


def test_estimate_repeatable_and_count_covered(spark, sf001):
    con = duck_for(sf001)
    (n,) = con.execute("SELECT COUNT(DISTINCT charge_id) FROM charges WHERE amount IS NOT NULL").fetchall()[0]
    first = {r["measure"]: tuple(r) for r in charges.charge_total_estimate(spark, sf001).collect()}
    again = {r["measure"]: tuple(r) for r in charges.charge_total_estimate(spark, sf001).collect()}
    assert first == again
    for _, est, low, high in first.values():
        assert low <= est <= high
    assert first["count"][2] <= n <= first["count"][3]


def test_estimate_interval_coverage_over_samples(spark):
    # Light-tailed values built here: the normal interval should cover the truth ~95 % of the time.
    df = spark.range(20000).select(F.col("id").alias("charge_id"),
                                   (F.col("id") % 97 * 13 + 5).alias("amount")).cache()
    truth = df.agg(F.count("*"), F.sum("amount")).first()
    exact = {"count": truth[0], "sum": truth[1], "mean": truth[1] / truth[0]}
    hits = {m: 0 for m in exact}
    trials = 40
    for t in range(trials):
        for m, est, low, high in charges.estimate_totals(df, "charge_id", "amount", 0.1, seed=f"trial{t}"):
            hits[m] += low <= exact[m] <= high
    for m, h in hits.items():
        assert h >= 0.85 * trials, (m, h)


def test_stratified_sample_exact_sizes(spark, sf001):
    con = duck_for(sf001)
    sizes = dict(con.execute("SELECT item, COUNT(*) FROM (SELECT DISTINCT charge_id, item FROM charges) "
                             "WHERE item IS NOT NULL GROUP BY item").fetchall())
    got = charges.charges_stratified_sample(spark, sf001)
    counts = {r["item"]: r["count"] for r in got.groupBy("item").count().collect()}
    for item, frac in charges.STRATUM_FRACTIONS.items():
        assert counts.get(item, 0) == math.floor(frac * sizes.get(item, 0) + 0.5)
    assert got.select("charge_id").distinct().count() == got.count()
    again = charges.charges_stratified_sample(spark, sf001)
    assert sorted(r[0] for r in got.select("charge_id").collect()) == sorted(
        r[0] for r in again.select("charge_id").collect())


def test_split_disjoint_and_share(spark, sf001):
    s = charges.charges_split(spark, sf001)
    n = s.count()
    assert s.select("charge_id").distinct().count() == n
    test = s.where(F.col("split") == "test").count()
    assert abs(test / n - 0.2) <= max(0.01, 3 * math.sqrt(0.16 / n))


def test_bootstrap_replicates_centre_on_mean(spark):
    # Light-tailed amounts built here, so the bootstrap spread is close to the standard error.
    df = spark.range(20000).select((F.col("id") % 101).alias("amount"))
    import statistics

    from tablework.plans.charges import poisson_one

    mean = 50.0
    reps = []
    for b in range(30):
        w = df.select("amount", F.rand(100 + b).alias("u")).select("amount", poisson_one(F.col("u")).alias("w"))
        r = w.agg(F.sum(F.col("w") * F.col("amount")).alias("s"), F.sum("w").alias("n")).first()
        reps.append(r["s"] / r["n"])
    se = 29.15 / math.sqrt(20000)
    assert abs(statistics.mean(reps) - mean) < 3 * se
    assert 0.5 * se < statistics.stdev(reps) < 2 * se


def test_poisson_draw_moments(spark):
    from tablework.plans.charges import poisson_one

    u = spark.range(200000).select(F.rand(3).alias("u"))
    r = u.select(poisson_one(F.col("u")).alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert abs(r[0] - 1) < 0.02 and abs(r[1] - 1) < 0.03


def test_a_busy_sim_is_shared_by_tasks(spark):
    import random

    from tablework.streaming.charges import balance_pieces, balances_of

    pick = random.Random(6)
    start = datetime.datetime(2024, 1, 1)
    rows = [(i, "busy" if i % 2 else f"sim{pick.randrange(40)}", pick.randrange(-60, 62), start + datetime.timedelta(seconds=i // 3))
            for i in range(6000)]
    want = {}
    for _, sim, amount, _ in rows:
        balance, count = want.get(sim, (0, 0))
        want[sim] = (balance + amount, count + 1) if balance + amount > 0 else (0, 0)
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "charge_id long, imsi string, amount long, loaded_at timestamp_ntz")
    # Spark would otherwise join the small partitions of this table to one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = balance_pieces(table)
        assert pieces.where("imsi = 'busy'").count() > 1
        got = {r["imsi"]: (r["balance"], r["charges"]) for r in balances_of(pieces, "loaded_at", "charge_id").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {sim: state for sim, state in want.items() if state[0] > 0}
