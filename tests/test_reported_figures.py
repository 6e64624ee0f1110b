"""Figures that jobs report beside their results are stored as tables."""

from __future__ import annotations

import glob

from tablework.plans import callsigns, models
from tablework.session import checkpoint_root
from tests.support import duck_for, spark_rows


def _stored(spark, name: str) -> set[str]:
    return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/runs/{name}"))


def _new(spark, name: str, job, folder: str):
    before = _stored(spark, name)
    result = job(spark, folder)
    (path,) = _stored(spark, name) - before
    return result, spark.read.parquet(path)


def test_contacts_per_sign_are_stored_behind_the_gate(spark, sf001):
    result, signs = _new(spark, "contacts-per-sign-*/signs", callsigns.contacts_by_country, sf001)
    assert result.count() > 0
    want = duck_for(sf001).execute(callsigns.CALLSIGN_COUNTS_SQL).fetchall()
    assert spark_rows(signs.select("callsign", "contacts")) == dict.fromkeys(want, 1)


def test_sign_errors_are_reported(spark, sf001):
    _, figures = _new(spark, "callsign-counts-*/figures", callsigns.callsign_counts, sf001)
    values = {r["name"]: r["value"] for r in figures.collect()}
    assert values["valid"] == callsigns.callsign_counts(spark, sf001).groupBy().sum("contacts").first()[0]
    assert {"invalid", "blank_lines"} <= values.keys()


def test_forecast_error_and_scenarios_are_reported(spark, sf001):
    result, figures = _new(spark, "sales-forecast-*/figures", models.sales_forecast, sf001)
    values = {r["name"]: r["value"] for r in figures.collect()}
    held_out = [(r["prediction"] - r["revenue"]) ** 2 for r in result.where("not in_train").collect()]
    assert abs(values["test rmse"] - (sum(held_out) / len(held_out)) ** 0.5) < 1e-6 * values["test rmse"]
    assert len(values) == 3
