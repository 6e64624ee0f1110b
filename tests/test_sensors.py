"""Sensor statistics against DuckDB; KS test against a brute-force computation."""

from __future__ import annotations

import math

import pytest

from tablework.plans import sensors
from tests.support import assert_same, duck_for

CASES = [
    (sensors.sensor_quality_gate, sensors.SENSOR_QUALITY_GATE_SQL),
    (sensors.sensor_channel_summary, sensors.SENSOR_CHANNEL_SUMMARY_SQL),
    (sensors.sensor_channel_correlation, sensors.SENSOR_CHANNEL_CORRELATION_SQL),
    (sensors.sensor_density, sensors.SENSOR_DENSITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql, digits=7)


def _phi(x, m, s):
    return 0.5 * (1 + math.erf((x - m) / (s * math.sqrt(2))))


def test_ks_statistic_brute_force(spark, sf001):
    xs = sorted(r["c1"] for r in sensors.usable_channels(spark, sf001).select("c1").collect())
    n = len(xs)
    d = max(max(i / n - _phi(x, 20, 2), _phi(x, 20, 2) - (i - 1) / n) for i, x in enumerate(xs, start=1))
    got = sensors.sensor_ks_test(spark, sf001).first()
    assert abs(got["statistic"] - d) < 1e-9
    assert abs(got["p_value"] - sensors.kolmogorov_tail(math.sqrt(n) * d)) < 1e-12


def test_kolmogorov_tail_known_values():
    assert abs(sensors.kolmogorov_tail(1.358) - 0.05) < 1e-3
    assert sensors.kolmogorov_tail(0.0) == 1.0


def test_line_rules(spark):
    # Sensor lines made up for the test.
    rows = spark.createDataFrame([(1, "d", "  1.5\t2  3 "), (2, "d", "1 2"), (3, "d", "1 NaN 3"),
                                  (4, "d", ""), (5, "d", "1 2 3 n/a")], "reading_id long, device_id string, line string")
    usable = sorted(r["reading_id"] for r in sensors.with_channels(rows).collect())
    assert usable == [1, 5]
    good = sorted(r["reading_id"] for r in rows.where(sensors.good_line(rows["line"])).collect())
    assert good == [1]
