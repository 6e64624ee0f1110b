"""Call-sign jobs against DuckDB, plus the geodesic distance on known answers."""

from __future__ import annotations

import math
import sys

import numpy as np
import pytest

from tablework.functions.geodesy import vincenty_metres
from tablework.plans import callsigns
from tests.support import assert_same, duck_for

CASES = [
    (callsigns.callsign_counts, callsigns.CALLSIGN_COUNTS_SQL),
    (callsigns.contacts_by_country, callsigns.CONTACTS_BY_COUNTRY_SQL),
    (callsigns.sign_country_lookup, callsigns.SIGN_COUNTRY_LOOKUP_SQL),
    (callsigns.contact_lookup, callsigns.CONTACT_LOOKUP_SQL),
    (callsigns.signs_in_both, callsigns.SIGNS_IN_BOTH_SQL),
    (callsigns.callsign_set_compare, callsigns.CALLSIGN_SET_COMPARE_SQL),
    (callsigns.callsign_tokens_table_function, callsigns.CALLSIGN_TOKENS_TABLE_FUNCTION_SQL),
    (callsigns.line_audit, callsigns.LINE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_vincenty_known_answers():
    # Flinders Peak to Buninyong, the worked example of the inverse formula.
    lat1 = -(37 + 57 / 60 + 3.72030 / 3600)
    lon1 = 144 + 25 / 60 + 29.52440 / 3600
    lat2 = -(37 + 39 / 60 + 10.15610 / 3600)
    lon2 = 143 + 55 / 60 + 35.38390 / 3600
    d = vincenty_metres(np.array([lat1, 0.0, 0.0]), np.array([lon1, 0.0, 0.0]),
                        np.array([lat2, 0.0, 0.5]), np.array([lon2, 0.0, 179.7]))
    # Index 2 restarts from (0, 0): a nearly antipodal pair on which the iteration diverges.
    assert abs(d[0] - 54972.271) < 0.01
    assert d[1] == 0.0
    assert math.isnan(d[2])


def test_contact_distances_law(spark, sf001):
    out = callsigns.contact_distances(spark, sf001)
    rows = out.collect()
    assert len({r["qso_id"] for r in rows}) == len(rows)
    con = duck_for(sf001)
    (complete,) = con.execute(
        "SELECT COUNT(DISTINCT qso_id) FROM qso_records WHERE contactlat IS NOT NULL AND contactlong IS NOT NULL "
        "AND mylat IS NOT NULL AND mylong IS NOT NULL").fetchall()[0]
    assert 0 < len(rows) <= complete
    assert all(r["distance_m"] >= 0 for r in rows)


def test_gate_closes_on_dirty_lines(spark):
    # Lines made up for the test: mostly invalid tokens.
    lines = spark.createDataFrame([(1, "K1ABC !! ??"), (2, "W2XY 12345"), (3, "")], "line_id long, line string")
    counts = callsigns.token_counts(lines)
    assert counts == {"valid": 2, "invalid": 3, "blank_lines": 1}
    assert not callsigns.gate_passes(counts)


def test_distance_pipe_matches_haversine(spark, sf001):
    con = duck_for(sf001)
    rows = con.execute("SELECT DISTINCT qso_id, mylat, mylong, contactlat, contactlong FROM qso_records "
                       "WHERE mylat IS NOT NULL AND mylong IS NOT NULL AND contactlat IS NOT NULL "
                       "AND contactlong IS NOT NULL").fetchall()
    want = {}
    for qid, a, b, c, d in rows:
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        want[qid] = 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))
    got = {r["qso_id"]: r["distance_km"] for r in callsigns.distance_pipe(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-3 for k in want)


def test_a_failing_program_ends_the_job(spark):
    lines = spark.createDataFrame([("1 0 0 0 0",)], "line string")
    with pytest.raises(Exception, match="exited with error code 3"):
        callsigns.pipe_lines(lines, "line", [spark.sparkContext.pythonExec, "-c", "import sys; sys.stdin.read(); sys.exit(3)"]).collect()


def test_the_distance_program_needs_nothing_but_python(spark, sf0001, monkeypatch):
    monkeypatch.setenv("PATH", "/nonexistent")
    monkeypatch.setattr(spark.sparkContext, "pythonExec", sys.executable)
    assert callsigns.distance_pipe(spark, sf0001).count() > 0
