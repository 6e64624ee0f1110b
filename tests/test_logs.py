"""Access-log jobs against DuckDB and the chi-square test against a hand computation."""

from __future__ import annotations

import pytest

from tablework.functions.accesslog import event_time_utc, parse_access_log
from tablework.plans import logs
from tests.support import assert_same, duck_for

CASES = [
    (logs.log_parse, logs.LOG_PARSE_SQL),
    (logs.log_report, logs.LOG_REPORT_SQL),
    (logs.log_usage, logs.LOG_USAGE_SQL),
    (logs.frequent_endpoints, logs.FREQUENT_ENDPOINTS_SQL),
    (logs.status_method_crosstab, logs.STATUS_METHOD_CROSSTAB_SQL),
    (logs.filter_lines, logs.FILTER_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_chi_square_matches_hand_computation(spark, sf001):
    con = duck_for(sf001)
    cells = con.execute(f"SELECT response_code, method, COUNT(*) FROM ({logs.PARSED_LOG_SQL}) GROUP BY 1, 2").fetchall()
    n = sum(c for _, _, c in cells)
    rows, cols = {}, {}
    for r, m, c in cells:
        rows[r] = rows.get(r, 0) + c
        cols[m] = cols.get(m, 0) + c
    stat = sum(c * c / (rows[r] * cols[m] / n) for r, m, c in cells) - n
    got = logs.status_method_chi_square(spark, sf001).first()
    assert got["degrees_of_freedom"] == (len(rows) - 1) * (len(cols) - 1)
    assert abs(got["statistic"] - stat) < 1e-6 * max(1.0, stat)
    assert 0.0 <= got["p_value"] <= 1.0


def test_parse_edge_lines(spark):
    # Log lines made up for the test, including malformed ones.
    lines = spark.createDataFrame([
        ('1.2.3.4 - bob [10/Jan/2026:08:15:02 -0130] "GET /a?x=1 HTTP/1.1" 200 - "-" "ua"',),
        (' 1.2.3.4 - - [10/Jan/2026:08:15:02 +0000] "GET / HTTP/1.1" 200 5',),
        ('1.2.3.4 - - [10/Jan/2026:08:15:02 +0000] "GET /" 200 5',),
        ("",)], "line string")
    parsed, rejects = parse_access_log(lines)
    rows = parsed.select("user_id", "endpoint", "content_size", event_time_utc("date_time").alias("t")).collect()
    assert len(rows) == 1 and rejects.count() == 3
    r = rows[0]
    assert (r["user_id"], r["endpoint"], r["content_size"]) == ("bob", "/a?x=1", 0)
    assert str(r["t"]) == "2026-01-10 09:45:02"
