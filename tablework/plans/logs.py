"""Web access-log analysis: parsing with rejects, summary report, usage and contingency tables.

Every job parses raw lines with JVM regular expressions.  Lines that do not
parse are kept aside (rejects) rather than failing the job.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.accesslog import USAGE_LOG_PATTERN, event_time_utc, parse_access_log
from tablework.operators.ordered import latest_before, previous_in_order
from tablework.sources.tables import read_table
from tablework.session import cut_lineage, run_folder


def parsed_log(spark: SparkSession, folder: str) -> DataFrame:
    parsed, _ = parse_access_log(read_table(spark, folder, "access_log").select("line"))
    return parsed


def log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed access-log rows; rejected lines are written to this run's rejects table."""
    parsed, rejects = parse_access_log(read_table(spark, folder, "access_log").select("line"))
    rejects.write.mode("overwrite").parquet(f"{run_folder(spark, 'log-rejects')}/rejects")
    return parsed


LOG_SQL_PATTERN = (r'^([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) '
                    r'\[([A-Za-z0-9_:/]+[ \t\n\x0B\f\r][+\-][0-9]{4})\] '
                    r'"([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+)" ([0-9]{3}) ([0-9]+|-)')

PARSED_LOG_SQL = f"""
SELECT s.ip, s.client_identd, s.user_id, s.date_time, s.method, s.endpoint, s.protocol,
       CAST(s.response_code AS INTEGER) AS response_code,
       CASE WHEN s.size = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(s.size AS BIGINT) END AS content_size
FROM (SELECT regexp_extract(line, '{LOG_SQL_PATTERN}',
             ['ip', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint', 'protocol',
              'response_code', 'size']) AS s
      FROM access_log WHERE regexp_matches(line, '{LOG_SQL_PATTERN}'))
"""

LOG_PARSE_SQL = PARSED_LOG_SQL


def request_groups(parsed: DataFrame) -> DataFrame:
    """Hits and size figures over all requests and per status, IP and endpoint; ``gid`` tells which."""
    return parsed.groupingSets([["response_code"], ["ip"], ["endpoint"], []], "response_code", "ip", "endpoint").agg(
        F.count("*").alias("hits"), F.sum("content_size").alias("s"), F.min("content_size").alias("mn"),
        F.max("content_size").alias("mx"), F.grouping_id().alias("gid"))


def report_sections(groups: DataFrame, ip_min_hits: int = 10, top: int = 10) -> DataFrame:
    """Long-form report rows ``(section, item, value)`` from ``request_groups``: sizes, statuses, busy IPs, top endpoints."""
    size = groups.where(F.col("gid") == 7).select(F.lit("size").alias("section"), F.explode(F.array(
        F.struct(F.lit("count").alias("item"), F.col("hits").cast("bigint").alias("value")),
        F.struct(F.lit("sum").alias("item"), F.col("s").cast("bigint").alias("value")),
        F.struct(F.lit("min").alias("item"), F.col("mn").cast("bigint").alias("value")),
        F.struct(F.lit("max").alias("item"), F.col("mx").cast("bigint").alias("value")))).alias("kv")
    ).select("section", "kv.item", "kv.value")
    status = groups.where(F.col("gid") == 3).select(F.lit("status").alias("section"),
                                                    F.col("response_code").cast("string").alias("item"),
                                                    F.col("hits").alias("value"))
    ips = groups.where((F.col("gid") == 5) & (F.col("hits") > ip_min_hits)).select(
        F.lit("ip").alias("section"), F.col("ip").alias("item"), F.col("hits").alias("value"))
    endpoints = (groups.where(F.col("gid") == 6).orderBy(F.col("hits").desc(), F.col("endpoint").asc()).limit(top)
                 .select(F.lit("endpoint").alias("section"), F.col("endpoint").alias("item"),
                         F.col("hits").alias("value")))
    return size.unionByName(status).unionByName(ips).unionByName(endpoints)


def log_report(spark: SparkSession, folder: str, ip_min_hits: int = 10, top: int = 10) -> DataFrame:
    """Report of the whole log; its four sections read one stored aggregate, so every line is parsed once.

    No parsed rows means no rows at all.
    """
    return report_sections(cut_lineage(request_groups(parsed_log(spark, folder))), ip_min_hits, top)


LOG_REPORT_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT 'size' AS section, 'count' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM p HAVING COUNT(*) > 0
UNION ALL SELECT 'size', 'sum', CAST(SUM(content_size) AS BIGINT) FROM p HAVING COUNT(*) > 0
UNION ALL SELECT 'size', 'min', MIN(content_size) FROM p HAVING COUNT(*) > 0
UNION ALL SELECT 'size', 'max', MAX(content_size) FROM p HAVING COUNT(*) > 0
UNION ALL SELECT 'status', CAST(response_code AS VARCHAR), COUNT(*) FROM p GROUP BY response_code
UNION ALL SELECT 'ip', ip, COUNT(*) FROM p GROUP BY ip HAVING COUNT(*) > 10
UNION ALL SELECT * FROM (SELECT 'endpoint', endpoint, COUNT(*) AS n FROM p GROUP BY endpoint
                         ORDER BY n DESC, endpoint LIMIT 10)
"""


def log_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unparsed lines share the null key."""
    line = F.col("line")
    ok = line.rlike(USAGE_LOG_PATTERN)

    def group(i: int):
        return F.regexp_extract(line, USAGE_LOG_PATTERN, i)

    user = group(3)
    named = ok & (user != "-")
    size = group(7)
    rows = read_table(spark, folder, "access_log").select(
        F.when(named, group(1)).alias("ip"), F.when(named, user).alias("user"),
        F.when(named, group(5)).alias("request"),
        F.when(ok & (size != "-"), size.try_cast("bigint")).otherwise(F.lit(0)).alias("bytes"))
    return rows.groupBy("ip", "user", "request").agg(F.count("*").alias("requests"),
                                                     F.sum("bytes").cast("bigint").alias("bytes"))


_USAGE_SQL_PATTERN = (r'^([0-9.]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) '
                      r'\[([A-Za-z0-9_:/]+[ \t\n\x0B\f\r][+\-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9]+|-) '
                      r'"([^"]+)" "([^"]+)"')

LOG_USAGE_SQL = f"""
WITH m AS (SELECT regexp_matches(line, '{_USAGE_SQL_PATTERN}') AS ok,
                  regexp_extract(line, '{_USAGE_SQL_PATTERN}', ['ip','ident','usr','dt','req','st','sz']) AS g
           FROM access_log),
     k AS (SELECT CASE WHEN ok AND g.usr <> '-' THEN g.ip END AS ip,
                  CASE WHEN ok AND g.usr <> '-' THEN g.usr END AS "user",
                  CASE WHEN ok AND g.usr <> '-' THEN g.req END AS request,
                  CASE WHEN ok AND g.sz <> '-' THEN TRY_CAST(g.sz AS BIGINT) ELSE 0 END AS bytes FROM m)
SELECT ip, "user", request, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM k GROUP BY ip, "user", request
"""


def frequent_endpoints(spark: SparkSession, folder: str, support: float = 0.05) -> DataFrame:
    """Endpoints in more than ``support`` of parsed rows, exact counts, no false positives.

    ``freqItems`` finds a small candidate set in one pass without shuffling
    the endpoints (it may include false positives, never misses); the
    candidates (at most about 1/support of them) are then broadcast and
    counted exactly.
    """
    p = parsed_log(spark, folder).select("endpoint")
    n = p.count()
    if n == 0:
        return spark.createDataFrame([], "endpoint string, hits bigint, share double")
    candidates = p.freqItems(["endpoint"], support).first()[0]
    cand = spark.createDataFrame([(c,) for c in candidates], "endpoint string")
    counts = p.join(F.broadcast(cand), "endpoint").groupBy("endpoint").agg(F.count("*").alias("hits"))
    return counts.where(F.col("hits") > support * n).select(
        "endpoint", "hits", (F.col("hits") / F.lit(n)).alias("share"))


FREQUENT_ENDPOINTS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}), n AS (SELECT COUNT(*) AS n FROM p)
SELECT endpoint, COUNT(*) AS hits, COUNT(*) / MAX(n.n) AS share FROM p, n
GROUP BY endpoint HAVING COUNT(*) > 0.05 * MAX(n.n)
"""


def status_method_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per response code, counts of GET, POST, HEAD and every other method."""
    p = parsed_log(spark, folder).select("response_code", "method")
    m = F.col("method")
    return p.groupBy("response_code").agg(
        F.count_if(m == "GET").alias("GET"), F.count_if(m == "POST").alias("POST"),
        F.count_if(m == "HEAD").alias("HEAD"), F.count_if(~m.isin("GET", "POST", "HEAD")).alias("OTHER"))


STATUS_METHOD_CROSSTAB_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT response_code, COUNT(*) FILTER (WHERE method = 'GET') AS "GET",
       COUNT(*) FILTER (WHERE method = 'POST') AS "POST", COUNT(*) FILTER (WHERE method = 'HEAD') AS "HEAD",
       COUNT(*) FILTER (WHERE method NOT IN ('GET', 'POST', 'HEAD')) AS "OTHER"
FROM p GROUP BY response_code
"""


def status_method_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-square test of independence of response code and method (Spark's ChiSquareTest).

    Methods are mapped to category numbers by ``StringIndexer``; the
    contingency counting runs inside ``ChiSquareTest`` on the executors.
    """
    p = parsed_log(spark, folder).select("response_code", "method")
    indexed = StringIndexer(inputCol="method", outputCol="m").fit(p).transform(p)
    coded = indexed.select(F.col("response_code").cast("double").alias("label"), "m")
    vec = VectorAssembler(inputCols=["m"], outputCol="features").transform(coded)
    r = ChiSquareTest.test(vec, "features", "label").first()
    return spark.createDataFrame([(float(r.statistics[0]), int(r.degreesOfFreedom[0]), float(r.pValues[0]))],
                                 "statistic double, degrees_of_freedom int, p_value double")


def filter_lines(spark: SparkSession, folder: str, include: str = "/api/", exclude: str = "HEAD") -> DataFrame:
    """Distinct raw lines containing ``include`` and not ``exclude`` (case-sensitive substrings)."""
    lines = read_table(spark, folder, "access_log").select("line")
    return lines.where(F.col("line").contains(include) & ~F.col("line").contains(exclude)).distinct()


FILTER_LINES_SQL = """
SELECT DISTINCT line FROM access_log WHERE contains(line, '/api/') AND NOT contains(line, 'HEAD')
"""


def short_lines_by_first_word(spark: SparkSession, folder: str, max_length: int = 20) -> DataFrame:
    """Raw log lines shorter than ``max_length`` characters, keyed by their first space-separated word."""
    lines = read_table(spark, folder, "access_log").select("line")
    return lines.where(F.length("line") < max_length).select(
        F.substring_index("line", " ", 1).alias("key"), "line")


SHORT_LINES_BY_FIRST_WORD_SQL = """
SELECT split_part(line, ' ', 1) AS key, line FROM access_log WHERE length(line) < 20
"""


VISIT_GAP = "30 minutes"


def log_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits: requests of one client with at most half an hour between them.

    Requests of one second are summed up first.  The gaps are then found inside ``(ip, hour)``, and each request takes the
    latest visit start before it, so a crawler's requests are spread over tasks and a visit may cross any border.
    """
    rows = parsed_log(spark, folder).withColumn("at", event_time_utc(F.col("date_time"))).where(F.col("at").isNotNull())
    moments = rows.groupBy("ip", "at").agg(
        F.count("*").alias("requests"), F.sum("content_size").alias("bytes"), F.count_if(F.col("response_code") >= 400).alias("errors"),
        F.min("endpoint").alias("endpoint"))
    hour = lambda t: F.date_trunc("hour", t)
    spaced = cut_lineage(previous_in_order(moments, "ip", ["at"], "at", "before", hour(F.col("at"))))
    starts = spaced.where(F.col("before").isNull() | (F.col("at") - F.expr(f"INTERVAL {VISIT_GAP}") > F.col("before"))).select(
        "ip", F.col("at").alias("visit_start"))
    placed = latest_before(spaced.drop("before"), starts, ["ip"], "at", "visit_start", "visit", hour)
    edge = F.struct("at", "endpoint")
    return placed.groupBy("ip", F.col("visit.visit_start").alias("visit_start")).agg(
        F.max("at").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"), F.sum("errors").alias("errors"),
        F.min(edge)["endpoint"].alias("entry_endpoint"), F.max(edge)["endpoint"].alias("exit_endpoint"))


LOG_VISITS_SQL = f"""
WITH p AS (SELECT *, CAST(try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS t FROM ({PARSED_LOG_SQL})),
     g AS (SELECT *, CASE WHEN t - LAG(t) OVER (PARTITION BY ip ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM p WHERE t IS NOT NULL),
     v AS (SELECT *, SUM(starts) OVER (PARTITION BY ip ORDER BY t) AS visit FROM g)
SELECT ip, MIN(t) AS visit_start, MAX(t) AS visit_end, COUNT(*) AS requests, CAST(SUM(content_size) AS BIGINT) AS bytes,
       COUNT(*) FILTER (WHERE response_code >= 400) AS errors, MIN({{'t': t, 'e': endpoint}}).e AS entry_endpoint,
       MIN({{'t': -epoch_us(t), 'e': endpoint}}).e AS exit_endpoint
FROM v GROUP BY ip, visit
"""
