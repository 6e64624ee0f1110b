"""Amateur-radio contact logs: call-sign tokens, validation, country lookup and distances.

Log lines hold several call signs separated by single spaces.  A token is a
valid call sign when it is, as a whole, an optional digit, one or two ASCII
letters, one to four digits and one to three ASCII letters.  Countries come
from a sorted table of three-character prefix upper bounds.
"""

from __future__ import annotations

import os
import shlex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tablework.functions.geodesy import geodesic_distance, initial_heading
from tablework.operators.relational import intersect_by_key, one_per_key, range_lookup
from tablework.operators.similar import closest_strings
from tablework.plans.charges import filter_within_sigma
from tablework.session import cut_lineage, run_folder, store_figures
from tablework.sources.tables import read_table

# A whole token: optional digit, 1-2 letters, 1-4 digits, 1-3 letters.
CALLSIGN_PATTERN = r"^[0-9]?[A-Za-z]{1,2}[0-9]{1,4}[A-Za-z]{1,3}$"
# Java's "$" also matches before a trailing line break; \z does not.
_CALLSIGN_JAVA = CALLSIGN_PATTERN[:-1] + r"\z"
WATCHED_SIGN = "QA7QZ"


def sign_tokens(lines: DataFrame) -> DataFrame:
    """``(line_id, token)`` for every non-empty token of every line (split on single spaces)."""
    return (lines.select("line_id", F.explode(F.split("line", " ", -1)).alias("token"))
            .where(F.col("token") != ""))


def is_valid_sign(col: str = "token"):
    return F.col(col).rlike(_CALLSIGN_JAVA)


def token_counts(lines: DataFrame) -> dict:
    """Blank lines, valid and invalid tokens, in one pass over the lines."""
    toks = sign_tokens(lines)
    r = toks.agg(F.count_if(is_valid_sign()).alias("valid"),
                 F.count_if(~is_valid_sign()).alias("invalid")).first()
    blank = lines.agg(F.count_if(F.trim("line") == "").alias("blank")).first()["blank"]
    return {"valid": r["valid"] or 0, "invalid": r["invalid"] or 0, "blank_lines": blank}


def gate_passes(counts: dict, max_ratio: float = 0.1) -> bool:
    """Publish only if invalid < max_ratio x valid (strict) and something is valid."""
    return counts["valid"] > 0 and counts["invalid"] < max_ratio * counts["valid"]


def valid_sign_counts(lines: DataFrame) -> DataFrame:
    return (sign_tokens(lines).where(is_valid_sign())
            .groupBy(F.col("token").alias("callsign")).agg(F.count("*").alias("contacts")))


def callsign_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts per valid call sign, published only when the invalid share passes the gate."""
    lines = read_table(spark, folder, "callsign_lines")
    counts = token_counts(lines)
    store_figures(spark, "callsign-counts", counts)
    result = valid_sign_counts(lines)
    return result if gate_passes(counts) else result.limit(0)


CALLSIGN_COUNTS_SQL = """
WITH t AS (SELECT unnest(string_split(line, ' ')) AS token FROM callsign_lines),
     v AS (SELECT token, regexp_full_match(token, '[0-9]?[A-Za-z]{1,2}[0-9]{1,4}[A-Za-z]{1,3}') AS ok
           FROM t WHERE token <> ''),
     g AS (SELECT COUNT(*) FILTER (WHERE ok) AS good, COUNT(*) FILTER (WHERE NOT ok) AS bad FROM v)
SELECT token AS callsign, COUNT(*) AS contacts FROM v, g
WHERE ok AND g.good > 0 AND g.bad < 0.1 * g.good GROUP BY token
"""


def country_of_prefix(prefixes: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(prefix, country)`` for distinct prefixes against the sorted bound table."""
    return range_lookup(prefixes, "prefix", ranges, "upper_bound", "country")


def contacts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts and distinct signs per country, behind the error-rate gate.

    Counts are aggregated per sign before the country lookup, so the lookup
    probes distinct three-character prefixes only.  If the gate passes, the counts per
    sign are stored too, in this run's folder.
    """
    lines = read_table(spark, folder, "callsign_lines")
    counts = token_counts(lines)
    store_figures(spark, "contacts-by-country", counts)
    signs = valid_sign_counts(lines)
    if gate_passes(counts):
        stored = f"{run_folder(spark, 'contacts-per-sign')}/signs"
        signs.write.parquet(stored)
        signs = spark.read.parquet(stored)
    per_sign = signs.withColumn("prefix", F.substring(F.upper("callsign"), 1, 3))
    countries = country_of_prefix(per_sign.select("prefix"), read_table(spark, folder, "callsign_ranges"))
    joined = per_sign.join(countries, "prefix", "left")
    result = joined.groupBy("country").agg(F.sum("contacts").cast("bigint").alias("contacts"),
                                           F.count("*").alias("signs"))
    return result if gate_passes(counts) else result.limit(0)


_RANGE_SQL = """(SELECT upper_bound, country,
                   LAG(upper_bound) OVER (ORDER BY upper_bound) AS lo FROM callsign_ranges)"""

CONTACTS_BY_COUNTRY_SQL = f"""
WITH t AS (SELECT unnest(string_split(line, ' ')) AS token FROM callsign_lines),
     v AS (SELECT token, regexp_full_match(token, '[0-9]?[A-Za-z]{{1,2}}[0-9]{{1,4}}[A-Za-z]{{1,3}}') AS ok
           FROM t WHERE token <> ''),
     g AS (SELECT COUNT(*) FILTER (WHERE ok) AS good, COUNT(*) FILTER (WHERE NOT ok) AS bad FROM v),
     s AS (SELECT token, COUNT(*) AS n, substr(upper(token), 1, 3) AS prefix FROM v WHERE ok GROUP BY token),
     r AS {_RANGE_SQL}
SELECT r.country, CAST(SUM(s.n) AS BIGINT) AS contacts, COUNT(*) AS signs
FROM s LEFT JOIN r ON s.prefix <= r.upper_bound AND (r.lo IS NULL OR s.prefix > r.lo), g
WHERE g.good > 0 AND g.bad < 0.1 * g.good GROUP BY r.country
"""


def sign_country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Country of every distinct (trimmed) call sign of the contact records."""
    signs = (read_table(spark, folder, "qso_records").select(F.trim("callsign").alias("callsign"))
             .distinct().withColumn("prefix", F.substring(F.upper("callsign"), 1, 3)))
    countries = country_of_prefix(signs.select("prefix"), read_table(spark, folder, "callsign_ranges"))
    return signs.join(countries, "prefix", "left").select("callsign", "prefix", "country")


SIGN_COUNTRY_LOOKUP_SQL = f"""
WITH s AS (SELECT DISTINCT trim(callsign) AS callsign FROM qso_records),
     p AS (SELECT callsign, substr(upper(callsign), 1, 3) AS prefix FROM s),
     r AS {_RANGE_SQL}
SELECT p.callsign, p.prefix, r.country FROM p
LEFT JOIN r ON p.prefix <= r.upper_bound AND (r.lo IS NULL OR p.prefix > r.lo)
"""


def contact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Contact records of every distinct valid sign of the logs (one row per sign and record).

    Instead of one service call per sign, the record table is semi-joined
    with the distinct valid signs in one pass.
    """
    signs = (sign_tokens(read_table(spark, folder, "callsign_lines")).where(is_valid_sign())
             .select(F.col("token").alias("callsign")).distinct())
    records = one_per_key(read_table(spark, folder, "qso_records").select(
        "qso_id", "callsign", "contactlat", "contactlong", "mylat", "mylong"), ["qso_id"])
    return records.join(signs, "callsign", "left_semi").select(
        "callsign", "qso_id", "contactlat", "contactlong", "mylat", "mylong")


CONTACT_LOOKUP_SQL = """
WITH t AS (SELECT unnest(string_split(line, ' ')) AS token FROM callsign_lines),
     s AS (SELECT DISTINCT token FROM t
           WHERE regexp_full_match(token, '[0-9]?[A-Za-z]{1,2}[0-9]{1,4}[A-Za-z]{1,3}'))
SELECT DISTINCT q.callsign, q.qso_id, q.contactlat, q.contactlong, q.mylat, q.mylong
FROM qso_records q JOIN s ON q.callsign = s.token
"""


def contact_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Ellipsoidal distance of every complete contact, outliers beyond 3 sigma removed."""
    q = one_per_key(read_table(spark, folder, "qso_records").select(
        "qso_id", "callsign", "contactlat", "contactlong", "mylat", "mylong"), ["qso_id"])
    complete = q.dropna(subset=["contactlat", "contactlong", "mylat", "mylong"])
    d = complete.select("qso_id", "callsign", geodesic_distance(
        F.col("mylat"), F.col("mylong"), F.col("contactlat"), F.col("contactlong")).alias("distance_m"))
    measured = cut_lineage(d.where(F.col("distance_m").isNotNull()))
    return filter_within_sigma(measured, "distance_m")


def signs_in_both(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences and contact records whose sign appears on both sides (m + n rows per sign)."""
    left = sign_tokens(read_table(spark, folder, "callsign_lines")).select(
        F.col("token").alias("callsign"), F.lit("line").alias("source"), F.col("line_id").alias("ref_id"))
    right = one_per_key(read_table(spark, folder, "qso_records").select("qso_id", "callsign"), ["qso_id"]).select(
        "callsign", F.lit("qso").alias("source"), F.col("qso_id").alias("ref_id"))
    return intersect_by_key(left, right, "callsign")


SIGNS_IN_BOTH_SQL = """
WITH l AS (SELECT token AS callsign, 'line' AS source, line_id AS ref_id FROM
             (SELECT line_id, unnest(string_split(line, ' ')) AS token FROM callsign_lines) WHERE token <> ''),
     r AS (SELECT DISTINCT callsign, 'qso' AS source, qso_id AS ref_id FROM qso_records)
SELECT * FROM l WHERE callsign IN (SELECT callsign FROM r)
UNION ALL
SELECT * FROM r WHERE callsign IN (SELECT callsign FROM l)
"""


def callsign_set_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each sign occurs only in the log lines, only in the records, or in both."""
    lset = (sign_tokens(read_table(spark, folder, "callsign_lines"))
            .select(F.col("token").alias("callsign")).distinct().withColumn("_l", F.lit(True)))
    qset = (read_table(spark, folder, "qso_records").select("callsign").distinct()
            .withColumn("_q", F.lit(True)))
    j = lset.join(qset, "callsign", "full")
    side = (F.when(F.col("_l") & F.col("_q"), "both").when(F.col("_l"), "lines_only")
            .otherwise("records_only"))
    return j.select("callsign", side.alias("side"))


CALLSIGN_SET_COMPARE_SQL = """
WITH l AS (SELECT DISTINCT token AS callsign FROM
             (SELECT unnest(string_split(line, ' ')) AS token FROM callsign_lines) WHERE token <> ''),
     q AS (SELECT DISTINCT callsign FROM qso_records)
SELECT COALESCE(l.callsign, q.callsign) AS callsign,
       CASE WHEN l.callsign IS NOT NULL AND q.callsign IS NOT NULL THEN 'both'
            WHEN l.callsign IS NOT NULL THEN 'lines_only' ELSE 'records_only' END AS side
FROM l FULL OUTER JOIN q ON l.callsign = q.callsign
"""


class SpaceTokens:
    """Table function: every space-separated token of a line with its 0-based position."""

    def eval(self, line: str):
        if line is None:
            return
        for i, tok in enumerate(line.split(" ")):
            yield i, tok


def space_tokens_function():
    """The table function, registered lazily because it needs an active session."""
    return udtf(SpaceTokens, returnType="position int, token string", useArrow=True)


def callsign_tokens_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line, empty ones included, through a lateral table function."""
    fn = space_tokens_function()
    spark.udtf.register("space_tokens", fn)
    lines = read_table(spark, folder, "callsign_lines").select("line_id", "line")
    return lines.lateralJoin(fn(F.col("line").outer()).alias("t")).select(
        "line_id", F.col("position"), F.col("token"))


CALLSIGN_TOKENS_TABLE_FUNCTION_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, token FROM (
  SELECT line_id, unnest(string_split(line, ' ')) AS token,
         unnest(range(1, len(string_split(line, ' ')) + 1)) AS pos FROM callsign_lines)
"""


def line_audit(spark: SparkSession, folder: str, watched: str = WATCHED_SIGN) -> DataFrame:
    """Total lines, empty lines and lines containing the watched sign, in one pass."""
    lines = read_table(spark, folder, "callsign_lines").select("line")
    return lines.agg(F.count("*").alias("lines"),
                     F.count_if(F.col("line") == "").alias("blank_lines"),
                     F.count_if(F.col("line").contains(watched)).alias("watched_lines"))


LINE_AUDIT_SQL = """
SELECT COUNT(*) AS lines, COUNT(*) FILTER (WHERE line = '') AS blank_lines,
       COUNT(*) FILTER (WHERE contains(line, 'QA7QZ')) AS watched_lines FROM callsign_lines
"""


def pipe_lines(df: DataFrame, col: str, command: list[str]) -> DataFrame:
    """Each partition's lines fed to ``command`` on the executors; its output lines as a ``line`` column.

    There is no DataFrame form of ``pipe``, so the lines go through the RDD
    API; the program runs once per partition, not once per line.  A program that fails ends the job.
    """
    out = df.select(col).rdd.map(lambda r: r[0]).pipe(
        shlex.join(command), env={"PATH": os.environ.get("PATH", os.defpath)}, checkCode=True)
    return df.sparkSession.createDataFrame(out.map(lambda s: (s,)), "line string")


# Great-circle distance in kilometres of "id lat1 lon1 lat2 lon2" lines (mean Earth radius 6371 km).
HAVERSINE_PROGRAM = """
import math, sys
for line in sys.stdin:
    key, *degrees = line.split()
    a, x, b, y = (math.radians(float(d)) for d in degrees)
    distance = math.nan
    if math.isfinite(a + x + b + y):
        h = min(1, math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((y - x) / 2) ** 2)
        distance = 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))
    print(key, format(distance, ".6f"))
"""


def distance_pipe(spark: SparkSession, folder: str) -> DataFrame:
    """Contact coordinates formatted as text, piped through an external distance program, parsed back.

    The program runs in the Python interpreter that every executor has, so nothing else needs to be installed there.
    """
    q = one_per_key(read_table(spark, folder, "qso_records").select(
        "qso_id", "mylat", "mylong", "contactlat", "contactlong"), ["qso_id"]).dropna()
    lines = q.select(F.concat_ws(" ", *[F.col(c).cast("string") for c in
                                        ["qso_id", "mylat", "mylong", "contactlat", "contactlong"]]).alias("line"))
    out = pipe_lines(lines, "line", [spark.sparkContext.pythonExec, "-c", HAVERSINE_PROGRAM])
    parts = F.split("line", " ")
    return out.select(parts[0].cast("bigint").alias("qso_id"), parts[1].cast("double").alias("distance_km"))


def callsign_country_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Country of each distinct contact sign through a per-partition lookup client; unknown signs dropped.

    The bound table is small and fixed (a few hundred rows), so it is
    broadcast once and each partition builds its client from it.
    """
    from tablework.operators.enrich import SortedBoundLookup, enrich

    ranges = read_table(spark, folder, "callsign_ranges").select("upper_bound", "country").collect()
    shared = spark.sparkContext.broadcast(([r[0] for r in ranges], [r[1] for r in ranges]))

    def client():
        bounds, labels = shared.value
        return SortedBoundLookup(bounds, labels)

    signs = read_table(spark, folder, "qso_records").select("callsign")
    return enrich(signs, "callsign", client, "callsign string, prefix string, country string")


CALLSIGN_COUNTRY_ENRICH_SQL = """
WITH s AS (SELECT DISTINCT callsign FROM qso_records WHERE callsign IS NOT NULL),
     p AS (SELECT callsign, substr(upper(trim(callsign)), 1, 3) AS prefix FROM s),
     r AS (SELECT upper_bound, country, LAG(upper_bound) OVER (ORDER BY upper_bound) AS lo FROM callsign_ranges)
SELECT p.callsign, p.prefix, r.country FROM p
JOIN r ON p.prefix <= r.upper_bound AND (r.lo IS NULL OR p.prefix > r.lo)
"""


def callsign_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """For every token that is no recorded call sign, the closest recorded one within two edits."""
    recorded = read_table(spark, folder, "qso_records").select(F.upper("callsign").alias("sign")).where(F.col("sign").isNotNull()).distinct()
    tokens = cut_lineage(sign_tokens(read_table(spark, folder, "callsign_lines")).groupBy(F.upper("token").alias("token"))
                         .agg(F.count("*").alias("occurrences")).join(recorded, F.col("token") == F.col("sign"), "left_anti"))
    found = closest_strings(tokens, "token", cut_lineage(recorded), "sign")
    return tokens.join(found, "token", "left").select("token", "occurrences", "suggestion", "distance")


def contact_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Compass heading from each station to its contact along the great circle."""
    q = one_per_key(read_table(spark, folder, "qso_records").select(
        "qso_id", "callsign", "contactlat", "contactlong", "mylat", "mylong"), ["qso_id"]).dropna(
        subset=["contactlat", "contactlong", "mylat", "mylong"])
    return q.select("qso_id", "callsign", initial_heading(*map(F.col, ("mylat", "mylong", "contactlat", "contactlong"))).alias("heading"))


CONTACT_HEADINGS_SQL = """
WITH q AS (SELECT DISTINCT qso_id, callsign, radians(mylat) AS a, radians(contactlat) AS b, radians(contactlong - mylong) AS d
           FROM qso_records WHERE mylat + mylong + contactlat + contactlong IS NOT NULL),
     v AS (SELECT qso_id, callsign, sin(d) * cos(b) AS y, cos(a) * sin(b) - sin(a) * cos(b) * cos(d) AS x FROM q)
SELECT qso_id, callsign, CASE WHEN sqrt(x * x + y * y) > radians(0.000001)
                              THEN round(degrees(atan2(y, x)) + CASE WHEN y < 0 THEN 360 ELSE 0 END, 4) % 360 END AS heading
FROM v
"""
