"""Sensor feed statistics: line parsing, quality gate, moments, correlations and distribution tests.

A sensor line is whitespace-separated numbers, one per channel.  Parsing is
done with JVM string functions; a token counts as a number when it matches
a plain decimal pattern (optional sign, digits with an optional fraction,
optional exponent), which excludes ``NaN``, ``Infinity`` and ``n/a``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, KolmogorovSmirnovTest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import store_figures
from tablework.sources.tables import read_table

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
CHANNELS = 3


def line_tokens(line: Column) -> Column:
    """The runs of non-white-space characters of a line (an empty or blank line has none)."""
    return F.filter(F.split(line, r"\s+"), lambda t: t != "")


def _number(tok: Column) -> Column:
    return F.when(tok.rlike(NUMBER_PATTERN), tok.try_cast("double"))


def with_channels(readings: DataFrame, n: int = CHANNELS) -> DataFrame:
    """Keep lines whose first ``n`` tokens are finite numbers and add ``c1..cn``.

    The line is split once into an array of parsed numbers; the filter and
    the channel columns both read that array.
    """
    head = F.transform(F.slice(line_tokens(F.col("line")), 1, n), _number)
    staged = readings.withColumn("_nums", head)
    finite = F.forall("_nums", lambda x: x.isNotNull() & (F.abs(x) != float("inf")))
    kept = staged.where((F.size("_nums") == n) & finite)
    return kept.select(*readings.columns, *[F.col("_nums")[i].alias(f"c{i + 1}") for i in range(n)])


def good_line(line: Column, min_tokens: int = 3) -> Column:
    """At least ``min_tokens`` tokens, all of them finite decimal numbers."""
    toks = line_tokens(line)
    return (F.size(toks) >= min_tokens) & F.forall(toks, lambda t: t.rlike(NUMBER_PATTERN))


def sensor_quality_gate(spark: SparkSession, folder: str, max_ratio: float = 0.1) -> DataFrame:
    """First-channel sums per device, published only if bad lines < max_ratio x good lines."""
    r = read_table(spark, folder, "sensor_readings").select("device_id", "line")
    flagged = r.withColumn("_good", good_line(F.col("line")))
    counts = flagged.agg(F.count_if("_good").alias("good"), F.count_if(~F.col("_good")).alias("bad")).first()
    store_figures(spark, "sensor-quality", counts.asDict())
    good = flagged.where("_good").select("device_id", F.get(line_tokens(F.col("line")), 0).cast("double").alias("v"))
    result = good.groupBy("device_id").agg(F.count("*").alias("readings"), F.sum("v").alias("channel1_sum"))
    passes = counts["good"] > 0 and counts["bad"] < max_ratio * counts["good"]
    return result if passes else result.limit(0)


_SQL_TOKENS = "string_split(trim(regexp_replace(line, '\\s+', ' ', 'g')), ' ')"
_SQL_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

SENSOR_QUALITY_GATE_SQL = f"""
WITH t AS (SELECT device_id, CASE WHEN trim(regexp_replace(line, '\\s+', ' ', 'g')) = '' THEN []
                                  ELSE {_SQL_TOKENS} END AS toks FROM sensor_readings),
     g AS (SELECT device_id, toks, len(toks) >= 3
                  AND len(list_filter(toks, lambda x: NOT regexp_matches(x, {_SQL_NUM}))) = 0 AS good FROM t),
     c AS (SELECT COUNT(*) FILTER (WHERE good) AS ng, COUNT(*) FILTER (WHERE NOT good) AS nb FROM g)
SELECT device_id, COUNT(*) AS readings, SUM(CAST(toks[1] AS DOUBLE)) AS channel1_sum
FROM g, c WHERE good AND c.ng > 0 AND c.nb < 0.1 * c.ng GROUP BY device_id
"""

USABLE_SENSOR_SQL = f"""
WITH t AS (SELECT reading_id, read_at, CASE WHEN trim(regexp_replace(line, '\\s+', ' ', 'g')) = '' THEN []
                                   ELSE {_SQL_TOKENS} END AS toks FROM sensor_readings)
SELECT reading_id, read_at, CAST(toks[1] AS DOUBLE) AS c1, CAST(toks[2] AS DOUBLE) AS c2, CAST(toks[3] AS DOUBLE) AS c3
FROM t WHERE len(toks) >= 3 AND regexp_matches(toks[1], {_SQL_NUM}) AND regexp_matches(toks[2], {_SQL_NUM})
  AND regexp_matches(toks[3], {_SQL_NUM})
"""


def usable_channels(spark: SparkSession, folder: str) -> DataFrame:
    return with_channels(read_table(spark, folder, "sensor_readings").select("reading_id", "line"))


def sensor_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, extremes, variances, deviations, skewness and excess kurtosis per channel."""
    u = usable_channels(spark, folder)
    long = u.select(F.explode(F.array(*[F.struct(F.lit(i + 1).alias("channel"), F.col(f"c{i + 1}").alias("x"))
                                        for i in range(CHANNELS)])).alias("s")).select("s.channel", "s.x")
    x = F.col("x")
    return long.groupBy("channel").agg(
        F.count("*").alias("count"), F.avg(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.var_pop(x).alias("var_pop"), F.var_samp(x).alias("var_samp"), F.stddev_pop(x).alias("stddev_pop"),
        F.stddev_samp(x).alias("stddev_samp"),
        F.when(F.var_pop(x) > 0, F.skewness(x)).alias("skewness"),
        F.when(F.var_pop(x) > 0, F.kurtosis(x)).alias("kurtosis"))


SENSOR_CHANNEL_SUMMARY_SQL = f"""
WITH u AS ({USABLE_SENSOR_SQL}),
     l AS (SELECT 1 AS channel, c1 AS x FROM u UNION ALL SELECT 2, c2 FROM u UNION ALL SELECT 3, c3 FROM u),
     m AS (SELECT channel, AVG(x) AS mean FROM l GROUP BY channel)
SELECT l.channel, COUNT(*) AS count, AVG(x) AS mean, MIN(x) AS min, MAX(x) AS max,
       VAR_POP(x) AS var_pop, VAR_SAMP(x) AS var_samp, STDDEV_POP(x) AS stddev_pop, STDDEV_SAMP(x) AS stddev_samp,
       CASE WHEN VAR_POP(x) > 0 THEN AVG(power(x - m.mean, 3)) / power(VAR_POP(x), 1.5) END AS skewness,
       CASE WHEN VAR_POP(x) > 0 THEN AVG(power(x - m.mean, 4)) / power(VAR_POP(x), 2) - 3 END AS kurtosis
FROM l JOIN m ON l.channel = m.channel GROUP BY l.channel
"""


def sensor_channel_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Covariances, Pearson and Spearman correlation of each pair of the first three channels.

    Pearson and covariances are plain aggregates; Spearman comes from
    Spark's ``Correlation`` (average ranks for ties), computed on the cluster.
    """
    u = usable_channels(spark, folder).select("c1", "c2", "c3")
    pairs = [(1, 2), (1, 3), (2, 3)]
    aggs = []
    for a, b in pairs:
        ca, cb = F.col(f"c{a}"), F.col(f"c{b}")
        aggs += [F.covar_pop(ca, cb).alias(f"cp{a}{b}"), F.covar_samp(ca, cb).alias(f"cs{a}{b}"),
                 F.corr(ca, cb).alias(f"r{a}{b}"), F.stddev_pop(ca).alias(f"sa{a}{b}"),
                 F.stddev_pop(cb).alias(f"sb{a}{b}")]
    stats = u.agg(*aggs).first()
    vec = VectorAssembler(inputCols=["c1", "c2", "c3"], outputCol="v").transform(u).select("v")
    spear = Correlation.corr(vec, "v", "spearman").first()[0].toArray()
    rows = []
    for a, b in pairs:
        constant = not stats[f"sa{a}{b}"] or not stats[f"sb{a}{b}"]
        rho = None if constant or math.isnan(spear[a - 1][b - 1]) else float(spear[a - 1][b - 1])
        rows.append((a, b, stats[f"cp{a}{b}"], stats[f"cs{a}{b}"],
                     None if constant else stats[f"r{a}{b}"], rho))
    return spark.createDataFrame(rows, "channel_a int, channel_b int, covar_pop double, covar_samp double, "
                                       "pearson double, spearman double")


SENSOR_CHANNEL_CORRELATION_SQL = f"""
WITH u AS ({USABLE_SENSOR_SQL}),
     r AS (SELECT c1, c2, c3, rank() OVER (ORDER BY c1) + (COUNT(*) OVER (PARTITION BY c1) - 1) / 2.0 AS r1,
                  rank() OVER (ORDER BY c2) + (COUNT(*) OVER (PARTITION BY c2) - 1) / 2.0 AS r2,
                  rank() OVER (ORDER BY c3) + (COUNT(*) OVER (PARTITION BY c3) - 1) / 2.0 AS r3 FROM u)
SELECT 1 AS channel_a, 2 AS channel_b, COVAR_POP(c1, c2) AS covar_pop, COVAR_SAMP(c1, c2) AS covar_samp,
       CORR(c1, c2) AS pearson, CORR(r1, r2) AS spearman FROM r
UNION ALL SELECT 1, 3, COVAR_POP(c1, c3), COVAR_SAMP(c1, c3), CORR(c1, c3), CORR(r1, r3) FROM r
UNION ALL SELECT 2, 3, COVAR_POP(c2, c3), COVAR_SAMP(c2, c3), CORR(c2, c3), CORR(r2, r3) FROM r
"""


def kolmogorov_tail(x: float, terms: int = 100) -> float:
    """Asymptotic Kolmogorov distribution upper tail P(K > x) = 2 sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    if x <= 0:
        return 1.0
    total = 0.0
    for k in range(1, terms + 1):
        term = math.exp(-2.0 * k * k * x * x)
        total += term if k % 2 else -term
        if term < 1e-17:
            break
    return min(max(2.0 * total, 0.0), 1.0)


def sensor_ks_test(spark: SparkSession, folder: str, mean: float = 20.0, sd: float = 2.0) -> DataFrame:
    """One-sample KS statistic of channel 1 against N(mean, sd) and its asymptotic p-value.

    The statistic comes from Spark's distributed ``KolmogorovSmirnovTest``.
    """
    u = usable_channels(spark, folder).select(F.col("c1").alias("x"))
    n = u.count()
    d = KolmogorovSmirnovTest.test(u, "x", "norm", mean, sd).first().statistic
    return spark.createDataFrame([(float(d), kolmogorov_tail(math.sqrt(n) * d))], "statistic double, p_value double")


DENSITY_POINTS = [14.0, 17.0, 20.0, 23.0, 26.0]


def sensor_density(spark: SparkSession, folder: str, points=DENSITY_POINTS, bandwidth: float = 0.5) -> DataFrame:
    """Gaussian kernel density of channel 1 at fixed points, all points in one aggregation pass."""
    v = usable_channels(spark, folder).select(F.col("c1").alias("v"))
    norm = 1.0 / (math.sqrt(2 * math.pi) * bandwidth)
    aggs = [F.avg(F.exp(-0.5 * F.pow((F.lit(p) - F.col("v")) / bandwidth, 2)) * norm).alias(f"d{i}")
            for i, p in enumerate(points)]
    row = v.agg(*aggs)
    return row.select(F.explode(F.array(*[F.struct(F.lit(p).alias("point"), F.col(f"d{i}").alias("density"))
                                          for i, p in enumerate(points)])).alias("s")).select("s.point", "s.density")


SENSOR_DENSITY_SQL = f"""
WITH u AS ({USABLE_SENSOR_SQL}), p AS (SELECT unnest([14.0, 17.0, 20.0, 23.0, 26.0]) AS point)
SELECT CAST(point AS DOUBLE) AS point,
       AVG(exp(-0.5 * power((point - c1) / 0.5, 2)) / (sqrt(2 * pi()) * 0.5)) AS density
FROM p, u GROUP BY point
"""


def file_number_averages(files: DataFrame, key_pattern: str) -> DataFrame:
    """Per whole file: count and mean of its tokens that are finite decimal numbers.

    ``files`` is ``(path, content)``; ``key_pattern`` is a regular expression
    whose first group extracts the file's key from its path.
    """
    toks = files.select(F.regexp_extract("path", key_pattern, 1).alias("key"),
                        F.explode(F.split(F.trim(F.regexp_replace("content", r"\s+", " ")), " ")).alias("t"))
    nums = toks.select("key", _number(F.col("t")).alias("x"))
    finite = F.col("x").isNotNull() & (F.abs(F.col("x")) != float("inf"))
    return toks.select("key").distinct().join(
        nums.where(finite).groupBy("key").agg(F.count("*").alias("numbers"), F.avg("x").alias("average")),
        "key", "left").select("key", F.coalesce("numbers", F.lit(0)).alias("numbers"), "average")
