"""Charge analytics: per-SIM histories, calendars, roll-ups, statistics and samples.

Every job reads only the columns it needs from ``charges`` and keeps one row
per ``charge_id`` (re-deliveries are identical copies).  Statistics that
need a global figure (mean, bounds, cut points) compute it as one bounded
aggregate row and fold it into the plan as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.ordered import previous_in_order, top_k_per_key, trailing_sums
from tablework.operators.relational import consecutive_index, hash_unit, ntz_micros, one_per_key
from tablework.sources.tables import read_table


def distinct_charges(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """One row per charge_id with the requested columns (the scan reads only those)."""
    base = read_table(spark, folder, "charges").select("charge_id", *cols)
    return one_per_key(base, ["charge_id"])


def sim_latest_charges(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` newest charges of every SIM, newest first (ties: larger charge_id first)."""
    d = distinct_charges(spark, folder, "imsi", "charged_at", "amount").where(F.col("imsi").isNotNull())
    order = [F.col("charged_at").desc(), F.col("charge_id").desc()]
    top = top_k_per_key(d, "imsi", order, n, salt=F.abs(F.xxhash64("charge_id")) % 64)
    return top.select("imsi", F.col("rank").cast("int"), "charge_id", "charged_at", "amount")


SIM_LATEST_CHARGES_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, charged_at, amount FROM charges WHERE imsi IS NOT NULL)
SELECT imsi, CAST(r AS INTEGER) AS rank, charge_id, charged_at, amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY imsi ORDER BY charged_at DESC, charge_id DESC) AS r FROM c)
WHERE r <= 10
"""


def sim_charge_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time since the same SIM's previous charge, ordered by (charged_at, charge_id)."""
    d = distinct_charges(spark, folder, "imsi", "charged_at").where(F.col("imsi").isNotNull())
    prev = previous_in_order(d, "imsi", ["charged_at", "charge_id"], "charged_at", "prev_charged_at",
                             bucket=F.to_date("charged_at"))
    gap = (ntz_micros("charged_at") - ntz_micros("prev_charged_at")).cast("double") / 1e6
    return prev.select("charge_id", "imsi", "charged_at", "prev_charged_at", gap.alias("gap_seconds"))


SIM_CHARGE_GAPS_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, charged_at FROM charges WHERE imsi IS NOT NULL)
SELECT charge_id, imsi, charged_at, prev AS prev_charged_at,
       CAST(epoch_us(charged_at) - epoch_us(prev) AS DOUBLE) / 1e6 AS gap_seconds
FROM (SELECT *, LAG(charged_at) OVER (PARTITION BY imsi ORDER BY charged_at, charge_id) AS prev FROM c)
"""


def sim_rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing spend and charge count of the SIM at every charge (both ends inclusive)."""
    d = distinct_charges(spark, folder, "imsi", "charged_at", "amount").where(F.col("imsi").isNotNull())
    sums = trailing_sums(d, "imsi", "charge_id", "charged_at", "amount", "7 DAYS", F.to_date)
    return sums.select("charge_id", "imsi", "charged_at",
                       F.when(F.col("_nonnull") > 0, F.col("_sum")).cast("bigint").alias("spend_7d"),
                       F.col("_rows").cast("bigint").alias("charges_7d"))


SIM_ROLLING_SPEND_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, charged_at, amount FROM charges WHERE imsi IS NOT NULL)
SELECT charge_id, imsi, charged_at,
  CAST(SUM(amount) OVER w AS BIGINT) AS spend_7d, CAST(COUNT(*) OVER w AS BIGINT) AS charges_7d
FROM c WINDOW w AS (PARTITION BY imsi ORDER BY charged_at
                    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
"""


def month_item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts by (month, item) with month subtotals and a grand total; ``level`` marks each."""
    d = distinct_charges(spark, folder, "item", "amount", "charged_at").withColumn(
        "month", F.trunc(F.to_date("charged_at"), "month"))
    r = d.rollup("month", "item").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("charges"),
        (F.grouping("month") + F.grouping("item")).alias("level"))
    return r.select("month", "item", F.col("level").cast("int"),
                    F.col("amount").cast("bigint"), F.col("charges").cast("bigint"))


MONTH_ITEM_ROLLUP_SQL = """
WITH c AS (SELECT DISTINCT charge_id, item, amount, CAST(date_trunc('month', charged_at) AS DATE) AS month
           FROM charges)
SELECT month, item, CAST(GROUPING(month) + GROUPING(item) AS INTEGER) AS level,
       CAST(SUM(amount) AS BIGINT) AS amount, CAST(COUNT(*) AS BIGINT) AS charges
FROM c GROUP BY ROLLUP (month, item)
"""


PIVOT_MONTHS = ["2026-01", "2026-02", "2026-03"]


def item_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item, monthly amount sums as columns (null where the month has none)."""
    d = distinct_charges(spark, folder, "item", "amount", "charged_at").withColumn(
        "month", F.date_format("charged_at", "yyyy-MM"))
    p = d.groupBy("item").pivot("month", PIVOT_MONTHS).agg(F.sum("amount"))
    return p.select("item", *[F.col(m).cast("bigint").alias("m" + m.replace("-", "_")) for m in PIVOT_MONTHS])


ITEM_MONTH_PIVOT_SQL = """
WITH c AS (SELECT DISTINCT charge_id, item, amount, strftime(charged_at, '%Y-%m') AS m FROM charges)
SELECT item,
  CAST(SUM(amount) FILTER (WHERE m = '2026-01') AS BIGINT) AS m2026_01,
  CAST(SUM(amount) FILTER (WHERE m = '2026-02') AS BIGINT) AS m2026_02,
  CAST(SUM(amount) FILTER (WHERE m = '2026-03') AS BIGINT) AS m2026_03
FROM c GROUP BY item
"""


def charge_day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Daily charge counts and amounts for every day between the first and last charge date.

    The calendar spine is generated from the date bounds (one row per day),
    so its size depends on the span of dates, not on the number of charges.
    """
    d = distinct_charges(spark, folder, "amount", "charged_at").withColumn("day", F.to_date("charged_at"))
    daily = d.groupBy("day").agg(F.count("*").alias("charges"),
                                 F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    bounds = d.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (spine.join(daily, "day", "left")
            .select("day", F.coalesce("charges", F.lit(0)).cast("bigint").alias("charges"),
                    F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount")))


CHARGE_DAY_CALENDAR_SQL = """
WITH c AS (SELECT DISTINCT charge_id, amount, CAST(charged_at AS DATE) AS day FROM charges),
     daily AS (SELECT day, COUNT(*) AS charges, COALESCE(SUM(amount), 0) AS amount FROM c GROUP BY day),
     spine AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT s.day, CAST(COALESCE(d.charges, 0) AS BIGINT) AS charges, CAST(COALESCE(d.amount, 0) AS BIGINT) AS amount
FROM spine s LEFT JOIN daily d ON s.day = d.day
"""


def weekday_count(spark: SparkSession, folder: str) -> DataFrame:
    """Charges per weekday, 1 = Sunday .. 7 = Saturday."""
    d = distinct_charges(spark, folder, "charged_at")
    return (d.groupBy(F.dayofweek("charged_at").alias("weekday"))
            .agg(F.count("*").alias("charges")))


WEEKDAY_COUNT_SQL = """
SELECT CAST(dayofweek(charged_at) + 1 AS INTEGER) AS weekday, COUNT(*) AS charges
FROM (SELECT DISTINCT charge_id, charged_at FROM charges) GROUP BY 1
"""


def remove_outliers(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Charges whose amount is strictly within ``k`` population standard deviations of the mean.

    The mean and deviation are one aggregate row, read back and applied as
    literals; a zero deviation keeps every row.
    """
    d = distinct_charges(spark, folder, "amount").where(F.col("amount").isNotNull())
    return filter_within_sigma(d, "amount", k).select("charge_id", "amount")


def filter_within_sigma(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Rows with ``abs(col - mean) < k * stddev_pop``; all rows when the deviation is 0."""
    stats = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    if stats["m"] is None:
        return df
    if stats["s"] == 0:
        return df
    return df.where(F.abs(F.col(col) - F.lit(stats["m"])) < F.lit(k * stats["s"]))


REMOVE_OUTLIERS_SQL = """
WITH c AS (SELECT DISTINCT charge_id, amount FROM charges WHERE amount IS NOT NULL),
     s AS (SELECT AVG(amount) AS m, STDDEV_POP(amount) AS sd FROM c)
SELECT charge_id, amount FROM c, s WHERE s.sd = 0 OR ABS(amount - s.m) < 3 * s.sd
"""


def charge_amount_histogram(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Equal-width buckets between the minimum and maximum amount, empty buckets included.

    Bucket numbers use exact integer arithmetic ``(x - m) * n div (M - m)``
    with the maximum clamped into the last bucket.
    """
    d = distinct_charges(spark, folder, "amount").where(F.col("amount").isNotNull())
    b = d.agg(F.min("amount").alias("m"), F.max("amount").alias("M")).first()
    if b["m"] is None:
        return spark.createDataFrame([], "bucket int, lower double, upper double, count bigint")
    m, M = b["m"], b["M"]
    if m == M:
        n = d.count()
        return spark.createDataFrame([(0, float(m), float(m), n)], "bucket int, lower double, upper double, count bigint")
    idx = F.least(F.expr(f"(cast(amount as decimal(20,0)) - {m}) * {buckets} div {M - m}"), F.lit(buckets - 1)).cast("int")
    counts = d.groupBy(idx.alias("bucket")).count()
    width = (M - m) / buckets
    spine = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (spine.join(counts, "bucket", "left")
            .select("bucket", (F.lit(float(m)) + F.col("bucket") * F.lit(width)).alias("lower"),
                    (F.lit(float(m)) + (F.col("bucket") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


CHARGE_AMOUNT_HISTOGRAM_SQL = """
WITH c AS (SELECT DISTINCT charge_id, amount FROM charges WHERE amount IS NOT NULL),
     b AS (SELECT MIN(amount) AS m, MAX(amount) AS mx FROM c),
     k AS (SELECT LEAST(CAST(floor(CAST(amount - m AS HUGEINT) * 10 / (mx - m)) AS INTEGER), 9) AS bucket
           FROM c, b),
     s AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(10))
SELECT s.bucket, m + s.bucket * (mx - m) / 10.0 AS lower, m + (s.bucket + 1) * (mx - m) / 10.0 AS upper,
       CAST(COUNT(k.bucket) AS BIGINT) AS count
FROM s CROSS JOIN b LEFT JOIN k ON s.bucket = k.bucket GROUP BY s.bucket, m, mx
"""


QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def charge_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles with rank error at most 1/10000 of the count (GK sketch)."""
    d = distinct_charges(spark, folder, "amount").where(F.col("amount").isNotNull())
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    q = d.agg(F.percentile_approx("amount", probs, 10000).alias("q"))
    return q.select(F.explode(F.arrays_zip(probs.alias("probability"), F.col("q").alias("amount"))).alias("z")
                    ).select(F.col("z.probability").alias("probability"), F.col("z.amount").cast("bigint").alias("amount"))


def daily_unique_sims_approx(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct SIMs charged per day."""
    c = read_table(spark, folder, "charges").select("imsi", "charged_at").where(F.col("imsi").isNotNull())
    return (c.groupBy(F.to_date("charged_at").alias("day"))
            .agg(F.approx_count_distinct("imsi", rsd).cast("bigint").alias("sims")))


CERTAIN_AMOUNT = 10_000


def estimate_totals(df: DataFrame, id_col: str, value: str, fraction: float, seed: str = "estimate", certain: Column | None = None):
    """Count, sum and mean of ``value`` from a repeatable sample, with 95 % normal bounds.

    Rows for which ``certain`` is true are all held and stand for themselves.  Each other row is sampled with
    probability ``fraction``, decided by a hash of its id.  Totals use the Horvitz-Thompson estimator with its
    unbiased variance estimate; the mean is the quotient of both, its error taken from the residuals.
    Returns a list of ``(measure, estimate, low, high)``.
    """
    held = certain if certain is not None else F.lit(False)
    a = F.col(value).cast("double")
    r = df.where(held | (hash_unit(id_col, seed=seed) < fraction)).agg(
        F.count_if(held).alias("nc"), F.sum(F.when(held, a)).alias("sc"), F.count_if(~held).alias("n"),
        F.sum(F.when(~held, a)).alias("sy"), F.sum(F.when(~held, a * a)).alias("syy")).first()
    n, sy, syy = r["n"], r["sy"] or 0.0, r["syy"] or 0.0
    z, scale = 1.959963984540054, (1 - fraction) / (fraction * fraction)
    count, total = r["nc"] + n / fraction, (r["sc"] or 0.0) + sy / fraction
    mean = total / count if count else float("nan")
    residuals = max(syy - 2 * mean * sy + n * mean * mean, 0.0) if count else 0.0
    return [(name, estimate, estimate - z * error, estimate + z * error) for name, estimate, error in (
        ("count", count, math.sqrt(n * scale)), ("sum", total, math.sqrt(syy * scale)),
        ("mean", mean, math.sqrt(residuals * scale) / count if count else float("nan")))]


def charge_total_estimate(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Charge count, amount sum and mean from all large charges and a ten percent sample of the others."""
    d = distinct_charges(spark, folder, "amount").where(F.col("amount").isNotNull())
    large = (F.col("amount") >= CERTAIN_AMOUNT) | (F.col("amount") <= -CERTAIN_AMOUNT)
    rows = estimate_totals(d, "charge_id", "amount", fraction, certain=large)
    return spark.createDataFrame(rows, "measure string, estimate double, low double, high double")


STRATUM_FRACTIONS = {"DATA": 0.01, "VOICE": 0.02, "SMS": 0.05, "ROAMING": 0.5, "VAS": 0.1, "MMS": 0.1}


def sample_exact_by_stratum(df: DataFrame, stratum: str, id_col: str, fractions: dict[str, float],
                            seed: str = "stratified") -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (half up) of every stratum, chosen by a hash order.

    Rows are globally numbered in (stratum, hash, id) order through range
    partitioning, so a large stratum is spread over many tasks; the rank in
    a stratum is its global number minus the stratum's first number.
    """
    keyed = df.where(F.col(stratum).isin(list(fractions))).withColumn("_u", hash_unit(id_col, seed=seed))
    numbered = consecutive_index(keyed, [stratum, "_u", id_col], "_idx")
    frac = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
    starts = numbered.groupBy(stratum).agg(F.min("_idx").alias("_start"), F.count("*").alias("_n"))
    quota = starts.select(stratum, "_start",
                          F.floor(F.col("_n") * frac[F.col(stratum)] + F.lit(0.5)).alias("_k"))
    return (numbered.join(F.broadcast(quota), stratum)
            .where(F.col("_idx") - F.col("_start") < F.col("_k"))
            .drop("_u", "_idx", "_start", "_k"))


def charges_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-size sample of charges per item with a fixed fraction per item."""
    d = distinct_charges(spark, folder, "item", "amount")
    return sample_exact_by_stratum(d, "item", "charge_id", STRATUM_FRACTIONS).select("charge_id", "item", "amount")


def charges_split(spark: SparkSession, folder: str, test_share: float = 0.2) -> DataFrame:
    """Repeatable train/test assignment of every charge from a hash of its id."""
    d = distinct_charges(spark, folder)
    return d.select("charge_id", F.when(hash_unit("charge_id", seed="split") < test_share, "test")
                    .otherwise("train").alias("split"))


def charges_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive 0-based numbers in arrival order (loaded_at, then charge_id)."""
    d = distinct_charges(spark, folder, "loaded_at")
    return consecutive_index(d, ["loaded_at", "charge_id"], "row_index").select("charge_id", "row_index")


CHARGES_ROW_INDEX_SQL = """
SELECT charge_id, CAST(ROW_NUMBER() OVER (ORDER BY loaded_at, charge_id) - 1 AS BIGINT) AS row_index
FROM (SELECT DISTINCT charge_id, loaded_at FROM charges)
"""


FIXED_EDGES = [0, 100, 1000, 10000]


def exact_quantile_values(df: DataFrame, col: str, probs: list[float]) -> list:
    """Exact quantiles: the smallest value with at least share ``p`` of values at or below it.

    Values are numbered in sorted order by range partitioning; only the
    values at the wanted ranks reach the driver.
    """
    n = df.count()
    if n == 0:
        return [None] * len(probs)
    ranks = [max(math.ceil(p * n), 1) - 1 for p in probs]
    numbered = consecutive_index(df.select(col), [col], "_rank")
    got = {r["_rank"]: r[col] for r in numbered.where(F.col("_rank").isin(ranks)).collect()}
    return [got[r] for r in ranks]


def charge_amount_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-edge bucket and exact quartile of every distinct charge amount."""
    d = distinct_charges(spark, folder, "amount").where(F.col("amount").isNotNull())
    cuts = exact_quantile_values(d, "amount", [0.25, 0.5, 0.75])
    fixed = sum((F.col("amount") >= F.lit(e)).cast("int") for e in FIXED_EDGES)
    quart = sum((F.col("amount") >= F.lit(c)).cast("int") for c in cuts)
    return d.select("charge_id", fixed.alias("fixed_bucket"), quart.alias("quartile"))


CHARGE_AMOUNT_BINS_SQL = """
WITH c AS (SELECT DISTINCT charge_id, amount FROM charges WHERE amount IS NOT NULL),
     r AS (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount) AS rn, COUNT(*) OVER () AS n FROM c),
     q AS (SELECT MAX(amount) FILTER (WHERE rn = GREATEST(CEIL(0.25 * n), 1)) AS q1,
                  MAX(amount) FILTER (WHERE rn = GREATEST(CEIL(0.5 * n), 1)) AS q2,
                  MAX(amount) FILTER (WHERE rn = GREATEST(CEIL(0.75 * n), 1)) AS q3 FROM r)
SELECT charge_id,
  CAST((amount >= 0)::INT + (amount >= 100)::INT + (amount >= 1000)::INT + (amount >= 10000)::INT AS INTEGER)
    AS fixed_bucket,
  CAST((amount >= q1)::INT + (amount >= q2)::INT + (amount >= q3)::INT AS INTEGER) AS quartile
FROM c, q
"""


def item_average_custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Average amount per item through a mergeable (sum, count) aggregate of our own.

    Partial states are built per partition and merged per item, so the
    result does not depend on how rows are split into partitions.
    """
    from tablework.operators.aggregate import mergeable_aggregate, sum_count_average

    d = distinct_charges(spark, folder, "item", "amount").where(F.col("amount").isNotNull())
    return mergeable_aggregate(d.select("item", "amount"), ["item"], "amount", sum_count_average)


ITEM_AVERAGE_CUSTOM_AGGREGATE_SQL = """
SELECT item, CAST(SUM(amount) AS BIGINT) AS total, CAST(COUNT(*) AS BIGINT) AS n,
       SUM(amount) / COUNT(*) AS average
FROM (SELECT DISTINCT charge_id, item, amount FROM charges WHERE amount IS NOT NULL) GROUP BY item
"""


def charge_item_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts and counts for every combination of item and month, with all subtotals (a cube)."""
    d = distinct_charges(spark, folder, "item", "amount", "charged_at").withColumn(
        "month", F.trunc(F.to_date("charged_at"), "month"))
    c = d.cube("month", "item").agg(F.sum("amount").alias("amount"), F.count("*").alias("charges"),
                                    F.grouping_id().alias("grouping"))
    return c.select("month", "item", F.col("grouping").cast("int"), F.col("amount").cast("bigint"),
                    F.col("charges").cast("bigint"))


CHARGE_ITEM_CUBE_SQL = """
WITH c AS (SELECT DISTINCT charge_id, item, amount, CAST(date_trunc('month', charged_at) AS DATE) AS month
           FROM charges)
SELECT month, item, CAST(GROUPING(month, item) AS INTEGER) AS grouping, CAST(SUM(amount) AS BIGINT) AS amount,
       CAST(COUNT(*) AS BIGINT) AS charges FROM c GROUP BY CUBE (month, item)
"""


def arrival_usage_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The i-th charge by arrival beside the i-th charge by usage time: a positional join of two orders."""
    d = distinct_charges(spark, folder, "charged_at", "loaded_at")
    by_arrival = consecutive_index(d, ["loaded_at", "charge_id"], "position").select(
        "position", F.col("charge_id").alias("arrived_charge_id"))
    by_usage = consecutive_index(d, ["charged_at", "charge_id"], "position").select(
        "position", F.col("charge_id").alias("used_charge_id"))
    return by_arrival.join(by_usage, "position")


ARRIVAL_USAGE_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT charge_id, charged_at, loaded_at FROM charges),
     a AS (SELECT ROW_NUMBER() OVER (ORDER BY loaded_at, charge_id) - 1 AS position, charge_id FROM c),
     u AS (SELECT ROW_NUMBER() OVER (ORDER BY charged_at, charge_id) - 1 AS position, charge_id FROM c)
SELECT a.position, a.charge_id AS arrived_charge_id, u.charge_id AS used_charge_id FROM a JOIN u USING (position)
"""


def poisson_one(u: "F.Column", terms: int = 16) -> "F.Column":
    """A Poisson(1) draw from a uniform column by inverse CDF: the number of cumulative
    probabilities below ``u``."""
    cdf, p = [], math.exp(-1.0)
    total = 0.0
    for k in range(terms):
        total += p
        cdf.append(total)
        p /= k + 1
    return sum((u > F.lit(c)).cast("int") for c in cdf)


def charge_mean_bootstrap(spark: SparkSession, folder: str, replicates: int = 50, seed: int = 7) -> DataFrame:
    """Poisson-bootstrap replicates of the mean charge amount, all computed in one pass.

    Each replicate weights every charge by an independent Poisson(1) draw
    from a seeded ``rand`` column, which approximates resampling with
    replacement without moving any row; replicate b's mean is
    sum(w * amount) / sum(w).  Draws repeat for the same input partitioning.
    """
    d = distinct_charges(spark, folder, "amount").where(F.col("amount").isNotNull())
    # One row per (charge, replicate); each draws its own Poisson(1) weight from a seeded uniform.
    draws = d.select("amount", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    weighted = draws.withColumn("u", F.rand(seed)).withColumn("w", poisson_one(F.col("u"), terms=10))
    per = weighted.groupBy("replicate").agg(F.sum(F.col("w") * F.col("amount")).alias("s"), F.sum("w").alias("n"))
    rows = [(r["replicate"], (r["s"] / r["n"]) if r["n"] else None) for r in per.collect()]
    return spark.createDataFrame(rows, "replicate int, mean double")


def charge_audit_sample(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Exactly ``size`` charges, or all if there are fewer, each with the same chance.

    These are the charges whose ids have the smallest hashes, so the order of the table doesn't matter.  Each task sends on its own
    ``size`` smallest; the ids found pick their rows from the table.
    """
    source = read_table(spark, folder, "charges").select("charge_id", "imsi", "item", "amount", "charged_at")
    drawn = source.select("charge_id").distinct().orderBy(hash_unit("charge_id", seed="audit"), "charge_id").limit(size)
    return one_per_key(source.join(F.broadcast(drawn), "charge_id", "left_semi"), ["charge_id"])


def chi_square_tail(statistic: Column, half_freedom: int) -> Column:
    """Chance of a chi-square value above ``statistic`` with ``2 * half_freedom`` degrees of freedom."""
    half = statistic / 2
    terms = [half ** k / math.factorial(k) for k in range(half_freedom)]
    return F.exp(-half) * sum(terms[1:], F.lit(terms[0]) if half_freedom == 1 else terms[0])


def charge_first_digit_test(spark: SparkSession, folder: str) -> DataFrame:
    """First digits of charge amounts against Benford's law, with a chi-square test."""
    amounts = distinct_charges(spark, folder, "amount").where("amount <> 0")
    digit = F.left(F.ltrim(F.col("amount").cast("string"), F.lit("-")), F.lit(1)).cast("int")
    found = amounts.groupBy(digit.alias("digit")).agg(F.count("*").alias("observed"))
    # Nine rows.
    everything = Window.partitionBy()
    law = spark.range(1, 10).select(F.col("id").cast("int").alias("digit")).join(found, "digit", "left").select(
        "digit", F.coalesce("observed", F.lit(0)).alias("observed"),
        (F.sum("observed").over(everything) * F.log10(1 + 1 / F.col("digit"))).alias("expected"))
    tested = law.withColumn("statistic", F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected")).over(everything))
    return tested.where("expected > 0").withColumn("p_value", F.round(chi_square_tail(F.col("statistic"), 4), 6))


CHARGE_FIRST_DIGIT_TEST_SQL = """
WITH a AS (SELECT DISTINCT charge_id, amount FROM charges WHERE amount <> 0),
     f AS (SELECT CAST(left(ltrim(CAST(amount AS VARCHAR), '-'), 1) AS INTEGER) AS digit FROM a),
     e AS (SELECT CAST(d AS INTEGER) AS digit, (SELECT COUNT(*) FROM f WHERE f.digit = d) AS observed,
                  (SELECT COUNT(*) FROM f) * log10(1 + 1 / d) AS expected FROM range(1, 10) r(d)),
     s AS (SELECT *, SUM((observed - expected) * (observed - expected) / expected) OVER () AS statistic FROM e WHERE expected > 0)
SELECT *, round(exp(-statistic / 2) * (1 + statistic / 2 + statistic ** 2 / 8 + statistic ** 3 / 48), 6) AS p_value FROM s
"""
