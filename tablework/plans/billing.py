"""SIM billing: charges rolled up per SIM and per operator, and register checks.

The input is the rated-charge feed (``charges``) and the SIM register
(``subscribers``).  Charges can be delivered twice (identical copies with the
same ``charge_id``), so every job first keeps one row per ``charge_id``.
Aggregation always happens before a join: per-SIM totals are joined to the
register, never raw charges, so a SIM that carries a large share of the
traffic costs one partial row per map task instead of a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.ordered import latest_before
from tablework.operators.relational import latest_per_key, ntz_micros, one_per_key, remove_matching_rows
from tablework.sources.tables import read_table
from tablework.session import run_folder


def accepted_charges(charges: DataFrame) -> DataFrame:
    """One row per charge with a SIM and an amount (null amounts/SIMs set aside)."""
    usable = charges.where(F.col("imsi").isNotNull() & F.col("amount").isNotNull())
    return one_per_key(usable, ["charge_id"])


def sim_totals(charges: DataFrame) -> DataFrame:
    """``(imsi, total_amount, charges)`` over accepted charges."""
    return (accepted_charges(charges.select("charge_id", "imsi", "amount"))
            .groupBy("imsi")
            .agg(F.sum("amount").alias("total_amount"), F.count("*").alias("charges")))


def operator_pairs(subscribers: DataFrame) -> DataFrame:
    """Distinct ``(imsi, operator_id)`` pairs of the register with a known operator."""
    return (subscribers.where(F.col("operator_id").isNotNull())
            .select("imsi", "operator_id").distinct())


def billing_rollup(charges: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Billed total per operator: SIM totals first, inner join to the register, then per operator.

    A SIM mapped to two operators contributes its whole total to each.
    Output is sorted by ``operator_id``.
    """
    per_sim = sim_totals(charges).select("imsi", "total_amount")
    joined = per_sim.join(operator_pairs(subscribers), "imsi")
    return (joined.groupBy("operator_id")
            .agg(F.sum("total_amount").cast("bigint").alias("total_amount"),
                 F.count("imsi").alias("sims"))
            .orderBy("operator_id"))


def write_billing_report(result: DataFrame, path: str) -> None:
    """Write ``operator_id,total_amount`` text lines in operator order.

    ``orderBy`` range-partitions the output, so the part files read in name
    order are globally sorted without funnelling the data into one task.
    """
    (result.select(F.concat_ws(",", "operator_id", F.col("total_amount").cast("string")).alias("value"),
                   "operator_id")
     .orderBy("operator_id").select("value")
     .write.mode("overwrite").text(path))


def run_billing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The billing job over the tables in ``folder``: compute, store, report.

    The result is materialised once as Parquet in this run's folder; the text
    report and the returned frame both read that copy.
    """
    out = run_folder(spark, "billing")
    result = billing_rollup(read_table(spark, folder, "charges"), read_table(spark, folder, "subscribers"))
    result.write.mode("overwrite").parquet(f"{out}/result")
    stored = spark.read.parquet(f"{out}/result").orderBy("operator_id")
    write_billing_report(stored, f"{out}/report")
    return stored


BILLING_ROLLUP_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, amount FROM charges
           WHERE imsi IS NOT NULL AND amount IS NOT NULL),
     per_sim AS (SELECT imsi, SUM(amount) AS total FROM c GROUP BY imsi),
     s AS (SELECT DISTINCT imsi, operator_id FROM subscribers WHERE operator_id IS NOT NULL)
SELECT s.operator_id, CAST(SUM(p.total) AS BIGINT) AS total_amount, COUNT(DISTINCT p.imsi) AS sims
FROM per_sim p JOIN s ON p.imsi = s.imsi
GROUP BY s.operator_id ORDER BY s.operator_id
"""


def billing_per_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """Total of accepted charges per SIM, including SIMs missing from the register."""
    return sim_totals(read_table(spark, folder, "charges")).select(
        "imsi", F.col("total_amount").cast("bigint").alias("total_amount"), "charges")


BILLING_PER_SUBSCRIBER_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, amount FROM charges
           WHERE imsi IS NOT NULL AND amount IS NOT NULL)
SELECT imsi, CAST(SUM(amount) AS BIGINT) AS total_amount, COUNT(*) AS charges FROM c GROUP BY imsi
"""


def top_spending_sims(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` SIMs with the largest totals, ties by imsi; a top-k report.

    ``orderBy().limit()`` becomes a TakeOrderedAndProject: each task keeps
    its own top ``k`` and only those reach the final merge.
    """
    totals = sim_totals(read_table(spark, folder, "charges"))
    top = totals.orderBy(F.col("total_amount").desc(), F.col("imsi").asc()).limit(k)
    # At most k rows remain, so this window runs on a bounded input.
    w = Window.orderBy(F.col("total_amount").desc(), F.col("imsi").asc())
    return top.select(F.row_number().over(w).alias("rank"), "imsi",
                      F.col("total_amount").cast("bigint").alias("total_amount"))


TOP_SPENDING_SIMS_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, amount FROM charges
           WHERE imsi IS NOT NULL AND amount IS NOT NULL),
     t AS (SELECT imsi, SUM(amount) AS total_amount FROM c GROUP BY imsi)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, imsi) AS INTEGER) AS rank, imsi,
       CAST(total_amount AS BIGINT) AS total_amount
FROM t ORDER BY total_amount DESC, imsi LIMIT 10
"""


def subscriber_current_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Operator of each SIM's most recent activation; smallest operator on a tie."""
    return current_operator(read_table(spark, folder, "subscribers"))


def current_operator(subscribers: DataFrame) -> DataFrame:
    """One row per SIM: the register row with the latest activation."""
    subs = subscribers.where(F.col("operator_id").isNotNull())
    return latest_per_key(subs.select("imsi", "operator_id", "activated_at"), ["imsi"],
                          [-ntz_micros("activated_at"), F.col("operator_id")])


SUBSCRIBER_CURRENT_OPERATOR_SQL = """
SELECT imsi, operator_id, activated_at FROM (
  SELECT imsi, operator_id, activated_at,
         ROW_NUMBER() OVER (PARTITION BY imsi ORDER BY activated_at DESC, operator_id) AS r
  FROM subscribers WHERE operator_id IS NOT NULL) WHERE r = 1
"""


def orphan_charge_rows(charges: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every charges row whose non-null SIM is absent from the register."""
    known = subscribers.select("imsi").where(F.col("imsi").isNotNull()).distinct()
    return charges.where(F.col("imsi").isNotNull()).join(known, "imsi", "left_anti")


def orphan_charges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per charge naming a SIM unknown to the register."""
    charges = read_table(spark, folder, "charges").select("charge_id", "imsi", "amount", "charged_at")
    rows = orphan_charge_rows(charges, read_table(spark, folder, "subscribers"))
    return one_per_key(rows, ["charge_id"]).select("charge_id", "imsi", "amount", "charged_at")


ORPHAN_CHARGES_SQL = """
SELECT DISTINCT charge_id, imsi, amount, charged_at FROM charges
WHERE imsi IS NOT NULL AND imsi NOT IN (SELECT imsi FROM subscribers WHERE imsi IS NOT NULL)
"""


def charges_without_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """All charges rows except every copy of a row equal to an orphan charge row."""
    charges = read_table(spark, folder, "charges")
    orphans = orphan_charge_rows(charges, read_table(spark, folder, "subscribers"))
    return remove_matching_rows(charges, orphans.select(*charges.columns))


CHARGES_WITHOUT_ORPHANS_SQL = """
SELECT c.* FROM charges c
WHERE NOT EXISTS (
  SELECT 1 FROM charges o
  WHERE o.imsi IS NOT NULL AND o.imsi NOT IN (SELECT imsi FROM subscribers WHERE imsi IS NOT NULL)
    AND o.charge_id IS NOT DISTINCT FROM c.charge_id AND o.imsi IS NOT DISTINCT FROM c.imsi
    AND o.item IS NOT DISTINCT FROM c.item AND o.amount IS NOT DISTINCT FROM c.amount
    AND o.charged_at IS NOT DISTINCT FROM c.charged_at AND o.loaded_at IS NOT DISTINCT FROM c.loaded_at)
"""


def subscriber_charge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer reconciliation of SIMs between the register and the charges.

    Both sides are aggregated to one row per SIM first, so the outer join
    matches unique keys.
    """
    subs = (read_table(spark, folder, "subscribers").where(F.col("imsi").isNotNull())
            .groupBy("imsi").agg(F.count_distinct("operator_id").alias("operators"))
            .withColumn("registered", F.lit(True)))
    ch = one_per_key(read_table(spark, folder, "charges").select("charge_id", "imsi", "amount")
                     .where(F.col("imsi").isNotNull()), ["charge_id"])
    billed = ch.groupBy("imsi").agg(F.count("*").alias("charges"), F.sum("amount").alias("total_amount"))
    j = subs.join(billed, "imsi", "full")
    return j.select("imsi",
                    F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.coalesce("operators", F.lit(0)).cast("bigint").alias("operators"),
                    F.coalesce("charges", F.lit(0)).cast("bigint").alias("charges"),
                    F.col("total_amount").cast("bigint").alias("total_amount"))


SUBSCRIBER_CHARGE_COVERAGE_SQL = """
WITH s AS (SELECT imsi, COUNT(DISTINCT operator_id) AS operators FROM subscribers
           WHERE imsi IS NOT NULL GROUP BY imsi),
     c AS (SELECT DISTINCT charge_id, imsi, amount FROM charges WHERE imsi IS NOT NULL),
     b AS (SELECT imsi, COUNT(*) AS charges, SUM(amount) AS total_amount FROM c GROUP BY imsi)
SELECT COALESCE(s.imsi, b.imsi) AS imsi, s.imsi IS NOT NULL AS registered,
       CAST(COALESCE(s.operators, 0) AS BIGINT) AS operators,
       CAST(COALESCE(b.charges, 0) AS BIGINT) AS charges,
       CAST(b.total_amount AS BIGINT) AS total_amount
FROM s FULL OUTER JOIN b ON s.imsi = b.imsi
"""


def sim_operator_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each SIM's operators in activation order, with the first and latest.

    The list per SIM is the SIM's own distinct register rows, which the
    register keeps small; ``collect_list`` of (time, operator) structs is
    partially aggregated and sorted once per SIM.
    """
    subs = (read_table(spark, folder, "subscribers").where(F.col("operator_id").isNotNull())
            .select("imsi", "operator_id", "activated_at").distinct())
    hist = (subs.groupBy("imsi")
            .agg(F.sort_array(F.collect_list(F.struct("activated_at", "operator_id"))).alias("h"))
            .select("imsi", F.col("h.operator_id").alias("operators")))
    return hist.select("imsi", "operators", F.col("operators")[0].alias("first_operator"),
                       F.element_at("operators", -1).alias("latest_operator"))


SIM_OPERATOR_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT imsi, operator_id, activated_at FROM subscribers WHERE operator_id IS NOT NULL)
SELECT imsi, LIST(operator_id ORDER BY activated_at, operator_id) AS operators,
       FIRST(operator_id ORDER BY activated_at, operator_id) AS first_operator,
       LAST(operator_id ORDER BY activated_at, operator_id) AS latest_operator
FROM s GROUP BY imsi
"""


def operator_sim_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking of SIMs by billed total inside each operator (row number, rank, dense rank, percentiles, quartile)."""
    from tablework.operators.relational import ranks_within_groups

    per_sim = sim_totals(read_table(spark, folder, "charges")).select("imsi", "total_amount")
    pairs = per_sim.join(operator_pairs(read_table(spark, folder, "subscribers")), "imsi")
    r = ranks_within_groups(pairs, "operator_id", "total_amount", "imsi", tiles=4)
    return r.select("operator_id", "imsi", F.col("total_amount").cast("bigint"), F.col("row_number").cast("int"),
                    F.col("rank").cast("int"), F.col("dense_rank").cast("int"), "percent_rank", "cume_dist",
                    F.col("ntile").alias("quartile"))


OPERATOR_SIM_RANKS_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, amount FROM charges WHERE imsi IS NOT NULL AND amount IS NOT NULL),
     t AS (SELECT imsi, SUM(amount) AS total_amount FROM c GROUP BY imsi),
     p AS (SELECT t.imsi, t.total_amount, s.operator_id FROM t JOIN
             (SELECT DISTINCT imsi, operator_id FROM subscribers WHERE operator_id IS NOT NULL) s USING (imsi))
SELECT operator_id, imsi, CAST(total_amount AS BIGINT) AS total_amount,
  CAST(ROW_NUMBER() OVER w AS INTEGER) AS row_number, CAST(RANK() OVER v AS INTEGER) AS rank,
  CAST(DENSE_RANK() OVER v AS INTEGER) AS dense_rank, PERCENT_RANK() OVER v AS percent_rank,
  CUME_DIST() OVER v AS cume_dist, CAST(NTILE(4) OVER w AS INTEGER) AS quartile
FROM p WINDOW w AS (PARTITION BY operator_id ORDER BY total_amount DESC, imsi),
              v AS (PARTITION BY operator_id ORDER BY total_amount DESC)
"""


def charge_vat_split(spark: SparkSession, folder: str, rate_percent: int = 10) -> DataFrame:
    """Exact decimal VAT of every charge at ``rate_percent``, rounded to the smallest unit half-up and half-down.

    Amounts are in the smallest currency unit, so VAT = amount * rate / 100
    is an exact decimal; half-down (ties towards zero) is derived from the
    integer quotient and remainder, half-up from ``round``.
    """
    d = one_per_key(read_table(spark, folder, "charges").select("charge_id", "amount"), ["charge_id"]).where(
        F.col("amount").isNotNull())
    exact = (F.col("amount").cast("decimal(38,0)") * rate_percent / 100).cast("decimal(38,2)")
    num = F.col("amount").cast("decimal(38,0)") * rate_percent
    r = num % 100
    q = ((num - r) / 100).cast("decimal(38,0)")
    half_down = q + F.when(r > 50, 1).when(r < -50, -1).otherwise(0)
    return d.select("charge_id", "amount", exact.alias("vat_exact"),
                    F.round(exact, 0).cast("bigint").alias("vat_half_up"),
                    half_down.cast("bigint").alias("vat_half_down"),
                    (F.col("amount") - F.round(exact, 0).cast("bigint")).alias("net_half_up"))


CHARGE_VAT_SPLIT_SQL = """
WITH c AS (SELECT DISTINCT charge_id, amount FROM charges WHERE amount IS NOT NULL)
SELECT charge_id, amount, CAST(CAST(amount AS DECIMAL(38, 0)) * 10 / 100 AS DECIMAL(38, 2)) AS vat_exact,
  CAST(round(CAST(amount AS DECIMAL(38, 2)) * 10 / 100, 0) AS BIGINT) AS vat_half_up,
  CAST(CASE WHEN abs(amount * 10 % 100) * 2 > 100 THEN trunc(amount * 10 / 100) + sign(amount)
            ELSE trunc(amount * 10 / 100) END AS BIGINT) AS vat_half_down,
  amount - CAST(round(CAST(amount AS DECIMAL(38, 2)) * 10 / 100, 0) AS BIGINT) AS net_half_up
FROM c
"""


def imsi_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Structure of every registered SIM number: country and network codes, subscriber number in hex,
    its low byte, a 16-way shard from bit shifts, and a SHA-256 pseudonym."""
    s = read_table(spark, folder, "subscribers").select("imsi").where(F.col("imsi").isNotNull()).distinct()
    msin = F.substring("imsi", 6, 10)
    n = msin.try_cast("bigint")
    return s.select("imsi", F.substring("imsi", 1, 3).alias("mcc"), F.substring("imsi", 4, 2).alias("mnc"),
                    msin.alias("msin"), F.hex(n).alias("msin_hex"), n.bitwiseAND(F.lit(255)).alias("low_byte"),
                    F.shiftright(n, 4).bitwiseAND(F.lit(15)).alias("shard"),
                    F.bit_count(n).alias("set_bits"), F.sha2("imsi", 256).alias("pseudonym"))


IMSI_FIELDS_SQL = """
WITH s AS (SELECT DISTINCT imsi FROM subscribers WHERE imsi IS NOT NULL),
     f AS (SELECT imsi, substr(imsi, 6, 10) AS msin, TRY_CAST(substr(imsi, 6, 10) AS BIGINT) AS n FROM s)
SELECT imsi, substr(imsi, 1, 3) AS mcc, substr(imsi, 4, 2) AS mnc, msin,
       CASE WHEN n IS NULL THEN NULL WHEN n = 0 THEN '0' ELSE upper(ltrim(hex(n), '0')) END AS msin_hex, n & 255 AS low_byte,
       (n >> 4) & 15 AS shard, CAST(bit_count(n) AS INTEGER) AS set_bits, sha256(imsi) AS pseudonym FROM f
"""


def register_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The register with rows lacking a SIM dropped, missing operators filled and legacy codes renamed."""
    subs = read_table(spark, folder, "subscribers").select("imsi", "operator_id", "activated_at")
    cleaned = (subs.na.drop(subset=["imsi"]).na.fill({"operator_id": "UNKNOWN"})
               .na.replace({"OP000": "OP100"}, subset=["operator_id"]))
    return cleaned


REGISTER_CLEANED_SQL = """
SELECT imsi, CASE WHEN operator_id IS NULL THEN 'UNKNOWN' WHEN operator_id = 'OP000' THEN 'OP100'
                  ELSE operator_id END AS operator_id, activated_at
FROM subscribers WHERE imsi IS NOT NULL
"""


def operator_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Charges, amount and SIMs per month and operator that held the SIM when it was used.

    Charges of SIMs that nobody held at the time form a group with a null operator.
    """
    used = one_per_key(read_table(spark, folder, "charges").select("charge_id", "imsi", "amount", "charged_at"), ["charge_id"]).dropna(
        subset=["imsi", "amount"])
    holders = (read_table(spark, folder, "subscribers").where(F.col("operator_id").isNotNull())
               .groupBy("imsi", "activated_at").agg(F.min("operator_id").alias("operator_id")))
    settled = latest_before(used, holders, ["imsi"], "charged_at", "activated_at", "holder", F.to_date)
    return settled.groupBy(F.col("holder.operator_id").alias("operator_id"), F.trunc("charged_at", "month").alias("month")).agg(
        F.count("*").alias("charges"), F.sum("amount").alias("total_amount"), F.count_distinct("imsi").alias("sims"))


OPERATOR_SETTLEMENT_SQL = """
WITH c AS (SELECT DISTINCT charge_id, imsi, amount, charged_at FROM charges WHERE imsi IS NOT NULL AND amount IS NOT NULL),
     h AS (SELECT imsi, activated_at, MIN(operator_id) AS operator_id FROM subscribers WHERE operator_id IS NOT NULL GROUP BY 1, 2)
SELECT h.operator_id, CAST(date_trunc('month', charged_at) AS DATE) AS month, COUNT(*) AS charges,
       CAST(SUM(amount) AS BIGINT) AS total_amount, COUNT(DISTINCT c.imsi) AS sims
FROM c ASOF LEFT JOIN h ON c.imsi = h.imsi AND c.charged_at >= h.activated_at GROUP BY 1, 2
"""
