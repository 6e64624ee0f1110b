"""Relational building blocks shared by the jobs.

Everything here is a composition of DataFrame operators, so Catalyst keeps
the plan whole-stage compiled and can push filters and projections down to
the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key when rows sharing the key are identical copies.

    Because copies agree on every column, a ``distinct`` over the selected
    columns keeps exactly one row per key.  Unlike ``dropDuplicates(keys)``,
    which needs ``first()`` buffers and falls back to a sort-based aggregate
    for string columns, this is a hash aggregate with map-side partial
    aggregation, so re-deliveries are merged before the shuffle.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the frame")
    return df.distinct()


def ntz_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the smallest ``order`` values within each key.

    ``order`` holds plain expressions compared ascending; negate a numeric
    expression (for instance ``-ntz_micros(ts)``) to prefer the largest.

    Implemented as ``max_by``-style struct aggregation instead of a window so
    the work is partially aggregated before the shuffle; a hot key costs one
    partial row per map task rather than one sort of all its rows.
    """
    cols = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.min(ranked).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def remove_matching_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Drop every copy of a left row equal to some right row; keep other repeats.

    Equality is null-safe on every column.  Unlike ``exceptAll`` a match
    removes all copies, and unlike ``subtract`` unmatched repeats stay.  The
    right side is reduced to distinct rows first so the anti join probes a set.
    """
    cols = left.columns
    right_set = right.select(*cols).distinct()
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right_set[c])
        cond = term if cond is None else cond & term
    return left.join(right_set, cond, "left_anti")


def intersect_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """All rows of both sides whose key occurs on both sides (m + n rows per key).

    Two semi joins against the other side's distinct keys, then a bag union.
    """
    lk = left.select(key).distinct()
    rk = right.select(key).distinct()
    return left.join(rk, key, "left_semi").unionByName(right.join(lk, key, "left_semi"))


def range_lookup(keys: DataFrame, key_col: str, bounds: DataFrame, bound_col: str,
                 label_col: str, max_bounds: int = 1_000_000) -> DataFrame:
    """Label of the first upper bound at or above each key; null past the last bound.

    The bounds become half-open intervals ``(previous, bound]`` with ``lag``.
    The bounds table is normally a lookup table (a few hundred rows); its
    size is checked against ``max_bounds`` before it is broadcast, and the
    range condition is then evaluated without shuffling ``keys``.  A larger
    bounds table takes the sorted path of ``_range_lookup_sorted`` instead.
    Only distinct key values are probed; callers join the labels back.
    """
    if bounds.count() > max_bounds:
        return _range_lookup_sorted(keys, key_col, bounds, bound_col, label_col)
    w = Window.orderBy(bound_col)
    ranges = (bounds.select(bound_col, label_col)
              .withColumn("_lo", F.lag(bound_col).over(w))
              .select(F.col("_lo"), F.col(bound_col).alias("_hi"), F.col(label_col).alias("_label")))
    distinct_keys = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    k = F.col(key_col)
    cond = (k <= F.col("_hi")) & (F.col("_lo").isNull() | (k > F.col("_lo")))
    matched = distinct_keys.join(F.broadcast(ranges), cond, "left")
    return matched.select(k, F.col("_label").alias(label_col))


def _range_lookup_sorted(keys: DataFrame, key_col: str, bounds: DataFrame, bound_col: str, label_col: str,
                         bucket_rows: int = 1_000_000) -> DataFrame:
    """Range lookup without a broadcast: keys and bounds numbered together in one global order.

    Keys sort before bounds of equal value, so a key's answer is the first
    bound numbered after it.  Numbers are cut into buckets of at most
    ``bucket_rows`` rows; a window scan inside each bucket finds the next
    bound, and a key with none takes the first bound of the next bucket that
    has one (a table of one row per bucket).
    """
    k = keys.select(F.col(key_col).alias("_v")).where(F.col("_v").isNotNull()).distinct().select(
        "_v", F.lit(0).alias("_kind"), F.lit(None).cast(bounds.schema[label_col].dataType).alias("_label"))
    b = bounds.select(F.col(bound_col).alias("_v"), F.lit(1).alias("_kind"),
                      F.col(label_col).alias("_label"))
    numbered = consecutive_index(k.unionByName(b), ["_v", "_kind"], "_i").withColumn(
        "_bucket", F.floor(F.col("_i") / bucket_rows))
    bound = F.when(F.col("_kind") == 1, F.struct(F.col("_i").alias("_bi"), F.col("_label").alias("_bl")))
    # Within a bucket (at most bucket_rows rows), the first bound after each row.
    # Read backwards, it is the last one seen, which takes one pass.
    after = Window.partitionBy("_bucket").orderBy(F.desc("_i")).rowsBetween(Window.unboundedPreceding, -1)
    scanned = numbered.withColumn("_m", F.last(bound, ignorenulls=True).over(after))
    firsts = numbered.where("_kind = 1").groupBy("_bucket").agg(
        F.min(F.struct(F.col("_i").alias("_bi"), F.col("_label").alias("_bl"))).alias("_f"))
    # One row per bucket (with or without bounds): the first bound of any later bucket.
    buckets = numbered.select("_bucket").distinct().join(firsts, "_bucket", "left")
    later = buckets.select("_bucket", F.min("_f").over(
        Window.orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)).alias("_next"))
    nk = scanned.where("_kind = 0").select("_v", "_bucket", "_m")
    return nk.join(later, "_bucket", "left").select(
        F.col("_v").alias(key_col), F.coalesce(F.col("_m._bl"), F.col("_next._bl")).alias(label_col))


def consecutive_index(df: DataFrame, order: Sequence[str], index_col: str = "row_index") -> DataFrame:
    """Gap-free 0-based row numbers in a total order without a single-partition window.

    Rows are range-partitioned by the order, numbered inside each partition,
    and shifted by the running count of the partitions before them; only one
    count per partition reaches the driver.
    """
    from tablework.session import cut_lineage

    sorted_df = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition << 33) + position inside the partition.
    numbered = cut_lineage(sorted_df
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_local", F.monotonically_increasing_id()
                                       - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    counts = numbered.groupBy("_pid").count()
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("count").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (numbered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(index_col, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))


def hash_unit(*cols: Column | str, seed: str = "") -> Column:
    """A repeatable pseudo-random number in [0, 1) derived from column values.

    The same row always maps to the same number whatever the partitioning,
    which makes samples and splits reproducible.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("\u0000")) for c in cols]
    digest = F.md5(F.concat_ws("|", F.lit(seed), *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def ranks_within_groups(df: DataFrame, group: str, value: str, id_col: str, tiles: int = 4) -> DataFrame:
    """row_number, rank, dense_rank, percent_rank, cume_dist and ntile of ``value`` (descending) per group.

    Built from gap-free global numbers in (group, -value, id) order instead of
    a window per group, so a group holding a large share of the rows is
    spread over many tasks; per-group and per-tie aggregates are joined back.
    """
    ordered = df.select(group, value, id_col, (-F.col(value)).alias("_neg"))
    numbered = consecutive_index(ordered, [group, "_neg", id_col], "_i")
    per_group = numbered.groupBy(group).agg(F.min("_i").alias("_g0"), F.count("*").alias("_n"))
    ties = numbered.groupBy(group, "_neg").agg(F.min("_i").alias("_t0"), F.max("_i").alias("_t1"))
    distinct_vals = consecutive_index(ties.select(group, "_neg"), [group, "_neg"], "_d")
    d0 = distinct_vals.groupBy(group).agg(F.min("_d").alias("_d0"))
    j = (numbered.join(per_group, group).join(ties, [group, "_neg"]).join(distinct_vals, [group, "_neg"])
         .join(d0, group))
    row_number = F.col("_i") - F.col("_g0") + 1
    rank = F.col("_t0") - F.col("_g0") + 1
    n = F.col("_n")
    return j.select(
        group, id_col, value, row_number.alias("row_number"), rank.alias("rank"),
        (F.col("_d") - F.col("_d0") + 1).alias("dense_rank"),
        F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
        ((F.col("_t1") - F.col("_g0") + 1) / n).alias("cume_dist"),
        ntile_of(row_number, n, tiles).alias("ntile"))


def ntile_of(row_number: Column, n: Column, tiles: int) -> Column:
    """SQL NTILE: the first ``n % tiles`` buckets get one extra row."""
    size = F.floor(n / tiles)
    extra = n % tiles
    big = extra * (size + 1)
    return F.when(row_number <= big, F.ceil(row_number / (size + 1))).otherwise(
        extra + F.ceil((row_number - big) / F.when(size == 0, 1).otherwise(size))).cast("int")
