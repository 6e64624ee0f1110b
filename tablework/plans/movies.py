"""Keyed film table: bulk puts, gets, patches, counters, guarded updates, deletes, index and export.

The table is a snapshot unique on ``(year, title)`` with a nested ``info``
document, plus a table of change requests.  Item-at-a-time edits become bulk
joins between the snapshot and the requests; retried requests (same
``seq``) count once.  Only requests whose ``op`` is exactly the expected
word take part; anything else (``PUT``, `` patch``, null) is ignored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.relational import latest_per_key, one_per_key
from tablework.sources.tables import read_table
from tablework.session import run_folder

KEY = ["year", "title"]


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def requests_of(spark: SparkSession, folder: str, *ops: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Requests with one of ``ops`` and a full key, one row per ``seq``; only key, ``seq`` and ``columns`` if any are named."""
    r = read_table(spark, folder, "movie_requests").where(
        F.col("op").isin(*ops) & F.col("year").isNotNull() & F.col("title").isNotNull())
    return one_per_key(r.select("seq", *KEY, *columns) if columns else r, ["seq"])


def upsert(base: DataFrame, puts: DataFrame) -> DataFrame:
    """Insert or wholly replace items; per key the request with the highest ``seq`` wins."""
    winners = latest_per_key(puts.select(*KEY, "seq", "info"), KEY, [-F.col("seq")]).select(*KEY, "info")
    return base.join(winners.select(*KEY), KEY, "left_anti").unionByName(winners)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return upsert(snapshot(spark, folder), requests_of(spark, folder, "put"))


_PUT_SQL = """(SELECT DISTINCT seq, year, title, info FROM movie_requests
               WHERE op = 'put' AND year IS NOT NULL AND title IS NOT NULL)"""

KEYED_UPSERT_SQL = f"""
WITH p AS {_PUT_SQL},
     w AS (SELECT year, title, info FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, title ORDER BY seq DESC) r
                                          FROM p) WHERE r = 1)
SELECT m.year, m.title, m.info FROM movies m WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.year = m.year AND w.title = m.title)
UNION ALL SELECT year, title, info FROM w
"""


def keyed_get(spark: SparkSession, folder: str) -> DataFrame:
    """The item for every distinct requested key; ``found`` says whether the snapshot holds it."""
    keys = (read_table(spark, folder, "movie_requests").select(*KEY)
            .where(F.col("year").isNotNull() & F.col("title").isNotNull()).distinct())
    base = snapshot(spark, folder).select(*KEY, "info", F.lit(True).alias("_found"))
    j = keys.join(base, KEY, "left")
    return j.select(*KEY, F.coalesce("_found", F.lit(False)).alias("found"), "info")


KEYED_GET_SQL = """
WITH k AS (SELECT DISTINCT year, title FROM movie_requests WHERE year IS NOT NULL AND title IS NOT NULL)
SELECT k.year, k.title, m.year IS NOT NULL AS found, m.info FROM k
LEFT JOIN movies m ON k.year = m.year AND k.title = m.title
"""


def keyed_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Rating, plot and actors of each patched item from its highest-``seq`` patch."""
    patches = requests_of(spark, folder, "patch", columns=("rating", "plot", "actors")).join(snapshot(spark, folder).select(*KEY), KEY, "left_semi")
    latest = latest_per_key(patches.select(*KEY, "seq", "rating", "plot", "actors"), KEY, [-F.col("seq")])
    return latest.select(*KEY, "rating", "plot", "actors")


KEYED_PATCH_SQL = """
WITH p AS (SELECT DISTINCT seq, year, title, rating, plot, actors FROM movie_requests
           WHERE op = 'patch' AND year IS NOT NULL AND title IS NOT NULL),
     q AS (SELECT p.* FROM p JOIN movies m ON p.year = m.year AND p.title = m.title)
SELECT year, title, rating, plot, actors FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, title ORDER BY seq DESC) AS r FROM q) WHERE r = 1
"""


def keyed_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new rating after adding every increment of the item (items with a rating only)."""
    inc = requests_of(spark, folder, "increment", columns=("delta",)).where(F.col("delta").isNotNull())
    deltas = inc.groupBy(*KEY).agg(F.sum("delta").alias("d"))
    base = snapshot(spark, folder).select(*KEY, F.col("info.rating").alias("old_rating")).where(
        F.col("old_rating").isNotNull())
    return base.join(deltas, KEY).select(*KEY, "old_rating", (F.col("old_rating") + F.col("d")).alias("new_rating"))


KEYED_INCREMENT_SQL = """
WITH i AS (SELECT DISTINCT seq, year, title, delta FROM movie_requests
           WHERE op = 'increment' AND delta IS NOT NULL AND year IS NOT NULL AND title IS NOT NULL),
     d AS (SELECT year, title, SUM(delta) AS d FROM i GROUP BY year, title)
SELECT m.year, m.title, m.info.rating AS old_rating, m.info.rating + d.d AS new_rating
FROM movies m JOIN d ON m.year = d.year AND m.title = d.title WHERE m.info.rating IS NOT NULL
"""


def keyed_update_if(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded updates tested against the input snapshot; a key with several guarded requests is rejected."""
    g = one_per_key(read_table(spark, folder, "movie_requests").where(
        F.col("op").isin("remove_first_actor", "set_rating_if")).select("seq", *KEY, "op", "rating", "expected_rating"), ["seq"])
    per_key = g.groupBy(*KEY).agg(F.count("*").alias("_n"))
    base = snapshot(spark, folder).select(*KEY, F.col("info.actors").alias("_actors"),
                                          F.col("info.rating").alias("_rating"), F.lit(True).alias("_exists"))
    j = g.join(per_key, KEY, "left").join(base, KEY, "left")
    alone = F.col("_n") == 1
    exists = F.coalesce("_exists", F.lit(False))
    drop_head = (F.col("op") == "remove_first_actor") & alone & exists & (F.size("_actors") >= 3)
    set_rating = ((F.col("op") == "set_rating_if") & alone & exists
                  & (F.col("_rating") == F.col("expected_rating")))
    applied = F.coalesce(drop_head | set_rating, F.lit(False))
    actors = F.when(drop_head, F.slice("_actors", 2, F.size("_actors"))).otherwise(F.col("_actors"))
    rating = F.when(set_rating, F.col("rating")).otherwise(F.col("_rating"))
    return j.select("seq", *KEY, "op", applied.alias("applied"), actors.alias("actors"), rating.alias("rating"))


KEYED_UPDATE_IF_SQL = """
WITH g AS (SELECT DISTINCT seq, year, title, op, rating, expected_rating FROM movie_requests
           WHERE op IN ('remove_first_actor', 'set_rating_if')),
     n AS (SELECT year, title, COUNT(*) AS n FROM g GROUP BY year, title),
     j AS (SELECT g.*, n.n, m.year IS NOT NULL AS ex, m.info.actors AS a, m.info.rating AS r FROM g
           LEFT JOIN n ON g.year IS NOT DISTINCT FROM n.year AND g.title IS NOT DISTINCT FROM n.title
           LEFT JOIN movies m ON g.year = m.year AND g.title = m.title),
     f AS (SELECT *, COALESCE(op = 'remove_first_actor' AND n = 1 AND ex AND len(a) >= 3, FALSE) AS dh,
                     COALESCE(op = 'set_rating_if' AND n = 1 AND ex AND r = expected_rating, FALSE) AS sr FROM j)
SELECT seq, year, title, op, dh OR sr AS applied, CASE WHEN dh THEN a[2:] ELSE a END AS actors,
       CASE WHEN sr THEN rating ELSE r END AS rating FROM f
"""


def keyed_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot without the items named by delete requests."""
    gone = requests_of(spark, folder, "delete", columns=("op",)).select(*KEY).distinct()
    return snapshot(spark, folder).join(gone, KEY, "left_anti")


KEYED_DELETE_SQL = """
SELECT * FROM movies m WHERE NOT EXISTS (
  SELECT 1 FROM movie_requests r WHERE r.op = 'delete' AND r.year = m.year AND r.title = m.title)
"""


def rating_index(base: DataFrame) -> DataFrame:
    return base.where(F.col("info.rating").isNotNull()).select(F.col("info.rating").alias("rating"), *KEY)


def keyed_index(spark: SparkSession, folder: str) -> DataFrame:
    """Keys-only index under the rating; stored range-clustered and sorted by (rating, year, title)."""
    idx = rating_index(snapshot(spark, folder))
    (idx.repartitionByRange("rating", *KEY).sortWithinPartitions("rating", *KEY)
     .write.mode("overwrite").parquet(f"{run_folder(spark, 'rating-index')}/index"))
    return idx


KEYED_INDEX_SQL = "SELECT info.rating AS rating, year, title FROM movies WHERE info.rating IS NOT NULL"


def export_rows(base: DataFrame) -> DataFrame:
    i = F.col("info")
    return base.select(
        *KEY, i["rating"].alias("rating"), i["rank"].alias("rank"),
        F.try_element_at(i["directors"], F.lit(1)).alias("first_director"),
        F.array_join(i["genres"], ", ").alias("genres"),
        F.size(i["actors"]).alias("actor_count"),
        (i["running_time_secs"] / 60.0).alias("running_minutes"))


def keyed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows extracted from every item's document, also written out as Parquet files."""
    rows = export_rows(snapshot(spark, folder))
    rows.write.mode("overwrite").parquet(f"{run_folder(spark, 'movie-export')}/export")
    return rows


KEYED_EXPORT_SQL = """
SELECT year, title, info.rating AS rating, info.rank AS rank, info.directors[1] AS first_director,
       array_to_string(info.genres, ', ') AS genres, CAST(len(info.actors) AS INTEGER) AS actor_count,
       info.running_time_secs / 60.0 AS running_minutes FROM movies
"""


INFO_FIELDS = ["directors", "release_date", "rating", "genres", "image_url", "plot", "rank",
               "running_time_secs", "actors"]
VALID_OPS = ["put", "patch", "increment", "remove_first_actor", "set_rating_if", "delete"]


def _flat_info(prefix: str):
    return [F.col(f"info.{f}").alias(f"{prefix}{f}") for f in INFO_FIELDS] + [
        F.col("info").isNull().alias(f"{prefix}null")]


def _info_struct(prefix: str):
    return F.when(~F.col(f"{prefix}null"), F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in INFO_FIELDS]))


def _plain(v):
    """Arrow/pandas cell to a plain Python value (None for missing, lists for arrays)."""
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _apply_one(state: tuple[bool, dict | None], r: dict) -> tuple[bool, dict | None]:
    """The item after one request: ``state`` is (exists, info)."""
    exists, info = state
    op = r["op"]
    if op == "put":
        return True, (None if r["p_null"] else {f: _plain(r[f"p_{f}"]) for f in INFO_FIELDS})
    if op == "delete":
        return False, None
    if not exists:
        return state
    if op == "patch":
        new = dict(info) if info is not None else {f: None for f in INFO_FIELDS}
        new.update(rating=_plain(r["rating"]), plot=_plain(r["plot"]), actors=_plain(r["actors"]))
        return True, new
    if info is None:
        return state
    if op == "increment":
        delta = _plain(r["delta"])
        if info.get("rating") is not None and delta is not None:
            return True, dict(info, rating=info["rating"] + delta)
    elif op == "remove_first_actor":
        actors = info.get("actors")
        if actors is not None and len(actors) >= 3:
            return True, dict(info, actors=list(actors)[1:])
    elif op == "set_rating_if":
        cur, exp = info.get("rating"), _plain(r["expected_rating"])
        if cur is not None and exp is not None and cur == exp:
            return True, dict(info, rating=_plain(r["rating"]))
    return state


def _fold_partition(batches):
    """Fold a partition sorted by (year, title, _o, seq): per key, the item row (_o = 0), then its requests.

    Keys may span Arrow batches, so the current key's state is carried over
    between batches and emitted when the key changes.
    """
    import pandas as pd

    out: list[dict] = []
    key, state = None, (False, None)

    def emit_item():
        if key is not None and state[0]:
            info = state[1]
            row = {"kind": "item", "year": key[0], "title": key[1], "seq": None, "changed": None,
                   "s_null": info is None}
            row.update({f"s_{f}": (None if info is None else info.get(f)) for f in INFO_FIELDS})
            out.append(row)

    for pdf in batches:
        for r in pdf.to_dict("records"):
            k = (r["year"], r["title"])
            if k != key:
                emit_item()
                key, state = k, (False, None)
            if r["_o"] == 0:
                state = (True, None if r["p_null"] else {f: _plain(r[f"p_{f}"]) for f in INFO_FIELDS})
                continue
            before = (state[0], repr(state[1]))
            state = _apply_one(state, r)
            out.append({"kind": "log", "year": k[0], "title": k[1], "seq": r["seq"],
                        "changed": (state[0], repr(state[1])) != before, "s_null": True,
                        **{f"s_{f}": None for f in INFO_FIELDS}})
        if len(out) >= 10000:
            yield pd.DataFrame(out)
            out = []
    emit_item()
    if out:
        yield pd.DataFrame(out)


def apply_requests(base: DataFrame, requests: DataFrame, stage: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply valid requests one at a time in ``seq`` order; returns ``(next_snapshot, request_log)``.

    Keys are independent.  Items that have requests and the requests are
    hash-partitioned by key and sorted by (key, seq) - the item first - and
    each partition is folded in one pass of Arrow batches.  Items without
    requests pass through by an anti join and never reach Python.  With
    ``stage`` the folded rows are written there once and both outputs read
    that copy.
    """
    touched = requests.select(*KEY).distinct()
    null_req = [F.lit(None).cast(requests.schema[c].dataType).alias(c)
                for c in ("op", "rating", "plot", "actors", "delta", "expected_rating")]
    items = base.join(touched, KEY, "left_semi").select(
        *KEY, F.lit(0).alias("_o"), F.lit(None).cast("bigint").alias("seq"), *null_req,
        *[F.col(f"info.{f}").alias(f"p_{f}") for f in INFO_FIELDS], F.col("info").isNull().alias("p_null"))
    reqs = requests.select(*KEY, F.lit(1).alias("_o"), "seq", "op", "rating", "plot", "actors", "delta",
                           "expected_rating", *_flat_info("p_"))
    info_type = base.schema["info"].dataType
    fields = ", ".join(f"s_{f.name} {f.dataType.simpleString()}" for f in info_type.fields)
    schema = f"kind string, year int, title string, seq bigint, changed boolean, {fields}, s_null boolean"
    merged = items.unionByName(reqs).repartition(*KEY).sortWithinPartitions(*KEY, "_o", "seq")
    folded = merged.mapInPandas(_fold_partition, schema)
    if stage is not None:
        folded.write.mode("overwrite").parquet(stage)
        folded = base.sparkSession.read.parquet(stage)
    new_items = folded.where(F.col("kind") == "item").select(*KEY, _info_struct("s_").alias("info"))
    untouched = base.join(touched, KEY, "left_anti")
    log = folded.where(F.col("kind") == "log").select("seq", *KEY, "changed")
    return untouched.unionByName(new_items), log


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` requests, one row per ``seq``; rejects carry a reason."""
    r = one_per_key(requests, ["seq"])
    reason = (F.when(F.col("year").isNull() | F.col("title").isNull(), "missing key")
              .when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), "unknown op"))
    tagged = r.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def movie_requests_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the request batch to the snapshot and write the next snapshot version.

    Rejected requests go to a quarantine, the per-request log records
    whether each request changed its item, and the new snapshot is written
    to a fresh version folder, never over the input.
    """
    out = run_folder(spark, "movie-snapshot")
    valid, rejected = split_requests(read_table(spark, folder, "movie_requests"))
    nxt, log = apply_requests(snapshot(spark, folder), valid, stage=f"{out}/folded")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    nxt.write.mode("overwrite").parquet(f"{out}/snapshot")
    log.write.mode("overwrite").parquet(f"{out}/request_log")
    return spark.read.parquet(f"{out}/snapshot")


MOVIE_SCHEMA = ("year int, title string, info struct<directors:array<string>,release_date:timestamp_ntz,"
                "rating:double,genres:array<string>,image_url:string,plot:string,rank:int,"
                "running_time_secs:int,actors:array<string>>")
ISO_NTZ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def load_movie_documents(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load film documents from multi-line JSON files holding one item or an array of items."""
    from tablework.sources.records import read_json_documents

    return read_json_documents(spark, path, MOVIE_SCHEMA, ISO_NTZ).select("year", "title", "info")
