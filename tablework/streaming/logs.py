"""Streaming jobs over landed access-log files: ingestion, dashboards, hourly status, error lines, per-IP minutes.

Lines are parsed with the batch parser, so stream and batch agree on what
a valid line is.  Event time is the log's own timestamp converted to UTC;
no row is ever dropped for lateness (no watermark), so windowed results
are complete-mode aggregations republished after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.accesslog import PARSED_COLUMNS, event_time_utc, parse_access_log
from tablework.plans.logs import report_sections, request_groups
from tablework.streaming.common import finish, overwrite_each_batch, read_stream

LOG_SCHEMA = "line string, received_at timestamp_ntz"


def parsed_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> tuple[DataFrame, DataFrame]:
    lines = read_stream(spark, source, LOG_SCHEMA, files_per_trigger)
    parsed, rejects = parse_access_log(lines, keep=("received_at",))
    return parsed.withColumn("event_time", event_time_utc(F.col("date_time"))), rejects


def ingest_logs(spark: SparkSession, source: str, target: str, rejects_path: str, checkpoint: str) -> DataFrame:
    """Parsed rows into an ``event_date``-partitioned Parquet table; unparsed lines into a rejects folder.

    Both are file sinks (exactly-once per batch); repeated lines are kept.
    """
    parsed, rejects = parsed_stream(spark, source)
    rows = parsed.select(*PARSED_COLUMNS, "event_time", F.to_date("event_time").alias("event_date"))
    q1 = (rows.writeStream.format("parquet").partitionBy("event_date").option("path", target)
          .option("checkpointLocation", f"{checkpoint}/parsed").trigger(availableNow=True).start())
    q2 = (rejects.writeStream.format("parquet").option("path", rejects_path)
          .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())
    finish(q1, q2)
    return spark.read.parquet(target).select(*PARSED_COLUMNS, "event_time", F.col("event_date").cast("date"))


def _complete(spark: SparkSession, agg: DataFrame, out: str, checkpoint: str) -> DataFrame:
    q = (agg.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finish(q)
    return spark.read.parquet(out)


def dashboard(spark: SparkSession, source: str, out: str, checkpoint: str, length: str = "30 seconds",
              slide: str = "5 seconds") -> DataFrame:
    """Request and size figures per sliding window.

    A second query keeps the report of all requests so far, with the sections of the batch
    report, in ``<out>/all_time`` and renews it with every batch.
    """
    parsed, _ = parsed_stream(spark, source)
    win = parsed.groupBy(F.window("event_time", length, slide).alias("w")).agg(
        F.count("*").alias("requests"), F.sum("content_size").alias("bytes_sum"),
        F.min("content_size").alias("bytes_min"), F.max("content_size").alias("bytes_max"),
        F.size(F.collect_set("ip")).alias("distinct_ips"))

    def renew(groups: DataFrame, batch_id: int) -> None:
        groups.write.mode("overwrite").parquet(f"{out}/all_time_groups")
        report_sections(spark.read.parquet(f"{out}/all_time_groups")).write.mode("overwrite").parquet(f"{out}/all_time")

    finish(request_groups(parsed).writeStream.outputMode("complete").foreachBatch(renew)
           .option("checkpointLocation", f"{checkpoint}/all_time").trigger(availableNow=True).start())
    w = _complete(spark, win, f"{out}/windows", f"{checkpoint}/windows")
    return w.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "requests",
                    F.col("bytes_sum").cast("bigint"), F.col("bytes_min").cast("bigint"),
                    F.col("bytes_max").cast("bigint"), F.col("distinct_ips").cast("bigint"))


def status_hourly(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Hits and bytes per response code in hourly event-time windows."""
    parsed, _ = parsed_stream(spark, source)
    agg = parsed.groupBy(F.window("event_time", "1 hour").alias("w"), "response_code").agg(
        F.count("*").alias("hits"), F.sum("content_size").alias("bytes"))
    r = _complete(spark, agg, out, checkpoint)
    return r.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "response_code", "hits",
                    F.col("bytes").cast("bigint"))


def ip_minutes(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Requests and bytes per (one-minute window, client IP), both from one aggregation of the stream."""
    parsed, _ = parsed_stream(spark, source)
    agg = parsed.groupBy(F.window("event_time", "1 minute").alias("w"), "ip").agg(
        F.count("*").alias("requests"), F.sum("content_size").alias("bytes"))
    r = _complete(spark, agg, out, checkpoint)
    return r.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "ip", "requests",
                    F.col("bytes").cast("bigint"))


def error_and_api_lines(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Bag union of server-error lines and API lines (a line in both appears twice); stateless."""
    lines = read_stream(spark, source, LOG_SCHEMA)
    parsed, _ = parse_access_log(lines, keep=("line",))
    errors = parsed.where(F.col("response_code").between(500, 599)).select("line", F.lit("error").alias("reason"))
    api = parsed.where(F.col("endpoint").startswith("/api/")).select("line", F.lit("api").alias("reason"))
    q = (errors.unionByName(api).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finish(q)
    return spark.read.parquet(out).select("line", "reason")
