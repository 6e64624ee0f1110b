"""Streaming jobs over landed tweet files: blocklisted word counts, daily sentiment leaders, per-batch counts.

Tweets are parsed with the batch loader's rules and kept once per id with
streaming de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.plans.tweets import parse_tweets
from tablework.streaming.common import batch_folder_writer, finish, read_stream

LINE_SCHEMA = "line string"


def tweet_stream(spark: SparkSession, source: str) -> DataFrame:
    tweets, _ = parse_tweets(read_stream(spark, source, LINE_SCHEMA).select("line"))
    return tweets


def _words(text) -> F.Column:
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def blocklist_word_counts(spark: SparkSession, source: str, blocklist: list[str], out: str,
                          checkpoint: str) -> DataFrame:
    """Running counts of every word, published without the blocklisted ones, whose drops are tallied aside."""
    words = tweet_stream(spark, source).select(F.explode(_words(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        listed = F.col("word").isin(blocklist)
        batch.where(~listed).write.mode("overwrite").parquet(f"{out}/counts")
        batch.where(listed).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("dropped")).write.mode(
            "overwrite").parquet(f"{out}/dropped")

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    finish(q)
    return spark.read.parquet(f"{out}/counts").select("word", "count")


def daily_sentiment_leaders(spark: SparkSession, source: str, scores: DataFrame, out: str, checkpoint: str,
                            top: int = 5) -> DataFrame:
    """Per UTC day, the words with the highest score x count, joining streamed counts to a score table."""
    tweets = tweet_stream(spark, source)
    words = tweets.select(F.to_date("created_at").alias("day"),
                          F.explode(_words(F.lower(F.col("text")))).alias("word"))
    counts = words.groupBy("day", "word").agg(F.count("*").alias("count"))
    scored = counts.join(scores, "word").select(
        "day", "word", "count", (F.col("score") * F.col("count")).cast("bigint").alias("weight"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("day").orderBy(F.col("weight").desc(), F.col("word").asc())
        batch.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).write.mode(
            "overwrite").parquet(out)

    q = (scored.writeStream.outputMode("complete").foreachBatch(rank).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    finish(q)
    return spark.read.parquet(out).select("day", "rank", "word", "count", "weight")


def per_batch_word_counts(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Word counts of each micro-batch on its own, stored under the batch id."""
    words = tweet_stream(spark, source).select(F.explode(_words(F.col("text"))).alias("word"))

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("word").agg(F.count("*").alias("count")).withColumn("batch_id", F.lit(batch_id))

    q = (words.writeStream.foreachBatch(batch_folder_writer(out, count)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    finish(q)
    return spark.read.parquet(out).select(F.col("batch_id").cast("long"), "word", "count")


