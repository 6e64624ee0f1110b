"""Social-feed JSON lines: typed loading with quarantine, hashtags, per-user totals and text jobs.

Lines are parsed with Spark's native JSON-to-variant parser; fields are
pulled out by path, so unknown fields cost nothing and escapes are decoded
by the JVM.  A line is accepted when it is one JSON object with an integer
``id``; everything else goes to a quarantine with a reason.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from tablework.functions.timeparse import month_number, utc_from_fields
from tablework.sources.tables import read_table
from tablework.session import run_folder

TWEET_SCHEMA = ("id bigint, created_at timestamp_ntz, text string, retweeted boolean, retweet_count bigint, "
                "user_id bigint, user_favourites bigint, lang string")
# "Sat Jan 10 08:15:02 +0000 2026"
CREATED_AT_PATTERN = r"^\w{3} (\w{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([+\-])(\d{2})(\d{2}) (\d{4})$"
# The event hashtag in the three spellings the feed uses.
EVENT_HASHTAGS = ["#DataConf26", "#dataconf26", "#DATACONF26"]
BIGRAM_STOP_WORDS = ["a", "an", "and", "the", "of", "to", "in", "on", "for", "is", "at", "by"]


def created_at_utc(text: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, CREATED_AT_PATTERN, i)

    def num(i: int) -> Column:
        return part(i).try_cast("int")

    return utc_from_fields(num(9), month_number(part(1)), num(2), num(3), num(4), num(5),
                           part(6), num(7), num(8))


def parse_tweets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tweets, rejects)``: typed rows, one per id, and rejected raw lines with a reason."""
    v = F.try_parse_json("line")
    t = F.trim("line")
    is_object = (F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
                 & F.startswith(t, F.lit("{")) & F.endswith(t, F.lit("}")))
    id_type = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    staged = lines.select("line", v.alias("v"), is_object.alias("_obj"), id_type.alias("_idt"))
    ok = F.col("_obj") & (F.col("_idt") == "BIGINT")
    reason = F.when(~F.coalesce(F.col("_obj"), F.lit(False)), "not a JSON object").otherwise("no integer id")
    rejects = staged.where(~F.coalesce(ok, F.lit(False))).select("line", reason.alias("reason"))

    def get(path: str, typ: str) -> Column:
        return F.try_variant_get(F.col("v"), path, typ)

    typed = staged.where(ok).select(
        get("$.id", "bigint").alias("id"),
        created_at_utc(get("$.created_at", "string")).alias("created_at"),
        get("$.text", "string").alias("text"), get("$.retweeted", "boolean").alias("retweeted"),
        get("$.retweetCount", "bigint").alias("retweet_count"), get("$.user.id", "bigint").alias("user_id"),
        get("$.user.favouritesCount", "bigint").alias("user_favourites"), get("$.lang", "string").alias("lang"))
    return typed.dropDuplicates(["id"]), rejects


def _view_name(prefix: str) -> str:
    """A session view name of this call only, so concurrent jobs never see each other's views."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def parsed_tweets(spark: SparkSession, folder: str) -> DataFrame:
    tweets, _ = parse_tweets(read_table(spark, folder, "tweets").select("line"))
    return tweets


def tweets_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed: typed rows written as JSON lines, rejects to a quarantine; returns the typed rows."""
    out = run_folder(spark, "tweets")
    tweets, rejects = parse_tweets(read_table(spark, folder, "tweets").select("line"))
    rejects.write.mode("overwrite").parquet(f"{out}/quarantine")
    tweets.write.mode("overwrite").json(f"{out}/typed")
    return spark.read.schema(TWEET_SCHEMA).json(f"{out}/typed")


_SQL_OK = """json_valid(line) AND json_type(line) = 'OBJECT'
             AND json_type(line, '$.id') IN ('BIGINT', 'UBIGINT', 'INTEGER')"""

PARSED_TWEETS_SQL = f"""
SELECT DISTINCT ON (id) id, created_at, text, retweeted, retweet_count, user_id, user_favourites, lang FROM (
  SELECT CAST(json_extract(line, '$.id') AS BIGINT) AS id,
         CAST(strptime(json_extract_string(line, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC'
              AS TIMESTAMP) AS created_at,
         json_extract_string(line, '$.text') AS text,
         TRY_CAST(json_extract_string(line, '$.retweeted') AS BOOLEAN) AS retweeted,
         TRY_CAST(json_extract_string(line, '$.retweetCount') AS BIGINT) AS retweet_count,
         TRY_CAST(json_extract_string(line, '$.user.id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(line, '$.user.favouritesCount') AS BIGINT) AS user_favourites,
         json_extract_string(line, '$.lang') AS lang
  FROM tweets WHERE {_SQL_OK})
"""

TWEETS_LOAD_SQL = PARSED_TWEETS_SQL


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per hashtag, compared after lower-casing; a tweet counts once per tag."""
    t = parsed_tweets(spark, folder).where(F.col("text").isNotNull())
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"#[\p{L}\p{Nd}_]+"), 0),
                                        lambda x: F.lower(x)))
    return (t.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count("*").alias("tweets")))


HASHTAG_COUNTS_SQL = f"""
WITH t AS ({PARSED_TWEETS_SQL}),
     g AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all(text, '#[\\p{{L}}\\p{{Nd}}_]+'))) AS tag
           FROM t WHERE text IS NOT NULL)
SELECT tag, COUNT(*) AS tweets FROM g GROUP BY tag
"""


def tweet_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user tweet counts and retweet sums, by SQL over a registered view of parsed tweets."""
    view = _view_name("parsed_tweets")
    parsed_tweets(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT user_id, COUNT(*) AS tweets, CAST(COALESCE(SUM(retweet_count), 0) AS BIGINT) AS retweets,
               MAX(user_favourites) AS max_favourites
        FROM {view} WHERE user_id IS NOT NULL GROUP BY user_id""")


TWEET_USER_TOTALS_SQL = f"""
WITH t AS ({PARSED_TWEETS_SQL})
SELECT user_id, COUNT(*) AS tweets, CAST(COALESCE(SUM(retweet_count), 0) AS BIGINT) AS retweets,
       MAX(user_favourites) AS max_favourites FROM t WHERE user_id IS NOT NULL GROUP BY user_id
"""


def tweet_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased whitespace tokens, stop words removed, adjacent pairs with their position."""
    t = parsed_tweets(spark, folder).where(F.col("text").isNotNull()).select("id", "text")
    toks = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+", gaps=True,
                          toLowercase=True, minTokenLength=1).transform(t)
    kept = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=BIGRAM_STOP_WORDS,
                            caseSensitive=True).transform(toks)
    grams = NGram(n=2, inputCol="kept", outputCol="grams").transform(kept)
    return grams.select("id", F.posexplode("grams").alias("position", "bigram"))


TWEET_BIGRAMS_SQL = f"""
WITH t AS ({PARSED_TWEETS_SQL}),
     k AS (SELECT id, list_filter(regexp_split_to_array(lower(text), '\\s+'),
                                  lambda w: w <> '' AND w NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'on',
                                                          'for', 'is', 'at', 'by')) AS w
           FROM t WHERE text IS NOT NULL)
SELECT id, CAST(i - 1 AS INTEGER) AS position, w[i] || ' ' || w[i + 1] AS bigram
FROM k, LATERAL (SELECT unnest(range(1, len(w))) AS i)
"""


@pandas_udf(IntegerType())
def code_point_length(text: pd.Series) -> pd.Series:
    """Number of Unicode code points of each text (null stays null)."""
    return text.str.len().astype("Int32")


def tweet_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Text length in code points through a vectorised UDF registered for SQL."""
    spark.udf.register("code_point_length", code_point_length)
    view = _view_name("parsed_tweets")
    parsed_tweets(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, code_point_length(text) AS length FROM {view}")


TWEET_TEXT_LENGTH_SQL = f"""
WITH t AS ({PARSED_TWEETS_SQL}) SELECT id, CAST(length(text) AS INTEGER) AS length FROM t
"""


def clean_lines(lines: DataFrame, marker: str, remove: list[str]) -> DataFrame:
    """Keep lines containing ``marker``, delete each listed string in order, deduplicate."""
    out = F.col("line")
    for r in remove:
        out = F.replace(out, F.lit(r), F.lit(""))
    return lines.where(F.col("line").contains(marker)).select(out.alias("line")).distinct()


def tweet_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with a text field, event hashtag, field name, quotes and commas removed; written as text."""
    lines = read_table(spark, folder, "tweets").select("line")
    cleaned = clean_lines(lines, '"text":', EVENT_HASHTAGS + ['"text":', '"', ","])
    cleaned.write.mode("overwrite").text(f"{run_folder(spark, 'tweet-clean')}/lines")
    return cleaned


TWEET_CLEAN_SQL = """
SELECT DISTINCT replace(replace(replace(replace(replace(replace(line, '#DataConf26', ''), '#dataconf26', ''),
       '#DATACONF26', ''), '"text":', ''), '"', ''), ',', '') AS line
FROM tweets WHERE contains(line, '"text":')
"""
