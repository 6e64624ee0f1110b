"""Tweet and document text jobs against DuckDB, plus parsing edge cases."""

from __future__ import annotations

import pytest

from tablework.plans import documents, tweets
from tests.support import assert_same, duck_for

CASES = [
    (tweets.tweets_load, tweets.TWEETS_LOAD_SQL),
    (tweets.hashtag_counts, tweets.HASHTAG_COUNTS_SQL),
    (tweets.tweet_user_totals, tweets.TWEET_USER_TOTALS_SQL),
    (tweets.tweet_bigrams, tweets.TWEET_BIGRAMS_SQL),
    (tweets.tweet_text_length, tweets.TWEET_TEXT_LENGTH_SQL),
    (tweets.tweet_clean, tweets.TWEET_CLEAN_SQL),
    (documents.word_count, documents.WORD_COUNT_SQL),
    (documents.word_top, documents.WORD_TOP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_tweet_rejects(spark):
    # Feed lines made up for the test.
    lines = spark.createDataFrame([
        ('{"id": 1, "created_at": "Sat Jan 10 08:15:02 +0130 2026", "text": "caf\\u00e9 \\ud83d\\ude00", "x": 1}',),
        ('{"id": "2"}',), ('{"id": 3',), ("",), ('[{"id": 4}]',), ('{"id": 5} tail',)], "line string")
    ok, rejects = tweets.parse_tweets(lines)
    rows = ok.collect()
    assert [r["id"] for r in rows] == [1]
    assert rows[0]["text"] == "café \U0001F600"
    assert str(rows[0]["created_at"]) == "2026-01-10 06:45:02"
    assert rejects.count() == 5
