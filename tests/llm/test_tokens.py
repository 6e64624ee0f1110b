"""Context tables against counts made in plain Python."""

from __future__ import annotations

import random

from tablework.llm import tokens
from tablework.llm.secrets import encoding, vocabulary_path


def test_context_table_matches_brute_force(spark):
    pick = random.Random(5)
    lengths = [pick.choice([0, 1, 7, 4095, 4096, 4097, 9000, pick.randrange(60_000)]) for _ in range(700)]
    table = tokens.context_table(tokens.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")))
    got = {r["length"]: r for r in table.collect()}
    assert got.keys() == set(lengths)
    for limit, row in got.items():
        assert row["documents"] == lengths.count(limit)
        assert row["documents_from"] == sum(n >= limit for n in lengths)
        assert row["tokens"] == sum(min(n, limit) for n in lengths)
        assert row["share_within"] == sum(n <= limit for n in lengths) / len(lengths)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(None, 1), ("", 2), ("<|endoftext|>", 3), ("a", 4), ("a", 4), ("a " * 50_000, 5)],
                                 "text string, length int")
    lengths = sorted(r[0] for r in tokens.token_lengths(docs, vocabulary_path()).collect())
    assert lengths[:4] == [0, 0, 1, 1] and 1 < lengths[4] < 20 and lengths[5] >= 50_000
    assert tokens.context_table(tokens.length_histogram(docs.select("length").limit(0))).count() == 0


def test_long_white_space():
    own = encoding(vocabulary_path())
    for space in (" " * 12_000, "\n" * 10_000, " \t\n" * 4000):
        for text in (space, "a" + space, space + "b", "a" + space + "b 1" + space + "\n", "x" + space + "\x1c" + space + "."):
            assert tokens.count_tokens(own, text) == len(own.encode_ordinary(text))
    assert tokens.count_tokens(own, "a" + " " * 2_000_000 + "b") > 2
