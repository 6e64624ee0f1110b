"""Secrets by pattern and by token efficiency.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tablework.llm import secrets

KEY = "AKIA" + "Q7Z2" * 4
DIGEST = "0123456789abcdef" * 2
RANDOM = "xK9qZ3vB7wLm2TfR8pYd4Hs6"


@pytest.fixture(scope="module")
def tokens():
    return secrets.encoding(secrets.vocabulary_path())


@pytest.mark.parametrize("text,kinds", [
    (None, []), ("", []), ("password = short", []), ("password = longenough", ["assign"]),
    ("Api_Key:'abcd.efgh'", ["assign"]), ("toKen: abcdefghij", []), (f"é {KEY}", ["access"]), ("AKIASHORT", []),
    (f"sum {DIGEST}", ["hex"]), (f"secret={DIGEST}", ["assign", "hex"]), ("123e4567-e89b-12d3-a456-426614174000", []),
    (f"see {RANDOM} now", ["random"]), (f"token={RANDOM}", ["assign"]), ("internationalization_of_2_libraries", []),
    ("token=abc:secret=abcdefgh", ["assign"]),
])
def test_kinds(tokens, text, kinds):
    found = secrets.find_secrets(text, tokens)
    assert [k for _, _, k in found] == kinds


def test_spans_count_code_points(tokens):
    assert secrets.find_secrets(f"\U0001F600é {KEY}.", tokens) == [(3, 23, "access")]


def test_long_text_is_scanned_to_its_end(tokens):
    text = "word " * 200_000 + KEY
    assert secrets.find_secrets(text, tokens) == [(1_000_000, 1_000_020, "access")]


def test_rows_stay_as_they_are(spark):
    rows = [(1, f"token={RANDOM}", "x"), (1, f"token={RANDOM}", "x"), (None, None, None), (2, "clean", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets_ string")
    assert secrets.with_secrets(docs, secrets.vocabulary_path()).select(F.size("secrets")).collect() == [(1,), (1,), (0,), (0,)]
    kept = secrets.drop_documents_with_secrets(spark, docs, "")
    assert kept.columns == docs.columns and sorted(kept.collect(), key=str) == sorted(docs.collect()[2:], key=str)
    assert secrets.with_secrets(docs.limit(0), secrets.vocabulary_path()).count() == 0


def test_digests_of_each_document(spark):
    rows = [(1, f"token={RANDOM} {KEY}, {DIGEST} and {DIGEST}"), (2, f"see {RANDOM}"), (3, "clean"), (4, None), (None, f"a {KEY}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in secrets.secret_digests(secrets.with_secrets(docs, secrets.vocabulary_path())).collect()}

    def want(assign, access, hexadecimal, base, spans=None):
        return assign, access, hexadecimal, hashlib.sha256(base.encode()).hexdigest(), base if spans is None else spans

    assert got == {1: want(1, 1, 2, "assign:0:30,access:31:51,hex:53:85,hex:90:122"), 2: want(0, 0, 0, "", "random:4:28"),
                   3: want(0, 0, 0, ""), 4: want(0, 0, 0, ""), None: want(0, 1, 0, "access:2:22")}
