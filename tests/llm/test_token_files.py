"""Token files give back the ids that the tokenizer makes of whole texts."""

from __future__ import annotations

import functools

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablework.llm import token_files

VOCABULARY = token_files.word_vocabulary_path()


tokenizer = functools.cache(Tokenizer.from_file)


def _ids(text):
    return tokenizer(VOCABULARY).encode(text or "", add_special_tokens=False).ids + [1]


def test_planes_round_trip():
    rng = np.random.default_rng(1)
    for size in (1, 7, 8, 9, 1000):
        ids = rng.integers(0, 2**32, size, dtype=np.uint32)
        for bits, count in ((False, 4), (True, 32)):
            planes = token_files.to_planes(ids, bits)
            assert len(planes) == count and (token_files.from_planes(planes, size) == ids).all()


# Invented texts: control characters, combining marks behind blanks, special tokens, long runs.
ODD = [None, "", " \n\t ", "Don't  stop\r\nnow", "a\x1cb\x85c d e", "x ́y ̧", "ΣΑΣ ΟΔΟΣ'S", "<|endoftext|> a<|endoftext|>b",
       "日本語 текст 😀👍🏽", "İstanbul", "don' t 's", "w" * 5000, " " * 2_000_000 + "end", "word " * 3000, "same", "same"]


@pytest.mark.parametrize("bits", [False, True])
def test_round_trip(spark, tmp_path, bits):
    rows = [(None if i == 4 else 100 - i, text, i) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    path = f"{tmp_path}/blocks"
    token_files.write_token_files(docs, path, VOCABULARY, block_ids=64, bits=bits)
    got = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r["start"])
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    assert [r["doc_id"] for r in got] == [r[0] for r in want]
    run = []
    for row, (_, text, _) in zip(got, want):
        assert row["start"] == len(run) and np.frombuffer(row["ids"], "<u4").tolist() == _ids(text), text
        run += _ids(text)
    part = sorted(token_files.read_ids(spark, path, 50, 4000).collect())
    assert part[0]["start"] == 50 and [i for r in part for i in r["ids"]] == run[50:4000]


def test_whole_table_and_empty_table(spark, sf0001, tmp_path):
    digests = {r["doc_id"]: r for r in token_files.document_token_files(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        found = digests.pop(row["doc_id"])
        assert (found["start"], found["n_tokens"]) == (start, len(_ids(row["text"])))
        start += found["n_tokens"]
    assert not digests
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", VOCABULARY)
    assert token_files.read_documents(spark, f"{tmp_path}/none").count() == 0
