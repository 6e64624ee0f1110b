"""Finds credentials and other random strings in texts.

Three patterns find credentials by their form.  A fourth test needs no pattern: a
tokenizer's vocabulary was fitted to written language and code, so it cuts a
random string into many short tokens.  Long words with few characters per token are
reported unless they are digests or identifiers of a known form.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.storage import free_name
from tablework.sources.tables import read_table

# Credential forms: a named value, a cloud access key, a run of hexadecimal digits.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")

# How the vocabulary's makers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits; UUIDs; digests in base 64 as in integrity attributes.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|sha(256|384|512)-[a-z0-9+/]{43,86}={0,2})")
_MARKS = re.compile(r"[/_=-]+")
LEAST_PIECE = 12
MOST_CHARS_PER_TOKEN = 2.0
VOCABULARY = "byte_bpe_50k.tiktoken"

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (``base64-token rank`` per line), loaded once per process."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                                             special_tokens={})
    return _encodings[path]


def is_random(word: str, tokens: tiktoken.Encoding) -> bool:
    """Whether a word is no known digest or identifier, and a piece of it mixes letters and digits and tokenizes badly.

    Paths, dates and names of versions are short pieces between marks, each of which tokenizes well or is too short to tell.
    """
    return not KNOWN.fullmatch(word) and any(
        len(piece) >= LEAST_PIECE and any(c.isdigit() for c in piece) and any(c.isalpha() for c in piece)
        and len(piece) < MOST_CHARS_PER_TOKEN * len(tokens.encode_ordinary(piece)) for piece in _MARKS.split(word))


def find_secrets(text: str | None, tokens: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every finding in code points, by start and then by kind.

    Matches of one pattern do not overlap; those of different patterns may.  A random
    word is reported only where no pattern has matched.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text) if len(m[0]) >= 32]
    found.sort()
    patterned = iter(found[:])
    current, more = next(patterned, None), []
    for m in CANDIDATE.finditer(text):
        while current and current[1] <= m.start():
            current = next(patterned, None)
        if not (current and current[0] < m.end()) and is_random(m[0], tokens):
            more.append((m.start(), m.end(), 3))
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found + more)]


def with_secrets(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column of ``(start, end, kind)`` for every secret in the whole text.

    Null and empty texts have an empty array.  Rows are kept as they are, repeated ones and ones
    without an id too; a column named ``into`` is replaced.  ``vocabulary`` is the path of
    a tiktoken rank file that every executor can read.
    """
    @F.pandas_udf("array<struct<start long, end long, kind string>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = encoding(vocabulary)
        for texts in batches:
            yield pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t, tokens)] for t in texts])

    return docs.withColumn(into, find(text))


def vocabulary_path(folder: str | None = None) -> str:
    """The default rank file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def secret_digests(found: DataFrame) -> DataFrame:
    """``doc_id``, the number of findings per pattern, a digest of their spans, and all spans as text."""
    spans = F.transform("secrets", lambda s: F.struct(s["kind"].alias("kind"), F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("span")))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", spans.alias("spans")).select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(F.concat_ws(",", base["span"]), 256).alias("base_sha256"),
        F.concat_ws(",", F.col("spans.span")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, as counts, digest and spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return secret_digests(with_secrets(docs, vocabulary_path()))


def drop_documents_with_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` without the documents in which a secret is found."""
    found = free_name(docs, "secrets")
    return with_secrets(docs, vocabulary_path(), into=found).where(F.size(found) == 0).drop(found)
