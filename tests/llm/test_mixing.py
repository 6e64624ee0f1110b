"""Rates for domains of invented words."""

from __future__ import annotations

import random

import pytest

from tablework.llm import mixing


def _rows(n, seed):
    pick = random.Random(seed)
    out = []
    for i in range(n):
        domain = "a" if pick.random() < 0.8 else "b"
        out.append((i, " ".join(pick.choice([f"{domain}{pick.randrange(40)}", f"both{pick.randrange(40)}"]) for _ in range(pick.randrange(5, 60))), domain))
    return out


def test_targets_are_met_and_held_out_texts_are_told_apart(spark):
    labelled = spark.createDataFrame(_rows(300, 1), "doc_id long, text string, domain string")
    docs = spark.createDataFrame(_rows(900, 2), "doc_id long, text string, truth string")
    rows = mixing.mix_domains(docs, labelled, {"a": 1, "b": 3}).collect()
    total = sum(r["n_tokens"] for r in rows)
    for domain, share in (("a", 0.25), ("b", 0.75)):
        assert sum(r["n_tokens"] * r["rate"] * r["domains"][domain] for r in rows) == pytest.approx(share * total, rel=1e-4)
    assert sum(r["domains"][r["truth"]] > 0.5 for r in rows) > 0.97 * len(rows)
    assert min(r["rate"] for r in rows) >= 0


def test_a_domain_without_target_is_held_at_zero(spark):
    labelled = spark.createDataFrame(_rows(300, 1), "doc_id long, text string, domain string")
    rows = mixing.mix_domains(labelled, labelled, {"b": 1}).collect()
    assert min(r["rate"] for r in rows) >= 0
    assert sum(r["n_tokens"] * r["rate"] * r["domains"]["a"] for r in rows) < 0.02 * sum(r["n_tokens"] for r in rows)
    with pytest.raises(ValueError):
        mixing.mix_domains(labelled, labelled, {"c": 1})


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("x y", "a"), ("z", None), (None, "b")], "text string, domain string")
    docs = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (None, " ", None), (2, "x " * 50_000, 1.0)], "doc_id long, text string, rate double")
    rows = mixing.mix_domains(docs, labelled).collect()
    assert sorted(r["n_tokens"] for r in rows) == [0, 0, 0, 50_000] and all(r["rate"] >= 0 for r in rows)
    assert {r["rate"] for r in mixing.mix_domains(docs, labelled.limit(0)).collect()} == {1.0}
    assert mixing.mix_domains(docs.limit(0), labelled).count() == 0
