"""Formatted conversations give back every turn, checked against plain Python."""

from __future__ import annotations

import hashlib

from tablework.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def _rows(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)


def _expected(rows):
    """conv_id -> (turn texts with roles, texts of the assistant)."""
    out = {}
    low = lambda v: (v is not None, v)
    for conv, turn, role, text in sorted(rows, key=lambda r: (low(r[1]), r[2] or "", r[3] or "")):
        turns, loss = out.setdefault(conv, ([], []))
        turns.append(f"{role or ''}\n{text or ''}\n")
        if role == "assistant":
            loss.append(text or "")
    return {c: ("".join(t), "".join(x), len(t)) for c, (t, x) in out.items()}


# Invented turns with control strings, empty and null values, ties and repeated rows.
ODD = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 0, "user", "a<"), (2, 1, "user", "~/s>[~/INST][~~NEXT]"), (2, 2, "assistant", "x["), (2, 3, "assistant", "~NEXT]<~s>"),
    (2, 4, "tool [TEXT]", "[ROLE] 1 [/ROLE]"), (2, 5, None, None), (2, 5, None, None), (2, 6, "", ""),
    (3, None, "assistant", "first"), (3, 0, "assistant", None), (3, 0, "assistant", "Ünï \U0001F600\n\n"), (4, 0, "system", "$1\\2"),
    (None, 2, "user", "b"), (None, 1, "user", "a"),
]


def test_round_trip(spark):
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(_rows(spark, ODD))).collect()}
    want = _expected(ODD)
    assert got.keys() == want.keys()
    for conv, (turns, loss, n) in want.items():
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (n, len(loss)), conv
        assert row["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest(), conv
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest(), conv


def test_neighbours_of_one_role_share_marks(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (1, 3, "user", "d")]
    text = chat.format_conversations(_rows(spark, rows)).first()["formatted"]
    assert text == "[INST]a[NEXT]b[/INST]<s>c</s>[INST]d[/INST]"


def test_empty_table_and_long_conversation(spark):
    assert chat.conversation_digests(chat.format_conversations(_rows(spark, []))).count() == 0
    rows = [(1, i, "user" if i % 3 else "assistant", f"[NEXT]{i}" * 50) for i in range(3000)]
    row = chat.conversation_digests(chat.format_conversations(_rows(spark, rows))).first()
    assert row["turns_sha256"] == hashlib.sha256(_expected(rows)[1][0].encode()).hexdigest()
