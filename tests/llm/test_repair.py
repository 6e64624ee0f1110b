"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import re

from tablework.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def _search(turns):
    """(cost, audit) of the cheapest edits, the first in ASCII order, from whole strings of edits."""
    @functools.cache
    def best(i, built):
        """Cheapest (cost, letters) for turns ``i`` on, where ``built`` are the initials so far, shortened by whole pairs."""
        found = [(0, "")] if i == len(turns) and re.fullmatch("(s?(ua)+)?", built) else []
        last = built[-1:]
        options = []
        if i < len(turns):
            role, fault = turns[i]
            options.append((2, "D", "", i + 1))
            if fault not in "bd":
                options += [(5 * (fault == "t"), "K", role, i + 1)] + [(1 + 5 * (fault == "t"), "R", r, i + 1) for r in "ua" if r != role]
        if len(built) < 9:
            options += [(5, "I", r, i) for r in "ua"]
        for cost, letter, role, then in options:
            new = built + role
            if re.fullmatch("s?(ua)*u?", new):
                rest = best(then, re.sub("(ua)+(?=ua)", "", new) if letter != "I" else new)
                if rest:
                    found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)

    return best(0, "")


def test_matches_search():
    pick = random.Random(2)
    cases = [list(c) for n in range(3) for c in itertools.product(itertools.product("suax", "bdt."), repeat=n)]
    cases += [[(pick.choice("suuaax"), pick.choice("bdt......")) for _ in range(pick.randrange(3, 12))] for _ in range(400)]
    for turns in cases:
        cost, edits = repair.cheapest_edits(turns)
        assert (cost, "".join(e[0] for e in edits)) == _search(tuple(turns)), turns


# Invented turns with every fault, ties and nulls.
ODD = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 3, "user", " \n"), (1, 6, "user", "Why?"),
    (1, 7, "assistant", "Because\n"),
    (2, None, None, None), (2, None, "tool", "x."), (3, 5, "system", "Be kind."), (4, 0, "assistant", "So."), (4, 1, "user", "No."),
    (None, 1, "user", "Q?"), (None, 2, "assistant", "A. \t"),
]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, cost string")


def test_repaired_turns(spark):
    got = {r["conv_id"]: r for r in repair.repair_conversations(_table(spark, ODD)).collect()}
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (3, 1, 1, 1, 2)
    # Dropping the last question with its cut-off answer costs 4, keeping the answer 5.
    assert (one["cost"], one["audit"], [tuple(t) for t in one["turns"]]) == (
        8, "KKDDDD", [("user", "Hello there."), ("assistant", "Yes!")])
    assert got[2]["audit"] == "DD" and got[2]["turns"] == [] and got[3]["audit"] == "D" and got[2]["gaps"] == 0
    assert got[4]["cost"] == 2 and got[4]["audit"] == "RR"
    assert [tuple(t) for t in got[4]["turns"]] == [("user", "So."), ("assistant", "No.")]
    assert got[None]["cost"] == 0 and len(got[None]["turns"]) == 2


def test_digest_and_empty_table(spark):
    rows = {r["conv_id"]: r["repaired_sha256"] for r in repair.with_digest(repair.repair_conversations(_table(spark, ODD))).collect()}
    assert rows[4] == hashlib.sha256(b"user:So.\nassistant:No.").hexdigest() and rows[2] == hashlib.sha256(b"").hexdigest()
    assert repair.repair_conversations(_table(spark, []).limit(0)).count() == 0


def test_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"turn {i}.") for i in range(30_000)]
    row = repair.repair_conversations(_table(spark, rows[:20_001] + rows[20_002:])).first()
    # One user's turn must go where an answer is missing.
    assert row["cost"] == 2 and row["gaps"] == 1 and row["audit"].count("D") == 1 and len(row["turns"]) == 29_998
