"""Repairs conversations with the fewest and cheapest edits.

A sound conversation starts with at most one system turn, followed by pairs of a user's and an assistant's turn.  Each turn can
be kept (K), given the other role (R, cost 1) or deleted (D, cost 2), and an empty turn can be inserted anywhere (I, cost 5).
Blank and repeated turns must go; keeping one that breaks off costs 5 more.

The cheapest edits come from a dynamic programme over four states: what the repaired part ends with.  It runs backwards
and keeps its costs only at every ``sqrt(n)``-th turn.  The walk forwards computes one stretch after the other again from
there, and takes the edit that is first in ASCII order among those that keep the total lowest.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
_INF = math.inf
# States: nothing yet, after the system's turn, after a user's, after an assistant's.
_AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_EXPECTED = "uuau"
_INSERTED = tuple(_AFTER[role][state] for state, role in enumerate(_EXPECTED))
_DELETE, _INSERT, _RENAME, _BROKEN = 2, 5, 1, 5
_ROLES = {"u": "user", "a": "assistant"}
_RESULT = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "places array<int>, roles array<string>")


def _choices(role: str, fault: str, state: int) -> list[tuple[str, float, int]]:
    """What can be done with a turn in a state: letter, cost and next state, in the order of the letters."""
    found = [("D", _DELETE, state)]
    if fault not in "bd":
        extra = _BROKEN if fault == "t" else 0
        if _AFTER.get(role, (None,) * 4)[state] is not None:
            found.append(("K", extra, _AFTER[role][state]))
        if role != _EXPECTED[state]:
            found.append(("R", extra + _RENAME, _INSERTED[state]))
    return found


# For every role and fault the choices of the four states.
_TABLE = {(role, fault): [_choices(role, fault, state) for state in range(4)] for role in "suax" for fault in "bdt."}


def _with_inserts(costs: list[float]) -> list[float]:
    user, assistant = min(costs[2], costs[3] + _INSERT), min(costs[3], costs[2] + _INSERT)
    return [min(costs[0], user + _INSERT), min(costs[1], user + _INSERT), user, assistant]


_AT_END = _with_inserts([0, _INF, _INF, 0])


def _before(turn: tuple[str, str], after: list[float]) -> list[float]:
    """Least costs from each state before a turn, given those after it."""
    return _with_inserts([min([cost + after[state] for _, cost, state in choices]) for choices in _TABLE[turn]])


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, list[tuple[str, int, str | None]]]:
    """The least cost, and the edits: letter, number of the turn (for an insertion: of the turn behind it) and new role's initial.

    ``turns`` are pairs of a role's initial (``s``, ``u``, ``a``, or ``x`` for any other) and a fault (``b`` blank, ``d`` duplicate,
    ``t`` truncated, or ``.``).
    """
    step = math.isqrt(len(turns)) + 1
    costs, kept = _AT_END, {len(turns): _AT_END}
    for i in range(len(turns) - 1, -1, -1):
        costs = _before(turns[i], costs)
        if i % step == 0:
            kept[i] = costs
    total, state, edits = costs[0], 0, []
    for low in range(0, len(turns), step):
        high = min(low + step, len(turns))
        stretch = [kept[high]]
        for i in range(high - 1, low - 1, -1):
            stretch.append(_before(turns[i], stretch[-1]))
        stretch.reverse()
        for i in range(low, high):
            here, after = stretch[i - low], stretch[i - low + 1]
            while True:
                tight = [(letter, then) for letter, cost, then in _TABLE[turns[i]][state] if cost + after[then] == here[state]]
                if (not tight or tight[0][0] > "I") and here[_INSERTED[state]] + _INSERT == here[state]:
                    edits.append(("I", i, _EXPECTED[state]))
                    state = _INSERTED[state]
                    continue
                letter, next_state = tight[0]
                edits.append((letter, i, _EXPECTED[state] if letter == "R" else None))
                state = next_state
                break
    while _AT_END[state]:
        edits.append(("I", len(turns), _EXPECTED[state]))
        state = _INSERTED[state]
    return int(total), edits


def _repaired(initials: str, faults: str, contents: list[str]) -> dict:
    seen, turns = set(), []
    for role, fault, content in zip(initials, faults, contents):
        turns.append((role if role in "sua" else "x", "d" if fault != "b" and content in seen else fault))
        seen.add(content)
    cost, edits = cheapest_edits(turns)
    found = [fault for _, fault in turns]
    left = [edit for edit in edits if edit[0] != "D"]
    return {"blank": found.count("b"), "duplicate": found.count("d"), "truncated": found.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": "".join(letter for letter, _, _ in edits),
            "places": [0 if letter == "I" else i + 1 for letter, i, _ in left], "roles": [_ROLES.get(role) for _, _, role in left]}


def _repair(initials: pd.Series, faults: pd.Series, contents: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_repaired(*row) for row in zip(initials, faults, contents)], columns=[c.split()[0] for c in _RESULT.split(", ")])


def _fault(text: Column) -> Column:
    visible = F.rtrim(text, F.lit(_SPACE))
    return F.when(visible == "", "b").when(F.right(visible, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns (conv_id, turn, role, text)``: its faults, the cheapest repair and the repaired ``turns``.

    ``gaps`` are turn numbers missing between the smallest and the largest.  A turn's first fault counts: ``blank``, ``duplicate`` (role and
    text seen earlier) or ``truncated`` (no full stop, exclamation or question mark at its end).  ``illegal`` are neighbours whose roles may not follow each
    other.  ``audit`` holds the edits' letters in order.

    Rows are taken by ``turn``, then role, then text, nulls first; a null text is an empty one, and a null role is an unknown one.  Rows with a
    null ``conv_id`` form one conversation.  Repeated rows are duplicates, other columns are ignored, an empty table gives no
    rows.  A conversation is one training text and so one row; it must fit into a task's memory.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    initial = lambda row: F.when(row["role"] == "", " ").otherwise(F.left(row["role"], F.lit(1)))
    judged = gathered.withColumn("repair", F.pandas_udf(_repair, _RESULT)(
        F.array_join(F.transform("rows", initial), ""), F.array_join(F.transform("rows", lambda r: _fault(r["text"])), ""),
        F.transform("rows", lambda r: F.sha2(F.concat(r["role"], F.lit("\0"), r["text"]), 256))))
    numbers = F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull()))
    source = lambda place: F.get(F.col("rows"), place - 1)
    return judged.select(
        "conv_id", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        "repair.blank", "repair.duplicate", "repair.truncated", "repair.illegal", "repair.cost", "repair.audit",
        F.zip_with("repair.places", "repair.roles", lambda place, role: F.struct(
            F.coalesce(role, source(place)["role"]).alias("role"),
            F.coalesce(source(place)["text"], F.lit("")).alias("text"))).alias("turns"))


def with_digest(repaired: DataFrame) -> DataFrame:
    """``turns`` replaced by ``repaired_sha256``, the digest of their ``role:text`` lines."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
