"""A Merkle tree over a table: one digest for all rows, and proofs that a row belongs to it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree.  A node is the SHA-256 digest of its
children's digests as hexadecimal text.  Such a digest fills one block of SHA-256, so the hash's inner state can be copied between two
children.  Every parent keeps its states before each child slot.  To see what a changed leaf does to the root, the
state before its slot is resumed with the new digest and the siblings to the right; those to the left need not be read.

The tree is built in blocks of neighbouring leaves, ``LEVELS`` steps high.  The blocks' roots are the leaves of the next tier, so a group of any
size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import written
from tablework.operators.relational import consecutive_index

FANOUT, LEVELS = 2, 12

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, p))]
# SHA-256 starts from the fractions of the first square roots; its rounds add those of the cube roots.
_INITIAL = np.array([int(p ** 0.5 * 2 ** 32) % 2 ** 32 for p in _PRIMES[:8]], np.uint32)[:, None]
_ROUNDS = np.array([int(p ** (1 / 3) * 2 ** 32) % 2 ** 32 for p in _PRIMES], np.uint32)
_HEX = np.array([int.from_bytes(f"{v:04x}".encode(), "big") for v in range(1 << 16)], np.uint32)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> np.uint32(bits)) | (x << np.uint32(32 - bits))


def resumed(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256 states, one per column of ``state`` (8 words), after one more block (16 words) each."""
    words = list(np.broadcast_to(block, (16, state.shape[1])))
    a, b, c, d, e, f, g, h = state
    for i, constant in enumerate(_ROUNDS):
        if i > 15:
            early, late = words[i - 15], words[i - 2]
            words.append(words[i - 16] + words[i - 7] + (_turned(early, 7) ^ _turned(early, 18) ^ (early >> np.uint32(3)))
                         + (_turned(late, 17) ^ _turned(late, 19) ^ (late >> np.uint32(10))))
        mixed = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (g ^ (e & (f ^ g))) + constant + words[i]
        top = (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = mixed + top, a, b, c, d + mixed, e, f, g
    return state + np.array([a, b, c, d, e, f, g, h])


def _text(digests: np.ndarray) -> np.ndarray:
    """Digests (8 words a column) as hexadecimal text: a whole block of 16 words."""
    return np.stack([_HEX[digests >> np.uint32(16)], _HEX[digests & np.uint32(0xFFFF)]], axis=1).reshape(16, -1)


def _end(children: np.ndarray) -> np.ndarray:
    """The last block of a hash over so many digests: a one bit, zeros, and the length in bits."""
    block = np.zeros((16, len(children)), np.uint32)
    block[0], block[15] = 1 << 31, children * 512
    return block


def _words(digests: Iterable[str]) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(bytes.fromhex("".join(digests)), ">u4").astype(np.uint32).reshape(-1, 8).T)


def _names(digests: np.ndarray) -> list[str]:
    text = digests.T.astype(">u4").tobytes().hex()
    return [text[i:i + 64] for i in range(0, len(text), 64)]


def grown(leaves: np.ndarray, height: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The levels of digests above ``leaves``, these included, and per level of parents the states before each child slot.

    There are ``height`` steps; if that is negative, the tree ends where one node is left.
    """
    levels, states = [leaves], []
    while len(states) < height or (height < 0 and levels[-1].shape[1] > 1):
        below = levels[-1]
        parents = -(-below.shape[1] // FANOUT)
        state, before = np.repeat(_INITIAL, parents, axis=1), []
        for slot in range(FANOUT):
            before.append(state.copy())
            children = below[:, slot::FANOUT]
            if children.shape[1]:
                state[:, :children.shape[1]] = resumed(state[:, :children.shape[1]], _text(children))
        states.append(np.array(before))
        levels.append(resumed(state, _end(np.minimum(FANOUT, below.shape[1] - FANOUT * np.arange(parents)))))
    return levels, states


def _unpacked(size: int, digests: bytes, states: bytes) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """What ``grown`` returned, from its arrays end to end."""
    digests, states, levels, before = np.frombuffer(digests, np.uint32), np.frombuffer(states, np.uint32), [], []
    while len(digests):
        levels.append(digests[:8 * size].reshape(8, size))
        digests, size = digests[8 * size:], -(-size // FANOUT)
        if len(digests):
            before.append(states[:8 * size * FANOUT].reshape(FANOUT, 8, size))
            states = states[8 * size * FANOUT:]
    return levels, before


def _grow(leaves: pd.Series, heights: pd.Series) -> pd.DataFrame:
    rows = []
    for digests, height in zip(leaves, heights):
        levels, states = grown(_words(digests), height)
        rows.append((_names(levels[-1])[0], b"".join(x.tobytes() for x in levels), b"".join(x.tobytes() for x in states)))
    return pd.DataFrame(rows, columns=["top", "digests", "states"])


def _steps(size: pd.Series, digests: pd.Series, states: pd.Series, path: pd.Series) -> pd.Series:
    """For each leaf of a block the steps to the root: state before its slot, the slot, and its siblings.

    A tier above the first has one leaf for thousands of rows, so plain loops do.
    """
    def steps(size: int, digests: bytes, states: bytes, above: list[str]) -> list[list[str]]:
        levels, before = _unpacked(size, digests, states)
        names, saved = [_names(x) for x in levels], [[_names(slot) for slot in x] for x in before]
        found = []
        for leaf in range(size):
            path = []
            for level, slots in zip(names, saved):
                parent, slot = divmod(leaf, FANOUT)
                siblings = level[parent * FANOUT:(parent + 1) * FANOUT]
                path.append(" ".join([slots[slot][parent], str(slot), *siblings[:slot], *siblings[slot + 1:]]))
                leaf = parent
            found.append([*path, *above])
        return found

    return pd.Series([steps(*row) for row in zip(size, digests, states, path)])


def _fold(leaves: pd.Series, digests: pd.Series, states: pd.Series, path: pd.Series) -> pd.DataFrame:
    """The roots that come out if single leaves of a block are replaced, and the digests of their siblings up to the root."""
    rows = []
    for replaced, nodes, saved, above in zip(leaves, digests, states, path):
        current, leaf = _words(replaced), np.arange(len(replaced))
        proofs = [hashlib.sha256() for _ in replaced]
        for level, before in zip(*_unpacked(len(replaced), nodes, saved)):
            names = [name.encode() for name in _names(level)]
            parent, slot = np.divmod(leaf, FANOUT)
            children = np.minimum(FANOUT, level.shape[1] - parent * FANOUT)
            for proof, first, own in zip(proofs, (parent * FANOUT).tolist(), leaf.tolist()):
                for sibling in range(first, min(first + FANOUT, len(names))):
                    if sibling != own:
                        proof.update(names[sibling])
            current = resumed(before[slot, :, parent].T, _text(current))
            for right in range(1, FANOUT):
                there = np.flatnonzero(slot + right < children)
                current[:, there] = resumed(current[:, there], _text(level[:, leaf[there] + right]))
            current, leaf = resumed(current, _end(children)), parent
        for step in above:
            state, slot, *siblings = step.split(" ")
            current = resumed(np.repeat(_words([state]), len(proofs), axis=1), _text(current))
            for right in siblings[int(slot):]:
                current = resumed(current, _text(_words([right])))
            current = resumed(current, _end(np.full(len(proofs), len(siblings) + 1)))
            for proof in proofs:
                proof.update("".join(siblings).encode())
        rows.append((_names(current), [proof.hexdigest() for proof in proofs]))
    return pd.DataFrame(rows, columns=["folded", "proofs"])


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as text after its length in bytes and a colon, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _tiers(nodes: DataFrame, height: int, keep: tuple[str, ...] = ()) -> list[DataFrame]:
    """Neighbouring nodes ``(tree, place, nodes, digest)`` in blocks with the tree above them, tier by tier until every tree is one block."""
    grow, span = F.pandas_udf(_grow, "top string, digests binary, states binary"), FANOUT ** height
    tiers = []
    while True:
        gathered = nodes.groupBy("tree", "nodes", F.floor(F.col("place") / span).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", *keep))).alias("leaves"))
        blocks = gathered.withColumn("above", grow("leaves.digest", F.when(F.col("nodes") <= span, -1).otherwise(height)))
        tiers.append(written(blocks, "manifest"))
        if not tiers[-1].where(F.col("nodes") > span).limit(1).count():
            return tiers
        nodes, keep = tiers[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / span).alias("nodes"),
                                       F.col("above.top").alias("digest")), ()


def _descend(tier: DataFrame, paths: DataFrame) -> DataFrame:
    """The leaves of a tier with their ``steps`` to the root, from those of its blocks ``(tree, block, steps)``."""
    steps = F.pandas_udf(_steps, "array<array<string>>")(F.size("leaves"), "above.digests", "above.states", "steps")
    found = tier.join(paths, ["tree", "block"]).select("tree", F.explode(F.arrays_zip("leaves", steps.alias("steps"))).alias("leaf"))
    return found.select("tree", "leaf.leaves.*", "leaf.steps")


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf", replacement: str = "replacement",
               height: int = LEVELS) -> DataFrame:
    """Adds to every row its place in the tree over all rows, and what its replacement would make of the root.

    ``leaf`` and ``replacement`` hold digests.  The rows of one ``group`` form a tree in the order of ``order``, then of their digests; the
    groups' roots form the last one in the order of ``group`` (nulls first, text bytewise).  Neighbours are joined in runs of ``FANOUT``
    until one node is left; a run at the end may be shorter, even one node.  New columns: ``subroot`` and ``root``,
    ``proof_sha256`` (digest of all siblings on the way to the root, from left to right) and ``folded_root``.  Columns besides these four and the
    named ones are dropped.  Repeated rows are separate leaves, and an empty table has no rows.
    """
    named = rows.select(F.col(group).alias("group"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.col(replacement).alias("changed"))
    numbered = consecutive_index(written(named, "leaves"), ["group", "key", "digest"], "index")
    groups = numbered.groupBy("group").agg(F.min("index").alias("tree"), F.count("*").alias("nodes"))
    placed = numbered.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("index") - F.col("tree")).alias("place"), "nodes", "digest", "group", "key", "changed")
    tiers = _tiers(placed, height, ("group", "key", "changed"))
    subroots = tiers[-1].select(F.col("tree").alias("of"), F.col("above.top").alias("digest"))
    top_tiers = _tiers(consecutive_index(subroots, ["of"], "place").select(
        F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("nodes"), "digest", "of"), height, ("of",))
    root = top_tiers[-1].select("tree", "block", F.array().cast("array<string>").alias("steps"))
    for tier in reversed(top_tiers[1:]):
        root = _descend(tier, root).select("tree", F.col("place").alias("block"), "steps")
    roots = _descend(top_tiers[0], root).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "steps")
    paths = roots.select("tree", F.lit(0).cast("long").alias("block"), "steps")
    for tier in reversed(tiers[1:]):
        paths = _descend(tier, paths).select("tree", F.col("place").alias("block"), "steps")
    fold = F.pandas_udf(_fold, "folded array<string>, proofs array<string>")
    folded = tiers[0].join(paths, ["tree", "block"]).join(roots.drop("steps"), "tree").withColumn(
        "fold", fold("leaves.changed", "above.digests", "above.states", "steps"))
    leaves = folded.select("subroot", F.explode(F.arrays_zip(
        "leaves", F.col("fold.folded").alias("folded"), F.col("fold.proofs").alias("proofs"))).alias("row"))
    top = top_tiers[-1].select(F.col("above.top").alias("root"))
    return leaves.crossJoin(F.broadcast(top)).select(
        F.col("row.leaves.group").alias(group), F.col("row.leaves.key").alias(order), F.col("row.leaves.digest").alias(leaf),
        F.col("row.leaves.changed").alias(replacement), "subroot", "root", F.col("row.proofs").alias("proof_sha256"),
        F.col("row.folded").alias("folded_root"))
