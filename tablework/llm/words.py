"""Words and word n-grams of texts as 64-bit hashes, in NumPy arrays.

A word is a run of characters other than the six ASCII white-space ones.  The
hash of a word is taken from running sums over the bytes of many texts at a time,
so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
_GROUP_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = np.ones((2, 1), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits stirred, one to one (two multiply-shift steps)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _powers_to(length: int) -> np.ndarray:
    """Powers of an odd factor, and of its inverse modulo 2**64, for ``length`` places."""
    global _powers
    if _powers.shape[1] < length:
        size = 1 << (length - 1).bit_length()
        steps = np.array([[_ODD], [pow(_ODD, -1, 1 << 64)]], np.uint64).repeat(size, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def _word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``raw`` and the byte at which it starts."""
    codes = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * powers[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


def ngram_hashes(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every run of ``n`` words in order; a shorter text is one run; no words, no runs."""
    width = min(n, len(words))
    if not width:
        return np.empty(0, np.uint64)
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total *= np.uint64(_ODD)
        total += words[k:k + count]
    return mixed(total)


def _groups(texts: Iterable[str | None], lower: bool) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        group.append(raw.lower() if lower else raw)
        size += len(raw) + 1
        if size >= _GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def text_hashes(texts: Iterable[str | None], n: int = SHINGLE_WORDS,
                lower: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashes of its words and of its runs of ``n`` words, both in text order.

    A-Z count as a-z unless ``lower`` is false.  A null text is an empty one.
    """
    for group in _groups(texts, lower):
        words, starts = _word_hashes(b"\n".join(group))
        grams = ngram_hashes(words, n)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(raw) + 1 for raw in group]))
        for low, high in zip(bounds[:-1], bounds[1:]):
            own = words[low:high]
            yield own, grams[low:high - n + 1] if high - low >= n else ngram_hashes(own, n)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
