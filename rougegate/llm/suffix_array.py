"""Suffix arrays by induced sorting, on NumPy arrays.

A suffix is of type S if it is smaller than the one after it, else of type L.
The leftmost S-suffixes of each run (LMS) are sorted first; their order
induces that of all others in two passes over the buckets of first bytes.
"""

from __future__ import annotations

import numpy as np


def _next_true(flags: np.ndarray) -> np.ndarray:
    """For each position, the nearest position from there on where a flag is set."""
    n = len(flags)
    at = np.where(flags, np.arange(n), n)
    return np.minimum.accumulate(at[::-1])[::-1]


def classify(text: np.ndarray) -> np.ndarray:
    """Which suffixes are of type S.  The end of the text is smaller than any byte."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1:] = -1
    return step[_next_true(step != 0)] > 0


class _Buckets:
    """Suffixes waiting in the bucket of their first byte, in the order of arrival."""

    def __init__(self) -> None:
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def add(self, text: np.ndarray, found: np.ndarray) -> None:
        if len(found):
            first = text[found]
            found = found[np.argsort(first, kind="stable")]
            edges = np.concatenate([[0], np.cumsum(np.bincount(first, minlength=256))])
            for c in np.flatnonzero(np.diff(edges)):
                self.waiting[c].append(found[edges[c]:edges[c + 1]])

    def take(self, c: int) -> np.ndarray:
        found, self.waiting[c] = self.waiting[c], []
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _induce(text: np.ndarray, is_s: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    def before(found: np.ndarray, kind: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[is_s[found] == kind]

    large, seeds, small = _Buckets(), _Buckets(), _Buckets()
    seeds.add(text, lms)
    large.add(text, np.array([len(text) - 1]))  # the suffix before the end of the text
    l_part: list[np.ndarray] = []
    for c in range(256):
        rounds = []
        while len(found := large.take(c)):
            rounds.append(found)
            large.add(text, before(found, False))
        l_part.append(np.concatenate(rounds) if rounds else np.zeros(0, np.int64))
        large.add(text, before(seeds.take(c), False))
    parts: list[np.ndarray] = []
    for c in range(255, -1, -1):  # from the largest suffix down
        while len(found := small.take(c)):
            parts.append(found)
            small.add(text, before(found, True))
        found = l_part[c][::-1]
        parts.append(found)
        small.add(text, before(found, True))
    return np.concatenate(parts)[::-1]


def _same_parts(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from a equal those from b."""
    same, open_ = np.ones(len(a), bool), np.arange(len(a))
    step = 0
    while len(open_ := open_[size[open_] > step]):
        equal = text[a[open_] + step] == text[b[open_] + step]
        same[open_[~equal]] = False
        open_, step = open_[equal], step + 1
    return same


def _order(names: np.ndarray, span: int = 1) -> np.ndarray:
    """Ranks of the suffixes of a sequence, where ``names`` rank its spans so far.

    Spans that are still equal are told apart by what follows them: names of
    doubled spans are ranked recursively.
    """
    if len(names) == 0 or int(names.max()) + 1 == len(names):
        return names
    after = np.zeros(len(names), np.int64)
    after[:-span] = names[span:] + 1
    _, doubled = np.unique(names * (len(names) + 1) + after, return_inverse=True)
    return _order(doubled, 2 * span)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), from the smallest to the largest."""
    if not len(text):
        return np.zeros(0, np.int64)
    is_s = classify(text)
    is_lms = np.concatenate([[False], is_s[1:] & ~is_s[:-1]])
    lms = np.flatnonzero(is_lms)
    if len(lms) < 2:
        return _induce(text, is_s, lms)
    sorted_parts = _induce(text, is_s, lms)  # sorts the substrings between LMS positions
    sorted_parts = sorted_parts[is_lms[sorted_parts]]
    size = np.zeros(len(text), np.int64)
    size[lms] = np.append(np.diff(lms) + 1, len(text) - lms[-1])
    a, b = sorted_parts[:-1], sorted_parts[1:]
    same = (size[a] == size[b]) & (a != lms[-1]) & (b != lms[-1])
    same[same] = _same_parts(text, a[same], b[same], size[a[same]])
    name = np.zeros(len(text), np.int64)
    name[sorted_parts] = np.concatenate([[0], np.cumsum(~same)])
    return _induce(text, is_s, lms[np.argsort(_order(name[lms]))])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the common prefix of its suffix and the one before it in order.

    The values are permuted into text order, where each is at least the one
    before it less 1, and exactly that where the two suffixes follow the same
    byte.  Only the other ones are compared.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    inner = (at > 0) & (previous > 0)
    same_byte = np.zeros(n, bool)
    same_byte[inner] = text[at[inner] - 1] == text[previous[inner] - 1]
    alone = np.flatnonzero(~same_byte)
    length = np.zeros(n, np.int64)
    open_, step = alone[previous[alone] >= 0], 0
    while len(open_ := open_[np.maximum(open_, previous[open_]) + step < n]):
        open_ = open_[text[open_ + step] == text[previous[open_] + step]]
        step += 1
        length[open_] = step
    start = np.maximum.accumulate(np.where(same_byte, 0, at))
    return length[start] - (at - start)
