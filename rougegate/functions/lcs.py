"""Longest common subsequence over token lists, as Arrow-batched UDFs.

Spark has no LCS built-in (``levenshtein`` and ``array_intersect`` compute
other things), so the two pair measures the scorer needs run in Python:

* :func:`lcs_length` - the LCS length, with the bit-parallel algorithm of
  Allison and Dix (1986) in Hyyro's (2004) form.  One Python big integer
  holds a whole DP column, so a pair costs ``min(m, n)`` big-integer steps of
  ``max(m, n)`` bits; texts are never cut.
* :func:`lcs_alignment` - the shared tokens of one LCS, recovered by walking
  back from ``(m, n)``.  The walk takes an equal pair of tokens, otherwise
  steps back in the reference only when that keeps a strictly longer LCS and
  else in the candidate.  It keeps only every ``sqrt(n)``-th bit-parallel
  column and recomputes the rest block by block, so memory stays near
  ``2 * sqrt(n) * m`` bits per pair.

The module is shipped to executors by value so workers need not have the
package installed.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _match_masks(tokens, wanted) -> dict:
    """Map each token that is also in ``wanted`` to a bit mask of its positions.

    Tokens the other text never contains can never match, so they get no mask.
    """
    positions: dict = {}
    for i, tok in enumerate(tokens):
        if tok in wanted:
            positions.setdefault(tok, []).append(i)
    masks = {}
    for tok, idx in positions.items():
        mask = 0
        for i in idx:
            mask |= 1 << i
        masks[tok] = mask
    return masks


def lcs_len(a, b) -> int:
    """LCS length of two token sequences."""
    if len(a) == 0 or len(b) == 0:
        return 0
    if len(a) < len(b):
        a, b = b, a
    m = len(a)
    full = (1 << m) - 1
    masks = _match_masks(a, set(b))
    v = full
    for tok in b:
        mk = masks.get(tok)
        if mk is None:
            continue
        u = v & mk
        v = ((v + u) | (v - u)) & full
    return m - v.bit_count()


def lcs_common(a, b) -> list:
    """The tokens of one LCS of ``a`` (reference) and ``b`` (candidate).

    Walking back from the end: equal tokens are taken; otherwise the
    reference steps back only if ``T(i-1, j) > T(i, j-1)``, else the candidate.

    The forward pass keeps every ``step``-th bit-parallel column
    (``step = isqrt(n)``); the walk back recomputes one block of ``step``
    columns at a time from the checkpoint below it.  Memory is about
    ``2 * sqrt(n)`` columns of ``m`` bits and time about twice the forward pass,
    so long texts are aligned whole without holding ``n * m`` bits.
    """
    m, n = len(a), len(b)
    if m == 0 or n == 0:
        return []
    full = (1 << m) - 1
    masks = _match_masks(a, set(b))
    step = max(1, math.isqrt(n))

    def advance(v: int, j: int) -> int:
        # Column j from column j - 1, consuming candidate token j.
        mk = masks.get(b[j - 1])
        if mk is None:
            return v
        u = v & mk
        return ((v + u) | (v - u)) & full

    checkpoints = {0: full}
    v = full
    for j in range(1, n + 1):
        v = advance(v, j)
        if j % step == 0:
            checkpoints[j] = v

    block_start = -1
    block: list = []

    def column(j: int) -> int:
        nonlocal block_start, block
        start = (j // step) * step
        if start == j:
            return checkpoints[j]
        if start != block_start:
            v = checkpoints[start]
            block = [v]
            for jj in range(start + 1, min(start + step, n + 1)):
                v = advance(v, jj)
                block.append(v)
            block_start = start
        return block[j - start]

    def table(i: int, j: int) -> int:
        # T(i, j): zero bits among the low i bits of column j.
        if i == 0 or j == 0:
            return 0
        return i - (column(j) & ((1 << i) - 1)).bit_count()

    out = []
    i, j = m, n
    while i > 0 and j > 0:
        if a[i - 1] == b[j - 1]:
            out.append(a[i - 1])
            i -= 1
            j -= 1
        elif table(i - 1, j) > table(i, j - 1):
            i -= 1
        else:
            j -= 1
    out.reverse()
    return out


def _lists(arr) -> list:
    if isinstance(arr, pd.Series):
        return [list(x) if x is not None else [] for x in arr]
    return [x if x is not None else [] for x in arr.to_pylist()]


@F.pandas_udf(T.IntegerType())
def _lcs_length_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_len(x, y) for x, y in zip(_lists(a), _lists(b))],
                     dtype="int32")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _lcs_common_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_common(x, y) for x, y in zip(_lists(a), _lists(b))],
                     dtype=object)


# Marked nondeterministic so the optimizer never duplicates a call into each
# filter that reads the result: a scored batch fans out to four routes and the
# UDF must run once per pair.
_LCS_LENGTH = _lcs_length_udf.asNondeterministic()
_LCS_COMMON = _lcs_common_udf.asNondeterministic()


def lcs_length(ref_tokens: Column, cand_tokens: Column) -> Column:
    """LCS length of two ``array<string>`` columns (NULL arrays count as empty)."""
    return _LCS_LENGTH(ref_tokens, cand_tokens)


def lcs_alignment(ref_tokens: Column, cand_tokens: Column) -> Column:
    """Shared tokens of one LCS of two ``array<string>`` columns."""
    return _LCS_COMMON(ref_tokens, cand_tokens)


__all__ = ["lcs_len", "lcs_common", "lcs_length", "lcs_alignment"]
