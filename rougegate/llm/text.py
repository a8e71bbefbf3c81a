"""Small helpers for whole texts inside Arrow UDFs.

A word is a run of characters other than the six ASCII white-space
characters.  ``bytes.split()`` splits UTF-8 text at exactly these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes, one at a time; null counts as empty."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def window_ids(ids: np.ndarray, width: int) -> np.ndarray | None:
    """A number for each window of ``width`` ids, equal exactly where windows are equal.

    Windows are numbered over doubled lengths.  None: no window repeats.
    """
    have = 1
    while have < width and len(ids):
        step = min(have, width - have)
        if len(ids) <= step:
            return None
        pairs = ids[:-step].astype(np.int64) * (int(ids.max()) + 1) + ids[step:]
        distinct, ids = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return None
        have += step
    return ids if len(ids) else None


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``width`` that begins at a start."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, size), -1)
    return np.cumsum(edges[:-1]) > 0
