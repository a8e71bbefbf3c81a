"""Removing word passages that occurred earlier in the corpus.

Every window of ``width`` consecutive words gets a rolling hash.  Windows with
the same hash meet in one bucket, where all but the earliest are marked, and
marked windows of a document merge into the intervals that are removed.

Tasks send windows to the buckets as packed arrays, about ten bytes a window.
A window that repeats within a task's block is marked there and only its
earliest occurrence is sent, so a passage that millions of documents share
reaches its bucket once a block.  The bucket is chosen by a second,
independent hash: the more windows there are, the more bits must agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rougegate.llm.document_parts import (ids, in_parts, packed_texts, part_numbers,
                                            unpack_texts)
from rougegate.llm.rolling import BASES, RollingHash
from rougegate.llm.text import covered

BLOCK_WORDS = 1 << 19

WINDOWS = ("bucket int, hashes binary, doc_ids binary, text_hashes binary, counts binary, "
           "places binary")
MARKS = "part int, doc_ids binary, text_hashes binary, counts binary, places binary"


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers as differences, all low bytes first: small steps compress well."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _by_document(doc: np.ndarray, text: np.ndarray, places: np.ndarray) -> list[bytes]:
    """Places sorted by document, as packed columns with one entry a document.

    Places count on from one document to the next, so that they only grow.
    """
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])]))
    counts = np.diff(np.append(new, len(doc)))
    last = places[new + counts - 1] + 1
    base = np.cumsum(last) - last
    return [pack_numbers(doc[new]), text[new].tobytes(), pack_numbers(np.cumsum(counts)),
            pack_numbers(places + np.repeat(base, counts))]


def _unpack(table: pa.Table) -> list[np.ndarray]:
    """Document id, text hash and place of everything in packed rows."""
    out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    for docs, texts, counts, places in zip(*(table[c].to_pylist() for c in (
            "doc_ids", "text_hashes", "counts", "places"))):
        ends, places = unpack_numbers(counts), unpack_numbers(places)
        counts = np.diff(ends, prepend=0)
        base = np.concatenate([[0], places[ends[:-1] - 1] + 1])
        out.append((np.repeat(unpack_numbers(docs), counts),
                    np.repeat(np.frombuffer(texts, np.int64), counts), places - np.repeat(base, counts)))
    return [np.concatenate(c) for c in zip(*out)]


def _pack_block(docs: dict, width: int, parts: int):
    """Packed rows of one block: windows for buckets, and marks (negative buckets)."""
    keys = sorted(docs)
    sizes = np.array([len(docs[k]) for k in keys])
    values = np.concatenate([docs[k] for k in keys])
    n = np.maximum(sizes - width + 1, 0)  # windows of each document
    if not n.sum():
        return
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(np.cumsum(sizes) - sizes, n) + place
    doc = np.repeat(np.array([k[0] for k in keys], np.int64), n)
    text = np.repeat(np.array([k[1] for k in keys], np.int64), n)
    hashes = RollingHash(values).windows(width)[at]
    second = RollingHash(values, BASES[1]).windows(width)[at]
    _, first = np.unique(hashes, return_index=True)
    first.sort()
    later = np.ones(len(hashes), bool)
    later[first] = False
    bucket = ((second[first] >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)
    order = first[np.argsort(bucket, kind="stable")]
    edges = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=parts))])
    for b in np.flatnonzero(np.diff(edges)):
        rows = order[edges[b]:edges[b + 1]]
        yield int(b), hashes[rows].tobytes(), *_by_document(doc[rows], text[rows], place[rows])
    if later.any():
        yield (int(keys[0][1] % parts), b"",
               *_by_document(doc[later], text[later], place[later]))


def _hash_windows(width: int, parts: int):
    def run(batches):
        def packed(docs):
            rows = list(_pack_block(docs, width, parts))
            names = [c.split()[0] for c in WINDOWS.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.binary() if k else pa.int32())
                 for k in range(6)], names)

        docs, held = {}, 0
        for batch in batches:
            for doc, text, value in zip(ids(batch["doc_id"]).tolist(),
                                        batch["text_hash"].to_pylist(),
                                        batch["text"].cast(pa.binary())):
                words = value.as_py().split()
                docs[doc, text] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64,
                                              len(words))
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield packed(docs)
                    docs, held = {}, 0
        if docs:
            yield packed(docs)
    return run


def _mark_repeats(parts: int):
    """All windows of one bucket: marks those that have an earlier equal one."""
    def run(table: pa.Table) -> pa.Table:
        known = np.array([len(h) == 0 for h in table["hashes"].to_pylist()], bool)
        done = _unpack(table.filter(pa.array(known)))
        table = table.filter(pa.array(~known))
        doc, text, place = _unpack(table)
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        often = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] \
            if len(order) else order
        hashes, doc, text, place = hashes[often], doc[often], text[often], place[often]
        order = np.lexsort((place, text, doc, hashes))
        hashes, doc, text, place = hashes[order], doc[order], text[order], place[order]
        start = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
        head = np.flatnonzero(start)[np.cumsum(start) - 1] if len(hashes) else order
        later = (doc != doc[head]) | (text != text[head]) | (place != place[head])
        doc, text, place = (np.concatenate([a, b[later]]) for a, b in zip(done, (doc, text, place)))
        part = part_numbers(doc, text, parts)
        order = np.lexsort((place, text, doc, part))
        doc, text, place, part = doc[order], text[order], place[order], part[order]
        edges = np.searchsorted(part, np.arange(parts + 1))
        rows = [(int(p), *_by_document(*(a[edges[p]:edges[p + 1]] for a in (doc, text, place))))
                for p in np.flatnonzero(np.diff(edges))]
        return pa.table([pa.array([r[k] for r in rows], pa.binary() if k else pa.int32())
                         for k in range(5)], [c.split()[0] for c in MARKS.split(", ")])
    return run


def _remove(width: int):
    """Texts of one part with the marks of its documents."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        doc, text, place = _unpack(right)
        order = np.lexsort((text, doc))
        doc, text, place = doc[order], text[order], place[order]
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])]
                                            )[:len(doc)])
        marks = {(int(doc[a]), int(text[a])): place[a:b]
                 for a, b in zip(new, np.append(new[1:], len(doc)))}
        rows = []
        for key, text in unpack_texts(left):
            words = text.split()
            n = len(words)
            if key in marks:
                gone = covered(marks[key], width, n)
                words = [words[i] for i in np.flatnonzero(~gone)]
            rows.append((n, n - len(words), b" ".join(words)))
        return pa.table({"doc_id": left["doc_id"],
                         "n_words": pa.array([r[0] for r in rows], pa.int64()),
                         "n_removed": pa.array([r[1] for r in rows], pa.int64()),
                         "kept": pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())})
    return run


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by spaces.

    A word goes if a window over it also starts earlier: in a document with a
    smaller id, or further up in the same one.  Windows are judged on the
    input, not on what is left.  Null ids come last, a null text has no words.
    """
    keyed, parts = in_parts(documents)
    marks = (keyed.select("doc_id", "text", "text_hash")
             .mapInArrow(_hash_windows(width, parts), WINDOWS)
             .groupBy("bucket").applyInArrow(_mark_repeats(parts), MARKS))
    return (packed_texts(keyed).groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(
        _remove(width), "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
