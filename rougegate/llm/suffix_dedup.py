"""Removing byte strings that occur more than once in the corpus, by suffix arrays.

A suffix array of everything would not fit anywhere, so texts are first cut
into overlapping passages, such that equal strings of ``width`` bytes always
lie in passages with the same anchor.  (The anchor is the smallest hash of a
short gram within the string; about one byte in 180 is one.)  Passages that
are equal as a whole are repeated as a whole.  Where passages share an anchor
but differ, one of each kind goes to a shard, whose suffix array and common
prefixes tell exactly which strings of ``width`` bytes they share.

A line that many documents have gives each of them its own passage with the
same anchor.  Where these are too many bytes for a shard, the anchor is
crowded: each string of ``width`` bytes in them is hashed and dealt out by its
own hash instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rougegate.llm.document_parts import (ids, in_parts, packed_texts, part_numbers,
                                            unpack_texts)
from rougegate.llm.rolling import BASES, RollingHash
from rougegate.llm.suffix_array import common_prefixes, suffix_array
from rougegate.session import ensure_checkpoint_dir

GRAM = 32
SLICE = 1 << 19  # longer texts are cut into slices that overlap by a string's width
BLOCK_PASSAGES = 1 << 17
BLOCK_STRINGS = 1 << 20
#: An anchor is crowded if its passages have more bytes than this.
ANCHOR_BYTES = 4_000_000
#: A value for each byte, so that the hashes of short grams spread well.
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)

PASSAGES = ["anchor", "content", "doc", "text_hash", "start", "end", "copies"]
FOUND = ["part", "anchor", "doc", "text_hash", "start", "end"]
#: In place of an anchor: a repeated passage, and one whose anchor is crowded.
#: Those that a shard compares have odd anchors.
REPEATED, CROWDED = 0, 2
#: In place of a start: the row holds packed hashes of strings, not a passage.
PACKED = -1
#: Ends a passage in a shard; it occurs in no UTF-8 text.
SEPARATOR = 0xFF


def _schema(names: list[str]) -> str:
    return ", ".join(f"{n} bigint" for n in names)


def cut_passages(text: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and end of each passage of a text.

    Every string of ``width`` bytes lies in the passage of its anchor: the
    leftmost of its grams whose hash is smallest.
    """
    rolling = RollingHash(BYTE_VALUES[text])
    grams = rolling.windows(GRAM)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    span, n = width - GRAM + 1, len(grams)
    ranked = (grams & np.uint64(0xFFFFFFFFFFF00000)) | np.arange(n, dtype=np.uint64)
    rows = np.full(-(-n // span) * span, np.iinfo(np.uint64).max)
    rows[:n] = ranked
    rows = rows.reshape(-1, span)  # the minimum of any window spans two rows at most
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - span + 1], ahead[span - 1:n])
    anchor = (least & np.uint64(0xFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.append(start[1:], len(anchor)) - 1 + width
    return grams[anchor[start]], rolling.parts(start, end), start, end


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _find_passages(width: int):
    """Passages of a task's documents.

    Of equal ones in a block, only the first goes where all passages with its
    anchor meet, with copies = 2.  The others have copies = 0 and are spread.
    """
    def batch_of(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchor, content, doc, text, start, end = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((start, text, doc, content, anchor))
        first = _runs(anchor[order], content[order])
        copies = np.zeros(len(order), np.int64)
        copies[order[first]] = np.minimum(2, np.diff(np.append(first, len(order))))
        anchor = np.where(copies > 0, anchor.view(np.int64), text ^ doc ^ start)
        columns = [anchor, content.view(np.int64), doc, text, start, end, copies]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], PASSAGES)

    def run(batches):
        found, held, seen = [], 0, set()
        for batch in batches:
            for doc, text, value in zip(ids(batch["doc_id"]).tolist(),
                                        batch["text_hash"].to_pylist(),
                                        batch["text"].cast(pa.binary())):
                whole = np.frombuffer(value.as_py(), np.uint8)
                if (doc, text) in seen:
                    continue
                seen.add((doc, text))
                for at in range(0, len(whole) - width + 1, SLICE):
                    anchor, content, start, end = cut_passages(whole[at:at + SLICE + width - 1], width)
                    found.append((anchor, content, np.full(len(start), doc),
                                  np.full(len(start), text), start + at, end + at))
                    held += len(start)
                if held >= BLOCK_PASSAGES:
                    yield batch_of(found)
                    found, held, seen = [], 0, set()
        if found:
            yield batch_of(found)
    return run


def _compare_passages(parts: int):
    """What is repeated among some passages, and what must be looked at in parts.

    All passages of an anchor are there, or if it is crowded, all equal ones.
    """
    def run(table: pa.Table) -> pa.Table:
        known = pc.equal(table["copies"], 0)
        done, table = table.filter(known), table.filter(pc.invert(known))
        columns = [table[c].to_numpy() for c in [*PASSAGES, "crowded"]]
        anchor, content, doc, text, start = columns[:5]
        order = np.lexsort((start, text, doc, content, anchor))
        anchor, content, doc, text, start, end, copies, crowded = (c[order] for c in columns)
        kind = _runs(anchor, content)
        place = np.zeros(len(anchor), bool)
        place[_runs(anchor, content, doc, text, start)] = True  # repeated rows are one place
        if len(kind):
            n = np.maximum(np.add.reduceat(place.astype(np.int64), kind),
                           np.maximum.reduceat(copies, kind))
            repeated = np.repeat(n > 1, np.diff(np.append(kind, len(anchor))))
            kinds = np.bincount(np.searchsorted(_runs(anchor), kind, "right") - 1)
            asked = kind[np.repeat(kinds > 1, kinds) | (crowded[kind] > 0)]
        else:
            repeated, asked = place, kind
        rows = np.concatenate([np.flatnonzero(repeated), asked])
        label = np.concatenate([np.full(int(repeated.sum()), REPEATED),
                                np.where(crowded[asked] > 0, CROWDED, anchor[asked] | 1)])
        doc, text, start, end = (np.concatenate([c[rows], done[n].to_numpy()]) for c, n in (
            (doc, "doc"), (text, "text_hash"), (start, "start"), (end, "end")))
        label = np.concatenate([label, np.full(done.num_rows, REPEATED)])
        return pa.table([part_numbers(doc, text, parts), label, doc, text, start, end], FOUND)
    return run


def _merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as sorted ones that don't touch."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])[:len(start)])
    return start[new], end[np.append(new[1:], len(end)) - 1] if len(start) else end


def _by_document(table: pa.Table) -> dict[tuple[int, int], np.ndarray]:
    """The rows of each document."""
    doc, text = table["doc"].to_numpy(), table["text_hash"].to_numpy()
    order = np.lexsort((text, doc))
    runs = _runs(doc[order], text[order])
    return {(int(doc[order[a]]), int(text[order[a]])): order[a:b]
            for a, b in zip(runs, np.append(runs[1:], len(order)))}


def _pack_strings(found: list[tuple[np.ndarray, ...]], shards: int) -> list[tuple]:
    """Rows with the hashes and places of strings, one row for each shard.

    Of equal strings only the first goes to the shard of their hash, with
    copies = 2.  The others have copies = 0 and go by document.
    """
    first_hash, second_hash, doc, text, start = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((second_hash, first_hash))
    first = _runs(first_hash[order], second_hash[order])
    copies = np.zeros(len(order), np.int64)
    copies[order[first]] = np.minimum(2, np.diff(np.append(first, len(order))))
    shard = np.where(copies > 0, (first_hash >> np.uint64(33)).astype(np.int64), doc ^ text) % shards
    order = np.argsort(shard, kind="stable")
    columns = np.stack([first_hash.view(np.int64), second_hash.view(np.int64), doc, text, start,
                        copies])[:, order]
    edges = np.append(_runs(shard[order]), len(order))
    return [(int(shard[order[a]]) << 8, 0, 0, PACKED, columns[:, a:b].tobytes())
            for a, b in zip(edges, edges[1:])]


def _fetch_passages(width: int, shards: int):
    """The bytes of the passages that shards look at, or the hashes of their strings."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        asked = _by_document(right)
        anchor, start, end = (right[c].to_numpy() for c in ("anchor", "start", "end"))
        rows, strings, held = [], [], 0
        for key, value in unpack_texts(left):
            for i in asked.pop(key, ()):
                piece = value[start[i]:end[i]]
                if anchor[i] != CROWDED:
                    rows.append((anchor[i], *key, start[i], piece))
                    continue
                values = BYTE_VALUES[np.frombuffer(piece, np.uint8)]
                hashes = [RollingHash(values, base).windows(width) for base in BASES]
                n = len(hashes[0])
                strings.append((*hashes, *(np.full(n, k) for k in key), start[i] + np.arange(n)))
                held += n
                if held >= BLOCK_STRINGS:
                    rows += _pack_strings(strings, shards)
                    strings, held = [], 0
        if strings:
            rows += _pack_strings(strings, shards)
        return pa.table([pa.array([r[k] for r in rows], pa.binary() if k == 4 else pa.int64())
                         for k in range(5)], ["anchor", "doc", "text_hash", "start", "bytes"])
    return run


def _repeated_strings(packed: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Document, text hash, start and end of what the packed strings of a shard have twice."""
    found = np.concatenate([np.zeros((6, 0), np.int64),
                            *(np.frombuffer(p, np.int64).reshape(6, -1) for p in packed)], 1)
    found = found[:, np.lexsort((found[1], found[0]))]
    runs = _runs(found[0], found[1])
    if len(runs):
        total = np.repeat(np.add.reduceat(found[5], runs), np.diff(np.append(runs, found.shape[1])))
        found = found[:, (total > 1) | (found[5] == 0)]
    doc, text, start = found[2:5, np.lexsort((found[4], found[3], found[2]))]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (np.diff(start) > width)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[:len(first)] - 1
    return doc[first], text[first], start[first], start[last] + width


def _search_shard(width: int, parts: int):
    """Places of the strings of ``width`` bytes that a shard has twice."""
    def run(table: pa.Table) -> pa.Table:
        packed = pc.equal(table["start"], PACKED)
        strings = _repeated_strings(table.filter(packed)["bytes"].to_pylist(), width)
        table = table.filter(pc.invert(packed))
        start = table["start"].to_numpy()
        pieces = table["bytes"].to_pylist()
        parts_of: list[bytes] = []
        owner: list[tuple[int, int, int, int]] = []  # document, place there, place in the shard
        size = 0
        for key, rows in _by_document(table).items():
            rows = rows[np.argsort(start[rows], kind="stable")]
            reached = -1
            for i in rows:  # passages of one document overlap: each byte comes once
                at, piece = int(start[i]), pieces[i]
                if at > reached:
                    if parts_of:
                        parts_of.append(bytes([SEPARATOR]))
                        size += 1
                    owner.append((*key, at, size))
                    reached = at
                if at + len(piece) > reached:
                    parts_of.append(piece[reached - at:])
                    size += len(parts_of[-1])
                    reached = at + len(piece)
        text = np.frombuffer(b"".join(parts_of), np.uint8)
        order = suffix_array(text)
        shared = common_prefixes(text, order)
        again = np.flatnonzero(shared[order] >= width)
        hits = np.unique(np.concatenate([order[again], order[again - 1]]))
        border = np.append(np.flatnonzero(text == SEPARATOR), len(text))
        hits = hits[border[np.searchsorted(border, hits)] - hits >= width]
        runs = np.flatnonzero(np.concatenate([[True], np.diff(hits) > 1])[:len(hits)])
        begin, last = hits[runs], hits[np.append(runs[1:], len(hits)) - 1] if len(hits) else hits
        of = np.array(owner, np.int64).reshape(-1, 4)
        of = of[np.searchsorted(of[:, 3], begin, "right") - 1]
        begin_there = begin - of[:, 3] + of[:, 2]
        doc, text, start, end = (np.concatenate(c) for c in zip(strings, (
            of[:, 0], of[:, 1], begin_there, begin_there + last - begin + width)))
        return pa.table([part_numbers(doc, text, parts), np.full(len(doc), REPEATED),
                         doc, text, start, end], FOUND)
    return run


def _remove(left: pa.Table, right: pa.Table) -> pa.Table:
    """Texts of one part without their repeated strings."""
    found = _by_document(right)
    start, end = right["start"].to_numpy(), right["end"].to_numpy()
    rows = []
    for key, value in unpack_texts(left):
        at, kept, spans = 0, [], ([], [])
        if key in found:
            spans = _merge(start[found[key]], end[found[key]])
        for a, b in zip(*spans):
            kept.append(value[at:a])
            at = b
        kept = b"".join([*kept, value[at:]])
        rows.append((len(value), len(value) - len(kept), len(spans[0]), kept))
    return pa.table([left["doc_id"], *[pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                     pa.array([r[3] for r in rows], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, width: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if a string of ``width`` bytes over it also starts anywhere
    else, in the same document or another one, its first occurrence included.
    Strings are judged on the input, overlaps count, and none crosses from
    one document to the next.  A null text has no bytes.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    keyed, parts = in_parts(documents)
    shards = 4 * parts
    passages = (keyed.select("doc_id", "text", "text_hash")
                .mapInArrow(_find_passages(width), _schema(PASSAGES)).checkpoint())
    crowded = (passages.filter("copies > 0").groupBy("anchor")
               .agg(F.sum(F.col("end") - F.col("start")).alias("size"))
               .filter(F.col("size") > ANCHOR_BYTES)
               .select("anchor", F.lit(1).cast("bigint").alias("crowded")))
    meet = F.when(F.col("crowded") > 0, F.xxhash64("anchor", "content")).otherwise(F.col("anchor"))
    found = (passages.join(crowded, "anchor", "left").fillna(0, ["crowded"])
             .groupBy(F.pmod(meet, F.lit(parts)).alias("bucket"))
             .applyInArrow(_compare_passages(parts), _schema(FOUND)).checkpoint())
    grouped = packed_texts(keyed).groupBy("part")
    searched = (grouped.cogroup(found.filter(F.col("anchor") != REPEATED)
                                .groupBy(F.col("part").cast("int")))
                .applyInArrow(_fetch_passages(width, shards),
                              _schema(["anchor", "doc", "text_hash", "start"]) + ", bytes binary")
                .groupBy(F.pmod(F.shiftright("anchor", 8), F.lit(shards)).alias("shard"))
                .applyInArrow(_search_shard(width, parts), _schema(FOUND)))
    removed = found.filter(F.col("anchor") == REPEATED).union(searched)
    return grouped.cogroup(removed.groupBy(F.col("part").cast("int"))).applyInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
