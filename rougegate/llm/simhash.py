"""Near-duplicate documents by SimHash and pivot distance tables.

A document's fingerprint has 64 bits: each is the majority vote of the hashes
of its word shingles.  Documents whose fingerprints differ in few bits are
near-duplicates.  Distances from each fingerprint to a fixed set of reference
fingerprints (pivots) are computed once; by the triangle inequality, a pair
whose distances to any pivot differ by more than the limit can't be linked,
and only the other pairs are compared bit by bit.

Tables are compared within groups that agree in some blocks of bits, which
every pair within the limit does in at least one way.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rougegate.llm.components import connected_components
from rougegate.llm.text import utf8
from rougegate.session import ensure_checkpoint_dir

SEED = 42
#: Pivots are drawn once from a fixed seed; 24 of them discard most pairs.
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 24, np.uint64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of the text's word shingles, ASCII letters lower-cased.

    A bit is 1 if it is set in over half of the hashes, repeats included.  A
    text of fewer words is one shingle; a text without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, hashes = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    k = min(shingle, len(words))
    found = np.array([hashes(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())],
                     "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(found), 1 << 16):
        bits = np.unpackbits(found[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(found), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long with the same 64 bits; a null text counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64)
                        .view(np.int64))
    return arrow_udf(run, "bigint").asNondeterministic()(text)


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances from each fingerprint to each pivot."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def close_pairs(groups: np.ndarray, prints: np.ndarray, max_bits: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one group whose fingerprints differ in at most ``max_bits`` bits.

    Rows must be sorted by group.  All groups are compared at once: each row
    with the next one, then with the one after that, and so on.
    """
    table, found, step = pivot_table(prints), [], 1
    while len(left := np.flatnonzero(groups[:-step] == groups[step:])):
        for pivot in range(len(PIVOTS)):
            left = left[np.abs(table[left, pivot] - table[left + step, pivot]) <= max_bits]
        near = np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits
        found.append((left[near], left[near] + step))
        step += 1
    both = np.array([np.concatenate(x) for x in zip(*found)] if found else [[], []], np.int64)
    return both[0], both[1]


def _block_keys(prints: Column, max_bits: int) -> Column:
    """One key for each choice of blocks that two close fingerprints may agree in.

    With ``max_bits`` + 3 blocks, at least three blocks have no differing bit.
    """
    n = max_bits + 3
    edges = [64 * k // n for k in range(n + 1)]
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), prints.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def link_fingerprints(prints: DataFrame, max_bits: int = 2, group_limit: int = 512) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_bits`` bits.

    The values must be distinct.  Groups of more than ``group_limit`` values
    (many slightly different copies) are linked in another exact way, through
    the values between two fingerprints, whose number grows with the group
    and not with its square.
    """
    keyed = prints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_bits))
                          .alias("key")).select("fingerprint", "key.*")
    groups = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    shared = keyed.join(groups, ["choice", "bits"]).checkpoint()
    batches = max(1, shared.count() // 200_000)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("choice", "ascending"), ("bits", "ascending")])
        choice, bits = table["choice"].to_numpy(), table["bits"].to_numpy()
        new = np.concatenate([[True], (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])])
        values = table["fingerprint"].to_numpy()
        a, b = close_pairs(np.cumsum(new), values.view(np.uint64), max_bits)
        return pa.table({"a": values[a], "b": values[b]})

    small = (shared.filter(F.col("n") <= group_limit)
             .groupBy(F.pmod(F.xxhash64("choice", "bits"), F.lit(batches)).alias("batch"))
             .applyInArrow(compare, "a bigint, b bigint"))
    large = shared.filter(F.col("n") > group_limit).select("fingerprint").distinct()
    return small.distinct().union(_link_by_midpoints(large, max_bits))


def _link_by_midpoints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links values that share a value about half of ``max_bits`` bits from both.

    Two values within 2r bits have a value between them that is at most r bits
    from each, and all values so near to it are within 2r bits of each other: a
    link from each to the smallest is enough.  With an odd limit, one of the two
    may be one bit further away, so all link to the smallest of the nearer ones.
    """
    value, half = F.col("fingerprint"), max_bits // 2
    flips = [0] + [sum(1 << b for b in bits) for r in range(1, max_bits - half + 1)
                   for bits in combinations(range(64), r)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    around = prints.select("fingerprint", F.explode(F.transform(
        F.array(*[F.lit(f) for f in signed]), lambda f: value.bitwiseXOR(f))).alias("between"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("between"))) <= half
    first = around.groupBy("between").agg(F.min(F.when(near, F.col("fingerprint"))).alias("b"),
                                          F.count("*").alias("n"))
    return (around.join(first.filter("n > 1"), "between").filter("fingerprint <> b")
            .select(F.col("fingerprint").alias("a"), "b").distinct())


def _with_first(marked: DataFrame, max_bits: int) -> DataFrame:
    """Adds ``first``, the smallest ``name`` reachable over links, to ``name`` and ``fingerprint``."""
    values = marked.groupBy("fingerprint").agg(F.min("name").alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(values, max_bits))
    rooted = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.drop("first").join(smallest, "root").select("fingerprint", "first")
    return marked.join(named, "fingerprint")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and null
    only where all of those are null.  Repeated rows stay.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select(F.col("doc_id").alias("name"), fingerprints(F.col("text"), shingle)
                              .alias("fingerprint")).checkpoint()
    return _with_first(marked, max_bits).select(
        F.col("name").alias("doc_id"), "fingerprint", F.col("first").alias("component_id"))


def keep_first(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Null ids come last.  Of rows that share the smallest id, one stays.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # stored, as a row must have the same number when it is dropped
    numbered = documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n")).checkpoint()
    name = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "n")
    marked = numbered.select(name.alias("name"), fingerprints(F.col("row.text"), shingle)
                             .alias("fingerprint")).checkpoint()
    dropped = _with_first(marked, max_bits).filter("name.n <> first.n").select("name.n")
    return numbered.join(dropped, "n", "left_anti").select("row.*")
