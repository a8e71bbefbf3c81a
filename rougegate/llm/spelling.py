"""Grouping spelling variants: words that differ by one character.

A rare word that is one edit away from a much more frequent one is taken for a
variant of it.  Two such words share their first or their second half, so words
meet in groups by half.  Each group is a sorted list.  Words with a common
beginning share the rows of the edit matrix up to there, and a range of the list
is skipped as soon as its common beginning is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rougegate.session import ensure_checkpoint_dir

LETTERS = r"A-Za-zÀ-ÿ"
#: Words that are compared with a sorted list at a time.
QUERIES = 4096


def letter_runs(documents: DataFrame, least_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters of at least that length.

    Only A-Z are made lower case.  A null or empty text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


def _lists(groups: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """For every depth, where ranges of rows with that many equal characters begin."""
    same = codes[1:] == codes[:-1]
    shared = np.where(same.all(1), codes.shape[1], same.argmin(1))
    shared = np.concatenate([[-1], np.where(groups[1:] == groups[:-1], shared, -1)])
    return [np.flatnonzero(shared < depth) for depth in range(codes.shape[1] + 1)]


def one_edit_apart(groups: np.ndarray, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group that differ by one inserted, deleted or replaced character.

    Rows are sorted by group and characters, differ within a group, and end in
    at least two zeros.  The state of a comparison is a row of the edit matrix,
    cut down to the diagonal and its neighbours.
    """
    begins = _lists(groups, codes)
    length = (codes != 0).sum(1)
    for chunk in range(0, len(codes), QUERIES):
        query = np.arange(chunk, min(chunk + QUERIES, len(codes)))
        start = begins[0][np.searchsorted(begins[0], query, "right") - 1]
        below, on, above = np.full(len(query), 2), np.zeros(len(query), int), np.ones(len(query), int)
        for depth in range(codes.shape[1]):
            # the ranges with one more equal character within each range
            ends = np.append(begins[depth], len(codes))
            end = ends[np.searchsorted(begins[depth], start) + 1]
            first = np.searchsorted(begins[depth + 1], start)
            count = np.searchsorted(begins[depth + 1], end) - first
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = begins[depth + 1][np.repeat(first, count) + within]
            query, below, on, above = (np.repeat(x, count) for x in (query, below, on, above))
            char = codes[start, depth]
            over = char == 0  # these words end here
            apart = np.choose(np.clip(length[query] - depth + 1, 0, 2), [below, on, above])
            found = over & (apart == 1) & (np.abs(length[query] - depth) <= 1)
            yield query[found], start[found]
            last = codes.shape[1] - 1
            before, here, after = (codes[query, min(max(depth + i, 0), last)] != char for i in (-1, 0, 1))
            new_below = np.minimum(on + 1, below + before)
            new_on = np.minimum(np.minimum(above, new_below) + 1, on + here)
            new_above = np.minimum(new_on + 1, above + after)
            near = ~over & (np.minimum(np.minimum(new_below, new_on), new_above) <= 1)
            start, query = start[near], query[near]
            below, on, above = new_below[near], new_on[near], new_above[near]
            if not len(query):
                break


def _near_in_bucket(table: pa.Table) -> pa.Table:
    table = table.sort_by([("size", "ascending"), ("group", "ascending"), ("rest", "ascending")])
    sizes, groups = table["size"].to_numpy(), table["group"].to_numpy()
    alike = groups[1:] == groups[:-1]
    paired = np.concatenate([[False], alike]) | np.concatenate([alike, [False]])
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    for size in np.unique(sizes[paired]):  # words of about one length
        at = np.flatnonzero(paired & (sizes == size))
        texts = np.array(table["rest"].take(pa.array(at)).to_pylist(), f"U{size + 3}")
        codes = texts.view(np.uint32).reshape(len(at), -1)
        pairs += [(at[a], at[b]) for a, b in one_edit_apart(groups[at], codes)]
    a, b = (np.concatenate(side) for side in zip(*pairs))
    words = table["word"].combine_chunks()
    return pa.table([words.take(pa.array(a)), words.take(pa.array(b)), table["n"].combine_chunks().take(pa.array(b))],
                    ["word", "near", "n"])


def _halves(rest: Column, size: Column) -> Column:
    """Both ways to share half of ``rest`` with a word whose shorter rest has ``size``."""
    half, length = F.floor(size / 2).cast("int"), F.length(rest)
    first = F.struct(F.lit("first").alias("side"), F.substring(rest, F.lit(1), half).alias("shared"),
                     F.substring(rest, half + 1, length).alias("rest"), (size - half).alias("size"))
    second = F.struct(F.lit("second").alias("side"),
                      F.substring(rest, length - (size - half) + 1, length).alias("shared"),
                      F.substring(rest, F.lit(1), length - (size - half)).alias("rest"), half.alias("size"))
    return F.array(first, second)


def near_words(words: DataFrame, group_rows: int = 50_000, bucket_rows: int = 100_000) -> DataFrame:
    """``word``, ``near`` and the ``n`` of ``near`` for all pairs of words one edit apart.

    ``words`` has distinct ``word`` and their counts ``n``.  Where more than
    ``group_rows`` words share a half, they are parted again by halves of what
    is left, so that no task holds a large group.
    """
    ensure_checkpoint_dir(words.sparkSession)
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    rows = words.filter("word <> ''").select("word", "n", F.col("word").alias("rest"), F.lit(0).cast("bigint").alias("group"), size)
    done = None
    while True:
        rows = rows.withColumn("half", F.explode(_halves(F.col("rest"), F.col("size")))).select(
            "word", "n", "half.rest", "half.size",
            F.xxhash64("group", "size", "half.side", "half.shared").alias("group")).checkpoint()
        # a rest of one character leaves few words that differ
        large = rows.filter("size > 1").groupBy("group").count().filter(F.col("count") > group_rows).select("group")
        large = large.checkpoint()
        small = rows.join(large, "group", "left_anti") if not large.isEmpty() else rows
        done = small if done is None else done.unionByName(small)
        if small is rows:
            break
        rows = rows.join(large, "group")
    buckets = 1 + done.count() // bucket_rows
    return (done.withColumn("bucket", F.pmod("group", F.lit(buckets)))
            .groupBy("bucket").applyInArrow(lambda t: _near_in_bucket(t.drop(["bucket"])),
                                            "word string, near string, n bigint").distinct())


def group_variants(words: DataFrame, least_length: int = 7, least_count: int = 2,
                   factor: int = 10) -> DataFrame:
    """Each distinct word, the frequent word that it is a variant of, and its root.

    ``words`` has one ``word`` a row; nulls and other columns are ignored.  Words
    shorter than ``least_length`` characters or rarer than ``least_count`` are
    left out.  Returns ``word``, its count ``n``, the number of words one edit
    away ``n_near``, and ``form``, the most frequent of these (ties: the first
    in code-point order), if it occurs at least ``factor`` times as often, with
    its count ``form_n``.  ``root`` follows the forms to the last one.
    """
    ensure_checkpoint_dir(words.sparkSession)
    counted = (words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
               .filter(F.col("n") >= least_count).checkpoint())
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= factor * F.col("n")
    found = counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")).checkpoint()
    # forms grow in frequency, so chains are short; each step doubles what it follows
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
