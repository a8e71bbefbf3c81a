"""Mining hard negatives by a vertical scan of vectors, after BOND.

For an anchor, the positives are the vectors of its own label that score best.
A hard negative of a positive is a vector of another label that scores almost
as well: within a window given in percent of the positive's score.

Vectors are stored by dimension.  A scan reads the dimensions in the order of
the anchor's largest components.  After every few dimensions, the least and most
that the others can still add bound each vector's score, and vectors that can't
matter are dropped.  Scores of those left at the end are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Dimensions read between two looks at the bounds.
STEP = 8

FOUND = "anchor_id bigint, anchor_hash bigint, window int, vec_id bigint, score bigint"


def scan(columns: np.ndarray, anchor: np.ndarray,
         stays: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the vectors that ``stays`` never drops.

    ``columns`` has one row for each dimension.  ``stays`` gets the least and
    the most that each remaining vector can score.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor[order] * np.stack([columns.min(1), columns.max(1)])[:, order], axis=0)
    rest = np.concatenate([np.cumsum(ends[:, ::-1], 1)[:, ::-1], np.zeros((2, 1), ends.dtype)], 1)
    left, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    for done in range(0, len(order), STEP):
        read = order[done:done + STEP]
        part = columns[read] if len(left) == columns.shape[1] else columns[np.ix_(read, left)]
        score = score + anchor[read] @ part
        least, most = rest[:, min(done + STEP, len(order))]
        keep = stays(score + least, score + most)
        left, score = left[keep], score[keep]
        if not len(left):
            break
    return left, score


def best_of(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what may be among the k highest scores."""
    def stays(least, most):
        if len(least) <= k:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -k)[-k]
    return stays


def best_within(windows: np.ndarray, k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what may be among the k highest scores within one of the windows."""
    def stays(least, most):
        keep = np.zeros(len(least), bool)
        for low, high in windows:
            sure = least[(least >= low) & (most <= high)]
            if len(sure) >= k:
                low = np.partition(sure, -k)[-k]
            keep |= (most >= low) & (least <= high)
        return keep
    return stays


def _first(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    order = np.lexsort((ids[places], -scores))[:k]
    return ids[places[order]], scores[order]


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, block: int) -> DataFrame:
    """Each anchor's first k rows of its own label, or of others within its ``windows``.

    Anchors and rows are dealt out to blocks, and every block of anchors meets
    every block of rows in a task of its own.
    """
    def blocks(df: DataFrame) -> int:
        return 1 + (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // block

    def deal(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    across, down = blocks(rows), blocks(anchors)
    left = deal(anchors.withColumn("dims", F.size("vector")), "a", down, "b", across)
    renewed = [F.col(c).alias(c) for c in rows.columns]  # the anchors come from the same table
    right = deal(rows.select(*renewed, F.size("vector").alias("dims")), "b", across, "a", down)

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            dims = left["dims"][0].as_py()
            asked, held = _matrix(left["vector"], dims), _matrix(right["vector"], dims)
            peak = [float(np.abs(m).max(initial=0)) for m in (asked, held)]
            if peak[0] * peak[1] * dims < 2 ** 52:  # exact in floating point, and faster
                asked, held = asked.astype(float), held.astype(float)
            labels, ids = right["label"].to_numpy(), right["vec_id"].to_numpy()
            of, who, hashes = (left[c].to_numpy() for c in ("label", "vec_id", "anchor_hash"))
            for label in np.unique(of):
                chosen = np.flatnonzero((labels == label) == same_label)
                if not len(chosen):
                    continue
                columns, names = np.ascontiguousarray(held[chosen].T), ids[chosen]
                for i in np.flatnonzero(of == label):
                    wide = np.array(left["windows"][i].as_py(), np.int64).reshape(-1, 2)
                    if same_label:  # one more than asked for, as the anchor may be among them
                        own = int((names == who[i]).sum())
                        places, scores = scan(columns, asked[i], best_of(k + own))
                        wide = np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]])
                    else:
                        places, scores = scan(columns, asked[i], best_within(wide, k))
                    places, scores = places[names[places] != who[i]], scores[names[places] != who[i]]
                    scores = scores.astype(np.int64)
                    for w, (low, high) in enumerate(wide):
                        fits = (scores >= low) & (scores <= high)
                        best, score = _first(places[fits], scores[fits], names, k)
                        out.append((np.full(len(best), who[i]), np.full(len(best), hashes[i]),
                                    np.full(len(best), w), best, score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(),
                                                                 pa.int64(), pa.int64()])],
                        ["anchor_id", "anchor_hash", "window", "vec_id", "score"])

    found = (left.groupBy("dims", "a", "b").cogroup(right.groupBy("dims", "a", "b"))
             .applyInArrow(solve, FOUND))
    order = W.partitionBy("anchor_id", "anchor_hash", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, block: int = 1 << 19) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers whose
    products fit into 64 bits).  A positive is one of the ``positives`` best
    rows of the anchor's label.  Its negatives are the best ``negatives`` rows of
    other labels that score from ``low`` to ``high`` percent of it.  Ties go to
    the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null take no part.
    Vectors meet only others of their length.  Rows that repeat an id count as
    separate rows, but never for an anchor of that id; anchors that repeat a
    whole row are one anchor.  Other columns are ignored.  ``block`` is how many
    numbers of vectors one task takes in from either side.
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "vector",
                          is_anchor.alias("is_anchor")).dropna(subset=["vec_id", "label", "vector"])
    no_windows = F.array().cast("array<array<bigint>>")
    anchors = (rows.filter("is_anchor").drop("is_anchor").dropDuplicates(["vec_id", "label", "vector"])
               .withColumn("anchor_hash", F.xxhash64("label", "vector")).withColumn("windows", no_windows))
    rows = rows.drop("is_anchor")
    best = _search(anchors, rows, True, positives, block)
    # the whole numbers from low to high percent of the score; none if it is negative
    window = F.expr(f"""array(-((-{low} * score - pmod(-{low} * score, 100)) div 100),
                              ({high} * score - pmod({high} * score, 100)) div 100)""")
    wanted = best.groupBy("anchor_id", "anchor_hash").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.col("vec_id").alias("positive_id"), "score", window.alias("range")))).alias("positives"))
    wanted = wanted.withColumnRenamed("anchor_hash", "_hash")
    asked = (anchors.drop("windows").join(wanted, (F.col("vec_id") == F.col("anchor_id"))
                                          & (F.col("anchor_hash") == F.col("_hash")))
             .withColumn("windows", F.col("positives.range")))
    worst = _search(asked.drop("positives", "anchor_id", "_hash"), rows, False, negatives, block)
    return worst.join(wanted.withColumnRenamed("anchor_id", "_id"),
                      (F.col("anchor_id") == F.col("_id")) & (F.col("anchor_hash") == F.col("_hash"))).select(
        "anchor_id", F.col("positives")[F.col("window")]["positive_id"].alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("positives")[F.col("window")]["score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
