"""Exact top-k search by inner product, as a Voronoi join.

Vectors are assigned to the nearest of a few pivots.  Each pivot's cell is
summarised by its number of vectors and the distances of the closest ones.  From
the summaries alone, every query gets a lower bound for its k-th best score,
and every cell an upper bound for the scores it can reach.  A vector is sent
only to those groups of queries that it may serve, and each group is solved
apart from the others.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rougegate.session import ensure_checkpoint_dir


RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: float = 256.0) -> Column:
    """floor(scale * x) of each component; null if a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < F.lit(float("inf"))))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point where that holds them exactly."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of a row's k highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= edge)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int | None = None,
          block: int = 1024, chunk: int = 20_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's best k vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (array of longs).  ``is_query``
    picks the queries; the candidates are all other vectors and the other
    queries.  Null ids or vectors take no part.  Vectors of each length are
    searched apart from the others; there should be few lengths.  Rows that repeat an id count as separate candidates,
    but never for their own id.  Queries that repeat id and vector are one
    query; each other vector of an id has a ranking of its own.  ``pivots`` is
    by default the root of the number of vectors, from 64 to 1024.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    # a vector without components scores as one that holds a zero
    filled = F.when(F.size("vector") == 0, F.array(F.lit(0).cast("bigint"))).otherwise(F.col("vector"))
    whole = (vectors.select("vec_id", "vector", is_query.alias("is_query")).dropna()
             .withColumn("length", F.size("vector")).withColumn("vector", filled))
    found = spark.createDataFrame([], RESULT)
    for row in whole.groupBy("length").count().orderBy("length").collect():
        alike = whole.filter(F.col("length") == row["length"]).drop("length")
        found = found.union(_top_k(alike, k, pivots or min(1024, max(64, isqrt(row["count"]))), block, chunk))
    return found


def _top_k(whole: DataFrame, k: int, pivots: int, block: int, chunk: int) -> DataFrame:
    """:func:`top_k` of vectors of one length."""
    spark = whole.sparkSession
    centres = np.array([r[0] for r in whole.orderBy(F.xxhash64("vec_id"), "vec_id")
                        .limit(pivots).select("vector").collect()], float)

    def assign(batches):
        for batch in batches:
            x = _matrix(batch["vector"]).astype(float)
            apart = np.sqrt(np.maximum(0, (x * x).sum(1)[:, None] - 2 * x @ centres.T
                                       + (centres * centres).sum(1)))
            cell = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell), pa.array(apart[np.arange(len(x)), cell])],
                ["vec_id", "vector", "is_query", "cell", "apart"])

    placed = whole.mapInArrow(assign, "vec_id bigint, vector array<bigint>, is_query boolean, "
                                      "cell bigint, apart double").checkpoint()

    def summarise(batches):
        """One row a cell: vectors, queries, and the smallest distances to the pivot."""
        counts, asked = np.zeros(len(centres), np.int64), np.zeros(len(centres), np.int64)
        closest = [(np.zeros(0), np.zeros(0, np.int64))] * len(centres)
        for batch in batches:
            cell, apart, ids = (batch[c].to_numpy() for c in ("cell", "apart", "vec_id"))
            counts += np.bincount(cell, minlength=len(centres))
            asked += np.bincount(cell[batch["is_query"].to_numpy(zero_copy_only=False)],
                                 minlength=len(centres))
            for c in np.unique(cell):
                near = [np.concatenate(n) for n in zip(closest[c], (apart[cell == c], ids[cell == c]))]
                order = np.lexsort(near[::-1])[:k + 1]
                closest[c] = near[0][order], near[1][order]
        full = np.flatnonzero(counts)
        near = [[{"apart": a, "vec_id": i} for a, i in zip(*(n.tolist() for n in closest[c]))]
                for c in full]
        yield pa.RecordBatch.from_arrays(
            [pa.array(full), pa.array(counts[full]), pa.array(asked[full]),
             pa.array(near, pa.list_(pa.struct([("apart", pa.float64()), ("vec_id", pa.int64())])))],
            ["cell", "n", "queries", "closest"])

    cells = (placed.mapInArrow(summarise, "cell bigint, n bigint, queries bigint, "
                                          "closest array<struct<apart:double,vec_id:bigint>>")
             .groupBy("cell").agg(F.sum("n").alias("n"), F.sum("queries").alias("queries"),
                                  F.slice(F.sort_array(F.flatten(F.collect_list("closest"))),
                                          1, k + 1).alias("closest"))
             .orderBy("cell").collect())  # one row a pivot
    if not sum(c["queries"] for c in cells):
        return spark.createDataFrame([], RESULT)
    at = np.array([c["cell"] for c in cells])
    middle = centres[at]
    near_cell = np.array([j for j, c in enumerate(cells) for _ in c["closest"]])
    near_apart = np.array([v["apart"] for c in cells for v in c["closest"]])
    near_ids = np.array([v["vec_id"] for c in cells for v in c["closest"]])

    # queries of neighbouring cells share a group; those of a large cell are split
    first, split, n = {}, {}, 0
    for c in cells:
        first[c["cell"]], split[c["cell"]] = n // block, -(-c["queries"] // block) or 1
        n += c["queries"] if split[c["cell"]] == 1 else block * (split[c["cell"]] + 1)
    groups = n // block + 1
    per_cell = [F.element_at(F.array(*[F.lit(int(m.get(c, 0))) for c in range(len(centres))]),
                             (F.col("cell") + 1).cast("int")) for m in (first, split)]
    queries = placed.filter("is_query").dropDuplicates(["vec_id", "vector"]).withColumn(
        "grp", (per_cell[0] + F.pmod(F.xxhash64("vec_id"), per_cell[1])).cast("bigint"))

    def bound(batches):
        """For each group: how far from its pivot a vector of a cell must be to serve it.

        A vector at distance d from pivot p scores at most q.p + |q| d, and at
        least q.p - |q| d.  The k-th best of these least scores is surely
        reached by vectors with other ids than the query's.
        """
        for batch in (b.slice(i, 512) for b in batches for i in range(0, len(b), 512)):
            q = _matrix(batch["vector"]).astype(float)
            norm, centre = np.sqrt((q * q).sum(1))[:, None], q @ middle.T
            own = batch["vec_id"].to_numpy()[:, None] == near_ids
            sure = np.sort(np.where(own, -np.inf, centre[:, near_cell] - norm * near_apart), 1)
            least = sure[:, -k] if sure.shape[1] >= k else np.full(len(q), -np.inf)
            need = np.where(norm > 0, (least[:, None] - centre) / np.maximum(norm, 1e-300), -np.inf)
            grp = batch["grp"].to_numpy()
            for g in np.unique(grp):
                yield pa.RecordBatch.from_pydict(
                    {"grp": np.full(len(at), g), "cell": at, "need": need[grp == g].min(0) - 1e-6})

    needs = (queries.mapInArrow(bound, "grp bigint, cell bigint, need double")
             .groupBy("grp", "cell").agg(F.min("need").alias("need")))
    if groups * len(cells) <= 100_000:
        needs = F.broadcast(needs)
    sent = placed.join(needs, "cell").filter(F.col("apart") >= F.col("need")).select("grp", "vec_id", "vector")
    # a group is split by the number of vectors that were sent to it
    chunks = sent.groupBy("grp").agg(F.ceil(F.count("*") / chunk).alias("chunks")).checkpoint()
    sent = sent.join(chunks, "grp").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("chunks")))
    asked = queries.join(chunks, "grp").select(F.col("grp").alias("to"), F.col("vec_id").alias("query_id"),
                           F.xxhash64("vector").alias("query_hash"),
                           F.col("vector").alias("query"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("chunk"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            q, x = _matrix(left["query"]), _matrix(right["vector"])
            ids, query_ids = right["vec_id"].to_numpy(), left["query_id"].to_numpy()
            hashes = left["query_hash"].to_numpy()
            for i in range(0, len(q), 256):
                for query, query_hash, scores in zip(query_ids[i:i + 256], hashes[i:i + 256],
                                                     _products(q[i:i + 256], x)):
                    other = np.flatnonzero(ids != query)
                    best = other[_best(scores[other], ids[other], k)]
                    out.append((np.full(len(best), query), np.full(len(best), query_hash),
                                ids[best], scores[best]))
        columns = [np.concatenate(c) if out else np.zeros(0, np.int64)
                   for c in (zip(*out) if out else ([], [], [], []))]
        return pa.table(columns, ["query_id", "query_hash", "vec_id", "score"])

    found = (asked.groupBy("to", "chunk").cogroup(sent.groupBy("grp", "part"))
             .applyInArrow(solve, "query_id bigint, query_hash bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(W.partitionBy("query_id", "query_hash")
                               .orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
