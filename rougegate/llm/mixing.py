"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Whole passes over a source (epochs)
come first.  What remains is a sample after Efraimidis and Spirakis: every
document draws an exponential key divided by its quality weight, and the
documents with the smallest keys fill the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rougegate.operators.corpus import dense_ids
from rougegate.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """From 1/4 to 1: lower, the more symbols a text has for each word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return 1 / (1 + F.least(F.lit(3.0), 4 * symbols / F.greatest(size, F.lit(1))))


def cycle_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: the given weights in turn, by source in code-point order, null last."""
    ranked = dense_ids(sources.withColumn("_null", F.col("source").isNull()), ["_null", "source"])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.element_at(
        turn, ((F.col("_row") - 1) % len(weights) + 1).cast("int"))).drop("_null", "_row")


def share_budget(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target``: each source's share, by ``weight``, of all words.

    A source takes at most ``max_epochs`` times its words; what it can't take
    is shared again by the others.  Each round is one aggregate over the
    sources, whose result is two numbers.
    """
    cap = max_epochs * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each round caps at least one more source
        capped = cap <= level * F.col("weight")
        held, free, n = sources.agg(
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(capped, 1))).first()
        if n == full or not free:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        level, full = (total - held) / free, n


def sized_documents(documents: DataFrame) -> DataFrame:
    """Words, quality weight and text hash of each document, and a number ``_n`` for its row."""
    text = F.col("text")
    return (documents.select("doc_id", "source", text, count_words(text).alias("size"))
            .select("doc_id", "source", "size", quality_weight(text, F.col("size")).alias("_w"),
                    F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("_n"))
            .checkpoint())


def key_ranges(sized: DataFrame, bin_rows: int, seed: int) -> DataFrame:
    """Adds each document's random ``_key`` and ``_bin``, a range of source and key.

    Ranges hold about ``bin_rows`` documents each, whatever the weights are.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (sized.withColumn("_key", -F.log(uniform) / F.col("_w"))
            .repartitionByRange(1 + sized.count() // bin_rows, "source", "_key", "doc_id", "_n")
            .withColumn("_bin", F.spark_partition_id()).checkpoint())


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                max_epochs: float = 3.0, seed: int = 0, bin_rows: int = 50_000) -> DataFrame:
    """How many words the mix takes from every document, repeats counted.

    Returns ``doc_id``, ``text_hash``, ``size``, ``source``, ``source_size``,
    ``target`` and ``taken``.  The document at the edge of a budget gives only its first
    words, so that a source's words add up to its target.  Repeated rows are
    separate documents; null ids and sources are allowed; a source without
    words has target 0.

    Words are summed along the keys in two steps, within ranges of keys that hold
    about ``bin_rows`` documents and over the ranges of a source, so that no task
    holds a whole source.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = key_ranges(sized_documents(documents), bin_rows, seed)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = share_budget(cycle_weights(sources, weights).checkpoint(), max_epochs)
    epochs = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))),
                     F.lit(int(max_epochs)))
    keyed = (sized.join(sources.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_epochs", epochs)
             .withColumn("_budget", F.round(F.col("target")) - epochs * F.col("source_size")))
    before = W.partitionBy("source").orderBy("_bin").rowsBetween(W.unboundedPreceding, -1)
    bins = (keyed.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
            .select(F.col("source").alias("_s"), F.col("_bin").alias("_b"),
                    F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before")))
    within = (W.partitionBy("source", "_bin").orderBy("_key", "doc_id", "_n")
              .rowsBetween(W.unboundedPreceding, -1))
    used = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_budget") - used))
    return (keyed.join(bins, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bin") == F.col("_b")))
            .select("doc_id", "text_hash", "size", "source", "source_size", "target",
                    (F.col("_epochs") * F.col("size") + part).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents, with their columns, each as often as the mix takes it.

    Documents stay whole: the one at the edge of a budget comes once more if
    at least half of its words fit.  Documents without words stay once.  Rows
    that repeat an id and a text share what the mix takes of them.
    """
    mixed = mix_sources(documents, **options)
    same = mixed.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    copies = same.agg(F.sum("taken").alias("_taken"), F.sum("size").alias("_size")).select(
        "_id", "_hash", F.when(F.col("_size") == 0, 1).otherwise(
            F.floor(F.col("_taken") / F.col("_size") + 0.5)).cast("int").alias("_copies"))
    rows = documents.select(F.struct("*").alias("row"))  # whatever its columns are called
    joined = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64("row.text") == F.col("_hash"))).filter("_copies > 0")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")
