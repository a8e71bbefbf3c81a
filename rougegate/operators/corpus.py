"""Corpus-side operators: preparing questions, sampling, skipping answered ones.

The corpus is read as a whole table; every operator here is a projection,
filter, join or hash-based draw, so it scales with the corpus and never
gathers rows on the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rougegate.functions.text import strip_ws
from rougegate.session import ensure_checkpoint_dir
from rougegate.operators.messages import encode_json


def scan_corpus(corpus: DataFrame) -> DataFrame:
    """Id and the three text columns (``class_index`` is never read)."""
    return corpus.select("id", "question_title", "question_content", "best_answer")


def prepare_questions(corpus: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Question text and reference answer per corpus row.

    ``question_text`` joins title and content (NULL as '') with one space and
    strips Unicode white space at both ends; ``answer_ref`` is the stripped
    best answer.  Rows with an empty question are dropped.  ``keep`` names
    extra input columns to carry along.
    """
    qtext = strip_ws(F.concat(F.coalesce("question_title", F.lit("")), F.lit(" "),
                              F.coalesce("question_content", F.lit(""))))
    return (corpus.select(*keep, F.col("id").cast("string").alias("question_id"),
                          qtext.alias("question_text"),
                          strip_ws(F.coalesce("best_answer", F.lit(""))).alias("answer_ref"))
                  .filter(F.col("question_text") != ""))


def skip_answered(prepared: DataFrame, answers: DataFrame) -> DataFrame:
    """Prepared questions without a stored answer (keys compared as exact text).

    A left anti join: ``answers`` grows with the corpus, so it is shuffled
    like the other side rather than broadcast; adaptive execution turns it
    into a broadcast join at run time when it is small.
    """
    return prepared.join(answers.select("question_id").distinct(), "question_id", "left_anti")


def answered_hits(prepared: DataFrame, answers: DataFrame) -> DataFrame:
    """Prepared questions that already have a stored answer, with that answer."""
    stored = answers.select("question_id", "llm_answer", "score")
    return prepared.join(stored, "question_id", "inner").select(
        "question_id", "question_text", "llm_answer", "score")


def _now_seconds(now: datetime | None) -> Column:
    if now is None:
        return (F.unix_micros(F.current_timestamp()) / F.lit(1_000_000.0)).cast("double")
    return F.lit(now.timestamp()).cast("double")


def build_requests(prepared: DataFrame, now: datetime | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """New request records: attempt and retry count 0, a fresh trace id, a timestamp.

    ``trace_id`` is a random version-4 UUID per row; ``ts`` is the creation
    time in epoch seconds with fraction (``now`` fixes it for tests).
    ``keep`` names extra input columns to carry along.
    """
    return prepared.select(
        *keep, "question_id", "question_text", "answer_ref",
        F.lit(0).alias("attempt"), F.lit(0).alias("retry_count"),
        F.expr("uuid()").alias("trace_id"), _now_seconds(now).alias("ts"))


REQUEST_COLUMNS = ["question_id", "question_text", "answer_ref", "attempt",
                   "retry_count", "trace_id", "ts"]


def encode_requests(requests: DataFrame) -> DataFrame:
    """One JSON message per request row, nulls written as JSON null."""
    return requests.select("question_id", encode_json(REQUEST_COLUMNS).alias("json"))


def encode_messages(prepared: DataFrame) -> DataFrame:
    """JSON text of unsent requests: attempt and retry count 0, no trace id or time."""
    rows = prepared.select(
        "question_id", "question_text", "answer_ref",
        F.lit(0).alias("attempt"), F.lit(0).alias("retry_count"),
        F.lit(None).cast("string").alias("trace_id"), F.lit(None).cast("double").alias("ts"))
    return encode_requests(rows)


# -- sampling -----------------------------------------------------------------

def _hash_unit(seed: int, *parts: Column) -> Column:
    """A 60-bit pseudo-random integer from the first 15 hex digits of an MD5.

    Depends only on the seed and the row's values, never on partitioning,
    so a draw is reproducible on any cluster layout.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def _lowest_keys(corpus: DataFrame, k: int, seed: int) -> DataFrame:
    """``_row`` and ``id`` of the ``k`` rows with the smallest pseudo-random keys.

    Rows are counted by the first 12 bits of their key.  Only the lowest
    groups that together hold ``k`` rows are sorted and numbered.
    """
    keyed = corpus.select("id", _hash_unit(seed, F.col("id")).alias("_key"))
    group = F.shiftright("_key", 48)
    counts = keyed.groupBy(group.alias("g")).agg(F.count("*").alias("n")).orderBy("g").collect()
    held, last = 0, -1
    for row in counts:  # at most 4096
        if held >= k:
            break
        held, last = held + row["n"], row["g"]
    return dense_ids(keyed.filter(group <= last), ["_key", "id"]).filter(F.col("_row") <= k)


def sample_questions_distinct(corpus: DataFrame, k: int = 1000, seed: int = 0) -> DataFrame:
    """``min(k, N)`` distinct corpus ids, every subset of that size equally likely.

    Each row gets an independent pseudo-random key from ``(seed, id)``; the k
    smallest keys win.
    """
    return _lowest_keys(corpus, k, seed).select("id")


def dense_ids(df: DataFrame, order: str | list[str] = "id") -> DataFrame:
    """Add ``_row``, numbering rows 1..N by ``order``, without a single-partition window.

    Rows are range-partitioned on ``order`` and sorted within partitions; the
    result is checkpointed so the layout is fixed, each partition counts its
    rows, and a row's number is the count of all earlier partitions plus its
    position in its own.  Only one count per partition reaches the driver.
    """
    cols = [order] if isinstance(order, str) else list(order)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count("*").alias("n"))
              .collect()}
    before = [0]
    for pid in range(max(counts, default=0)):
        before.append(before[-1] + counts.get(pid, 0))
    # One constant array, looked up by partition.
    base = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")[F.col("_pid")]
    # Within a partition monotonically_increasing_id counts rows from pid * 2**33.
    local = F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(1 << 33)
    return ranged.withColumn("_row", base + local + 1).drop("_pid")


def sample_questions(corpus: DataFrame, k: int = 1000, seed: int = 0) -> DataFrame:
    """``k`` independent uniform draws of corpus ids, with replacement.

    Draw ``d`` gets the label ``hash(seed, d) mod N``.  Draws with the same
    label draw the same row: the distinct labels, in order, stand for the rows
    of a random sample of as many rows.  So only about ``k`` rows are sorted.
    """
    spark = corpus.sparkSession
    n_rows = corpus.count()
    if n_rows == 0:
        return spark.createDataFrame([], "draw_no bigint, id bigint")
    draws = spark.range(1, k + 1).select(
        F.col("id").alias("draw_no"),
        F.pmod(_hash_unit(seed, F.lit("draw"), F.col("id")), F.lit(n_rows)).alias("label"))
    labels = dense_ids(draws.select("label").distinct(), "label")
    rows = _lowest_keys(corpus, labels.count(), seed).select("_row", "id")
    return draws.join(labels, "label").join(rows, "_row").select("draw_no", "id")
