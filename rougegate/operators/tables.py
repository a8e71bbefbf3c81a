"""Keyed merges and appends of the stored tables, and constraint checks.

The stored tables are Parquet, which has no ``MERGE``: an upsert is the net
effect of the updates in arrival order, computed as one grouped aggregate
(the update with the highest sequence number wins per key) followed by a full
outer join with the current table.  Both steps are shuffles on the key, and
the aggregate combines map-side, so a hot key costs one row per map task.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rougegate.operators.messages import parse_accepted, good
from rougegate.sources.live_table import read_if_there


def insert_time(now: datetime | None = None) -> Column:
    """The insert time as TIMESTAMP_NTZ (session time zone); ``now`` fixes it."""
    if now is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(now.replace(tzinfo=None)).cast("timestamp_ntz")


def latest_per_key(updates: DataFrame, key: str, seq: str, values: list[str],
                   time_col: str | None = None) -> DataFrame:
    """Last values (by ``seq``) and first arrival time per key.

    Output: ``key``, ``last_<seq>``, the ``values`` of the winning update,
    ``first_time`` (if ``time_col``) and ``updates`` (the count).
    """
    aggs = [F.max(F.struct(F.col(seq).alias("_seq"), *[F.col(v) for v in values]))
            .alias("_last"),
            F.count(F.lit(1)).alias("updates")]
    if time_col:
        aggs.append(F.min(time_col).alias("first_time"))
    g = updates.groupBy(key).agg(*aggs)
    return g.select(key, F.col("_last._seq").alias(f"last_{seq}"),
                    *[F.col(f"_last.{v}").alias(v) for v in values],
                    *(["first_time"] if time_col else []), "updates")


def merge_latest(stored: DataFrame, winners: DataFrame, key: str,
                 replace: list[str], keep: list[str], defaults: dict[str, Column]) -> DataFrame:
    """Full outer merge of one winning update per key into a stored table.

    ``replace`` columns take the update's value when there is one; ``keep``
    columns stay as stored, and a new key takes ``defaults[col]`` for them.
    """
    s = stored.select(key, *replace, *keep, F.lit(True).alias("_stored"))
    w = winners.select(key, *[F.col(c).alias(f"_new_{c}") for c in replace],
                       *[defaults[c].alias(f"_def_{c}") for c in keep],
                       F.lit(True).alias("_updated"))
    j = s.join(w, key, "full_outer")
    upd = F.coalesce(F.col("_updated"), F.lit(False))
    old = F.coalesce(F.col("_stored"), F.lit(False))
    return j.select(
        key,
        *[F.when(upd, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in replace],
        *[F.when(old, F.col(c)).otherwise(F.col(f"_def_{c}")).alias(c) for c in keep])


def accepted_updates(accepted_topic: DataFrame) -> DataFrame:
    """Accepted-answer records that pass validation, as keyed updates."""
    return good(parse_accepted(accepted_topic)).select(
        "msg_offset", "msg_time", "question_id", "question_text", "answer_llm", "quality_score")


def latest_accepted(accepted_topic: DataFrame) -> DataFrame:
    latest = latest_per_key(accepted_updates(accepted_topic), "question_id", "msg_offset",
                            ["answer_llm", "quality_score"], time_col="msg_time")
    return latest.select("question_id", F.col("last_msg_offset").alias("last_offset"),
                         "answer_llm", "quality_score", "first_time", "updates")


def _first_insert(time_col: str | None, now: datetime | None) -> Column:
    return F.col("first_time").cast("timestamp_ntz") if time_col else insert_time(now)


def upsert_answers(stored: DataFrame, updates: DataFrame, now: datetime | None = None,
                   seq: str = "msg_offset", time_col: str | None = None) -> DataFrame:
    """Merge accepted answers: newest update per question wins, even with a lower score.

    ``updates`` has ``question_id, question_text, answer_llm, quality_score``
    and a sequence column.  Existing rows keep ``question_text`` and
    ``created_at``; a new question takes the update's text ('' if none) and
    the insert time: the first ``time_col`` of its updates, if that is given.
    """
    winners = latest_per_key(updates, "question_id", seq,
                             ["answer_llm", "quality_score", "question_text"], time_col)
    winners = winners.select("question_id", F.col("answer_llm").alias("llm_answer"),
                             F.col("quality_score").alias("score"),
                             F.coalesce("question_text", F.lit("")).alias("_text"),
                             _first_insert(time_col, now).alias("_time"))
    merged = merge_latest(stored, winners, "question_id", ["llm_answer", "score"],
                          ["question_text", "created_at"],
                          {"question_text": F.col("_text"), "created_at": F.col("_time")})
    return merged.select("question_id", "question_text", "llm_answer", "score", "created_at")


def upsert_call_metrics(stored: DataFrame, measured: DataFrame, now: datetime | None = None,
                        seq: str = "source_offset", time_col: str | None = None) -> DataFrame:
    """Merge call metrics: the latest generation per question replaces, nothing is summed."""
    winners = latest_per_key(measured, "question_id", seq, ["llm_latency_ms", "llm_retries"],
                             time_col)
    merged = merge_latest(stored, winners, "question_id", ["llm_latency_ms", "llm_retries"],
                          ["created_at"], {"created_at": _first_insert(time_col, now)})
    return merged.select("question_id", "llm_latency_ms", "llm_retries", "created_at")


def new_retry_scores(valid_retries: DataFrame, now: datetime | None = None) -> DataFrame:
    return valid_retries.select("question_id", "retry_count", "quality_score",
                                insert_time(now).alias("created_t"))


#: What a keyed row needs so that updates can arrive in any batches.
#: ``last``: the place of the update that it holds; ``first_stored``: it is as old as the table.
LAST = "struct<msg_time:timestamp,msg_partition:int,msg_offset:bigint>"


def keyed_rows(stored: DataFrame) -> DataFrame:
    """Stored rows as the first rows of a table for :func:`merge_newer`."""
    return stored.select("*", F.lit(None).cast(LAST).alias("last"), F.lit(True).alias("first_stored"))


def merge_newer(table: DataFrame, updates: DataFrame, key: str, newest: list[str],
                once: tuple[str, ...] = ()) -> DataFrame:
    """Merge one more batch of updates into rows that know which update they hold.

    Batches may come in any order: for each key the update with the greatest
    ``last`` wins over all batches.  ``updates`` also has the insert time
    ``at``.  The ``newest`` columns always follow the winner, those in ``once``
    only in rows that the table didn't start with.  ``created_at`` is the first
    insert time.
    """
    won = updates.groupBy(key).agg(F.max(F.struct("last", *newest, *once)).alias("_new"),
                                   F.min("at").cast("timestamp_ntz").alias("_at"))
    new, old = F.col("_new.last"), F.coalesce("first_stored", F.lit(False))
    newer = new.isNotNull() & (F.col("last").isNull() | (new > F.col("last")))
    values = {c: F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in newest}
    values |= {c: F.when(newer & ~old, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in once}
    values |= {key: F.col(key), "last": F.when(newer, new).otherwise(F.col("last")), "first_stored": old,
               "created_at": F.when(old, F.col("created_at")).otherwise(F.least("created_at", "_at"))}
    return table.join(won, key, "full_outer").select(*[values[c].alias(c) for c in table.columns])


def merge_newer_answers(table: DataFrame, updates: DataFrame) -> DataFrame:
    """:func:`upsert_answers` for one batch of many; see :func:`merge_newer`."""
    named = updates.select("question_id", "last", "at", F.col("answer_llm").alias("llm_answer"),
                           F.col("quality_score").alias("score"),
                           F.coalesce("question_text", F.lit("")).alias("question_text"))
    return merge_newer(table, named, "question_id", ["llm_answer", "score"], ("question_text",))


def merge_newer_metrics(table: DataFrame, updates: DataFrame) -> DataFrame:
    """:func:`upsert_call_metrics` for one batch of many."""
    return merge_newer(table, updates, "question_id", ["llm_latency_ms", "llm_retries"])


def answer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Questions whose stored answer or score is new or differs; null equals only null."""
    old = before.select("question_id", F.col("llm_answer").alias("old_answer"),
                        F.col("score").alias("old_score"), F.lit("update").alias("change"))
    both = after.select("question_id", F.col("llm_answer").alias("new_answer"),
                        F.col("score").alias("new_score")).join(old, "question_id", "left")
    same = F.col("old_answer").eqNullSafe(F.col("new_answer")) & F.col("old_score").eqNullSafe(F.col("new_score"))
    return both.filter(F.col("change").isNull() | ~same).select(
        "question_id", F.coalesce("change", F.lit("insert")).alias("change"),
        "old_answer", "new_answer", "old_score", "new_score")


CHANGES = ("question_id string, change string, old_answer string, new_answer string, "
           "old_score double, new_score double")


def append_batch(new: DataFrame, folder: str, batch_id: str) -> DataFrame:
    """Append a batch of rows to a history, once; returns all rows of the history.

    Rows are written first, and then one small file that records the batch.
    A batch with a record is a replay and adds nothing.  Without one it is
    written again: what a lost attempt left behind has no record and is never read.
    """
    spark = new.sparkSession
    record = "batch_id string, attempt string"
    if read_if_there(spark, f"{folder}/batches", record).filter(F.col("batch_id") == batch_id).isEmpty():
        attempt = uuid.uuid4().hex
        new.write.parquet(f"{folder}/rows/attempt={attempt}")
        (spark.createDataFrame([(batch_id, attempt)], record).coalesce(1)
         .write.mode("append").parquet(f"{folder}/batches"))
    return read_batches(spark, folder, new.schema)


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows of a history that :func:`append_batch` writes."""
    rows = read_if_there(spark, f"{folder}/rows", f"{schema.toDDL()}, attempt string")
    done = read_if_there(spark, f"{folder}/batches", "batch_id string, attempt string")
    return rows.join(done, "attempt", "left_semi").select(*schema.fieldNames())


def append_retry_scores(stored: DataFrame, valid_retries: DataFrame,
                        now: datetime | None = None) -> DataFrame:
    """All stored history rows followed by one row per valid retry, repeats kept."""
    return stored.select("question_id", "retry_count", "quality_score", "created_t") \
                 .unionByName(new_retry_scores(valid_retries, now))


def conform_answers(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark candidate answer rows that break the answers table's constraints.

    ``candidates`` has ``msg_offset, question_id, question_text``.  The first
    violation in order: ``not_null:question_id``, ``not_null:question_text``,
    ``duplicate_key`` (the key is stored already, or an earlier candidate has
    it).  Earlier candidates are found with a grouped minimum joined back, so
    a hot key is combined map-side instead of sorted in one window.
    """
    first = candidates.filter(F.col("question_id").isNotNull()) \
        .groupBy("question_id").agg(F.min("msg_offset").alias("_first_offset"))
    known = stored.select("question_id").distinct().withColumn("_stored", F.lit(True))
    j = candidates.join(first, "question_id", "left").join(known, "question_id", "left")
    violation = (F.when(F.col("question_id").isNull(), F.lit("not_null:question_id"))
                 .when(F.col("question_text").isNull(), F.lit("not_null:question_text"))
                 .when(F.coalesce(F.col("_stored"), F.lit(False))
                       | (F.col("_first_offset") < F.col("msg_offset")), F.lit("duplicate_key")))
    return j.select("msg_offset", "question_id", violation.alias("violation"),
                    *(["value"] if "value" in candidates.columns else []))
