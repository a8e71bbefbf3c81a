"""Generating answers: the call policy, call metrics and response records.

A generation makes at most ``max_calls`` calls (3).  The first successful
call ends it.  After a failed call that is followed by another, the job waits
one hour when the error message mentions "quota" (any case), otherwise
``min(2**k, 60)`` seconds after the k-th failure (2 s, then 4 s); there is no
wait after the last call.  ``llm_latency_ms`` counts the calls and the waits;
``llm_retries`` counts the failed calls before the success.

Two interchangeable generators produce the same columns:

* :func:`recorded_outcomes` + :func:`apply_outcomes` replay a recorded model
  (one row per call) with a grouped aggregate and an equi-join, so a replay
  of billions of requests is an ordinary shuffle join.
* :func:`respond` calls a user-supplied responder from ``mapInPandas``, one
  responder per partition, measuring wall-clock latency with the same policy.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rougegate.functions.text import strip_ws

DEFAULT_MAX_CALLS = 3
QUOTA_WAIT_MS = 3_600_000
BACKOFF_CAP_S = 60

# The live generator runs inside Python workers; ship this module by value so
# they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_COLUMNS = ["calls", "succeeded", "llm_retries", "wait_ms", "llm_latency_ms",
                   "answer_llm", "last_error"]


def backoff_ms(k: int) -> int:
    """Wait after the k-th failed call when it is not a quota error."""
    return min(2 ** k, BACKOFF_CAP_S) * 1000


def recorded_outcomes(replies: DataFrame, max_calls: int = DEFAULT_MAX_CALLS,
                      quota_wait_ms: int = QUOTA_WAIT_MS) -> DataFrame:
    """Summarise a recorded model to one row per ``(question_id, retry_count)``.

    One hash aggregate with per-call conditional columns; repeated copies of a
    call row do not change any maximum or minimum.  Calls after the first
    success are ignored.
    """
    is_ok = F.col("outcome") == "ok"
    is_quota = F.coalesce(F.lower(F.col("error_message")).contains("quota"), F.lit(False))
    calls = replies.filter(F.col("call_no").between(1, max_calls))
    aggs = [
        F.min(F.when(is_ok, F.col("call_no"))).alias("_ok_call"),
        F.max("call_no").alias("_last_call"),
        F.min(F.when(is_ok, F.struct(F.col("call_no"), F.col("reply_text")))).alias("_ok"),
    ]
    for k in range(1, max_calls + 1):
        at_k = F.col("call_no") == k
        aggs.append(F.max(F.when(at_k, is_quota.cast("int"))).alias(f"_quota{k}"))
        aggs.append(F.max(F.when(at_k, F.col("latency_ms"))).alias(f"_lat{k}"))
    g = calls.groupBy("question_id", "retry_count").agg(*aggs)

    n_calls = F.coalesce(F.col("_ok_call"), F.col("_last_call"))
    wait = F.lit(0).cast("long")
    lat = F.lit(0).cast("long")
    for k in range(1, max_calls + 1):
        waits_here = F.when(F.col(f"_quota{k}") == 1, F.lit(quota_wait_ms)) \
                      .otherwise(F.lit(backoff_ms(k)))
        wait = wait + F.when(n_calls > k, waits_here).otherwise(F.lit(0)).cast("long")
        lat = lat + F.when(n_calls >= k, F.coalesce(F.col(f"_lat{k}"), F.lit(0))) \
                     .otherwise(F.lit(0)).cast("long")
    last_quota = F.element_at(F.array(*[F.col(f"_quota{k}") for k in range(1, max_calls + 1)]),
                              n_calls)
    succeeded = F.col("_ok_call").isNotNull()
    return g.select(
        "question_id", "retry_count",
        n_calls.cast("int").alias("calls"),
        succeeded.alias("succeeded"),
        F.when(succeeded, F.col("_ok_call") - 1).cast("int").alias("llm_retries"),
        wait.alias("wait_ms"),
        F.when(succeeded, lat + wait).alias("llm_latency_ms"),
        F.when(succeeded, strip_ws(F.coalesce(F.col("_ok.reply_text"), F.lit(""))))
         .alias("answer_llm"),
        F.when(~succeeded, F.when(last_quota == 1, F.lit("quota")).otherwise(F.lit("error")))
         .alias("last_error"),
    )


def apply_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Attach the generation outcome to every request.

    Matches ``question_id`` as exact text and ``retry_count`` (0 when the
    request's is NULL).  A request with no recorded calls fails after 0 calls.
    The join shuffles both sides on the key; a hot question is split by
    adaptive skew-join handling rather than by a broadcast whose size would
    grow with the recorded model.
    """
    keyed = requests.withColumn("_gen_rc", F.coalesce(F.col("retry_count"), F.lit(0)))
    o = outcomes.select(F.col("question_id").alias("_gen_qid"),
                        F.col("retry_count").alias("_gen_rc2"), *OUTCOME_COLUMNS)
    joined = keyed.join(o, (keyed["question_id"] == o["_gen_qid"])
                        & (keyed["_gen_rc"] == o["_gen_rc2"]), "left")
    return joined.select(
        *[c for c in requests.columns],
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("succeeded", F.lit(False)).alias("succeeded"),
        "llm_retries",
        F.coalesce("wait_ms", F.lit(0).cast("long")).alias("wait_ms"),
        "llm_latency_ms", "answer_llm", "last_error")


# -- live responder -----------------------------------------------------------

Responder = Callable[[str, int], "str | None"]


def _call_with_policy(responder: Responder, prompt: str, max_tokens: int, max_calls: int,
                      quota_wait_ms: int, sleep: Callable[[float], None],
                      clock: Callable[[], float]) -> dict:
    start = clock()
    failures = 0
    wait_ms = 0
    last_error = None
    for k in range(1, max_calls + 1):
        try:
            text = responder(prompt, max_tokens)
        except Exception as err:  # the policy decides; the row is never lost
            failures += 1
            quota = "quota" in str(err).lower()
            last_error = "quota" if quota else "error"
            if k < max_calls:
                w = quota_wait_ms if quota else backoff_ms(k)
                wait_ms += w
                sleep(w / 1000.0)
            continue
        answer = (text or "").strip()
        return {"calls": k, "succeeded": True, "llm_retries": failures, "wait_ms": wait_ms,
                "llm_latency_ms": int(round((clock() - start) * 1000)),
                "answer_llm": answer, "last_error": None}
    return {"calls": max_calls, "succeeded": False, "llm_retries": None, "wait_ms": wait_ms,
            "llm_latency_ms": None, "answer_llm": None, "last_error": last_error}


OUTCOME_SCHEMA = T.StructType([
    T.StructField("calls", T.IntegerType()),
    T.StructField("succeeded", T.BooleanType()),
    T.StructField("llm_retries", T.IntegerType()),
    T.StructField("wait_ms", T.LongType()),
    T.StructField("llm_latency_ms", T.LongType()),
    T.StructField("answer_llm", T.StringType()),
    T.StructField("last_error", T.StringType()),
])


_NOT_CALLED = {"calls": 0, "succeeded": False, "llm_retries": None, "wait_ms": 0,
               "llm_latency_ms": None, "answer_llm": None, "last_error": None}


def respond(requests: DataFrame, make_responder: Callable[[], Responder],
            max_calls: int = DEFAULT_MAX_CALLS, max_tokens: int = 200,
            quota_wait_ms: int = QUOTA_WAIT_MS,
            sleep: Callable[[float], None] = time.sleep,
            clock: Callable[[], float] = time.monotonic,
            skip: str | None = None) -> DataFrame:
    """Generate answers with a live model, one responder per partition.

    ``make_responder()`` runs on the executor and returns a callable
    ``(prompt, max_tokens) -> text``; the question text is the only prompt.
    Rows whose boolean column ``skip`` is true (invalid records) are passed
    through without a call.  Concurrency equals the number of partitions, so
    repartition the requests to bound the load on the model.  A retried task
    calls the model again: calls are at-least-once, which is why the result
    should be written out before anything else reads it.
    """
    out_schema = T.StructType([*requests.schema.fields, *OUTCOME_SCHEMA.fields])
    names = [f.name for f in OUTCOME_SCHEMA.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        responder = make_responder()
        for pdf in batches:
            skipped = pdf[skip].fillna(False) if skip else pd.Series(False, index=pdf.index)
            rows = [_NOT_CALLED if s else
                    _call_with_policy(responder, q, max_tokens, max_calls, quota_wait_ms,
                                      sleep, clock)
                    for q, s in zip(pdf["question_text"], skipped)]
            res = pd.DataFrame(rows, columns=names)
            yield pd.concat([pdf.reset_index(drop=True), res], axis=1)

    return requests.mapInPandas(run, out_schema)


def live_generator(make_responder: Callable[[], Responder], **policy
                   ) -> Callable[[DataFrame], DataFrame]:
    """A generator (requests -> requests with outcome columns) backed by a live model.

    Requests carrying a boolean ``_skip`` column (set by the worker for
    records that failed validation) are not sent to the model.
    """
    def generate(requests: DataFrame) -> DataFrame:
        skip = "_skip" if "_skip" in requests.columns else None
        return respond(requests, make_responder, skip=skip, **policy)
    return generate


def recorded_generator(outcomes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A generator that replays a recorded model summarised by :func:`recorded_outcomes`."""
    return lambda requests: apply_outcomes(requests, outcomes)


# -- views returning one result each ------------------------------------------

def generate_with_retries(attempts: DataFrame) -> DataFrame:
    return attempts.select(F.col("msg_offset").alias("source_offset"), "question_id", "calls",
                           "succeeded", "llm_retries", "wait_ms")


def generate_answers(attempts: DataFrame) -> DataFrame:
    return attempts.filter("succeeded").select(
        F.col("msg_offset").alias("source_offset"), "question_id", "retry_count", "answer_llm")


def measure_calls(attempts: DataFrame) -> DataFrame:
    return attempts.filter("succeeded").select(
        F.col("msg_offset").alias("source_offset"), "question_id",
        "llm_latency_ms", "llm_retries")


def failed_generations(attempts: DataFrame) -> DataFrame:
    return attempts.filter(~F.col("succeeded")).select(
        F.col("msg_offset").alias("source_offset"), "question_id", "retry_count",
        "calls", "last_error")


def _now_millis(now: datetime | None) -> Column:
    if now is None:
        return F.unix_millis(F.current_timestamp())
    return F.lit(int(now.timestamp() * 1000)).cast("long")


def build_responses(attempts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Response records of successful generations, carrying question, reference and trace."""
    return attempts.filter("succeeded").select(
        F.col("msg_offset").alias("source_offset"), "question_id", "question_text",
        F.coalesce("answer_ref", F.lit("")).alias("answer_ref"), "answer_llm",
        "retry_count", "trace_id", _now_millis(now).alias("ts"))
