"""Routing a scored answer: accept, requeue (plus a retry audit copy) or reject.

In order: a score at or above the threshold is ``'scored'`` (accepted) at any
retry count; otherwise a retry count below the limit gives two rows,
``'pending'`` and ``'retry'``, both carrying ``retry_count + 1``; otherwise
``'rejected'`` with the count unchanged.  Scores are compared unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rougegate.operators.messages import decode_messages
from rougegate.operators.scoring import score_rouge_l

DEFAULT_THRESHOLD = 0.5
DEFAULT_MAX_RETRIES = 3


def route_tags(score: Column, retry_count: Column, threshold: float = DEFAULT_THRESHOLD,
               max_retries: int = DEFAULT_MAX_RETRIES) -> Column:
    """Array of route tags for one scored answer."""
    return (F.when(score >= F.lit(threshold), F.array(F.lit("scored")))
            .when(retry_count < F.lit(max_retries), F.array(F.lit("pending"), F.lit("retry")))
            .otherwise(F.array(F.lit("rejected"))))


def route(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
          max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Explode scored rows into tagged rows with the outgoing retry count.

    ``scored`` needs ``quality_score`` and ``retry_count``; other columns are
    carried.  ``retry_count`` is replaced by the outgoing count.
    """
    tagged = scored.withColumn(
        "route", F.explode(route_tags(F.col("quality_score"), F.col("retry_count"),
                                      threshold, max_retries)))
    return tagged.withColumn(
        "retry_count",
        F.when(F.col("route").isin("pending", "retry"), F.col("retry_count") + 1)
         .otherwise(F.col("retry_count")))


def scored_responses(response_topic: DataFrame) -> DataFrame:
    """Decoded responses with their ROUGE-L F1 as ``quality_score``."""
    return score_rouge_l(decode_messages(response_topic))


def route_by_quality(response_topic: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    routed = route(scored_responses(response_topic), threshold, max_retries)
    return routed.select("msg_offset", "route", "question_id", "retry_count", "quality_score")


def _routed_full(response_topic: DataFrame, threshold: float, max_retries: int) -> DataFrame:
    return route(scored_responses(response_topic), threshold, max_retries)


def accepted_answers(response_topic: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Accepted-answer messages: both answers, score and unchanged retry count."""
    return (_routed_full(response_topic, threshold, max_retries)
            .filter(F.col("route") == "scored")
            .select("msg_offset", "question_id", "question_text", "answer_ref", "answer_llm",
                    "quality_score", "retry_count", "trace_id"))


def requeue_questions(response_topic: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                      max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Requeue messages: same prompt and reference, retry count raised by one."""
    return (_routed_full(response_topic, threshold, max_retries)
            .filter(F.col("route") == "pending")
            .select("msg_offset", "question_id", "question_text", "answer_ref",
                    "retry_count", "trace_id"))


def retry_events(response_topic: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Retry audit messages: the requeue plus the failed score."""
    return (_routed_full(response_topic, threshold, max_retries)
            .filter(F.col("route") == "retry")
            .select("msg_offset", "question_id", "question_text", "answer_ref",
                    "retry_count", "quality_score", "trace_id"))


def rejected_answers(response_topic: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Rejection messages: low score with the retries used up."""
    return (_routed_full(response_topic, threshold, max_retries)
            .filter(F.col("route") == "rejected")
            .select("msg_offset", "question_id", F.lit("low_quality").alias("reason"),
                    F.col("quality_score").alias("score"), "retry_count", "trace_id"))
