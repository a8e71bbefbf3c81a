"""The batch feedback cycle: generate, score, regenerate until a final outcome.

A Spark plan cannot contain a cycle, so the loop runs at most
``max_retries + 1`` rounds on the driver.  Each round is one distributed job
over the questions still pending: generate, score, route.  The round's
result is checkpointed to the shared checkpoint folder, which cuts the
lineage (a later round never recomputes an earlier one, and model calls are
not repeated) and lets the job survive lost executors.  The loop stops early
when no question is pending.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rougegate.operators import tables as TB
from rougegate.operators.generation import apply_outcomes, recorded_generator
from rougegate.operators.routing import DEFAULT_MAX_RETRIES, DEFAULT_THRESHOLD
from rougegate.operators.scoring import score_rouge_l
from rougegate.partitioning import spread
from rougegate.session import ensure_checkpoint_dir

#: Adds the generation outcome columns to a frame of requests; see
#: ``generation.recorded_generator`` and ``generation.live_generator``.
Generator = Callable[[DataFrame], DataFrame]

__all__ = ["Generator", "LoopResult", "recorded_generator", "run_rounds", "score_and_route",
           "persist_loop_tables", "retry_policy_yield", "outcome_by_class", "latency_by_outcome"]


@dataclass
class LoopResult:
    outcomes: DataFrame        # one row per question
    accepted: DataFrame        # answers to upsert (question_id, question_text, answer_llm, ...)
    retry_events: DataFrame    # score history rows to append
    call_metrics: DataFrame    # one row per successful generation
    failed: DataFrame          # failed generations to quarantine


def run_rounds(prepared: DataFrame, generate: Generator,
               threshold: float = DEFAULT_THRESHOLD,
               max_retries: int = DEFAULT_MAX_RETRIES) -> LoopResult:
    """Run the cycle for every prepared question, starting at retry count 0.

    ``prepared`` has ``question_id, question_text, answer_ref``; ``generate``
    adds the generation outcome columns to a frame of requests.
    """
    ensure_checkpoint_dir(prepared.sparkSession)
    pending = spread(prepared).select("question_id", "question_text", "answer_ref",
                              F.lit(0).alias("retry_count"), F.lit(0).alias("generations"))
    rounds = []
    for retry_count in range(max_retries + 1):
        attempts = generate(pending)
        scored = score_rouge_l(attempts.withColumn("answer_llm",
                                                   F.coalesce("answer_llm", F.lit(""))))
        ok = F.col("succeeded")
        status = (F.when(~ok, F.lit("failed"))
                  .when(F.col("quality_score") >= F.lit(threshold), F.lit("accepted"))
                  .when(F.col("retry_count") >= F.lit(max_retries), F.lit("rejected"))
                  .otherwise(F.lit("retry")))
        step = scored.select(
            "question_id", "question_text", "answer_ref", "retry_count",
            (F.col("generations") + ok.cast("int")).alias("generations"),
            ok.alias("succeeded"), "calls", "last_error", "llm_retries", "llm_latency_ms",
            F.when(ok, F.col("answer_llm")).alias("answer_llm"),
            F.when(ok, F.col("quality_score")).alias("quality_score"),
            status.alias("status")).checkpoint(eager=True)
        rounds.append(step)
        pending = step.filter(F.col("status") == "retry").select(
            "question_id", "question_text", "answer_ref",
            # as a constant, it also filters the recorded model before the next join
            F.lit(retry_count + 1).alias("retry_count"), "generations")
        if pending.isEmpty():
            break

    steps = rounds[0]
    for r in rounds[1:]:
        steps = steps.unionByName(r)
    final = steps.filter(F.col("status") != "retry").select(
        "question_id", F.col("status").alias("outcome"),
        F.col("retry_count").alias("final_retry_count"), "quality_score", "generations")
    accepted = steps.filter(F.col("status") == "accepted").select(
        "question_id", "question_text", "answer_llm", "quality_score", "retry_count")
    retries = steps.filter(F.col("status") == "retry").select(
        "question_id", (F.col("retry_count") + 1).alias("retry_count"), "quality_score")
    metrics = steps.filter(F.col("succeeded")).select(
        "question_id", "retry_count", "llm_latency_ms", "llm_retries")
    failed = steps.filter(~F.col("succeeded")).select(
        "question_id", "retry_count", "calls", "last_error")
    return LoopResult(final, accepted, retries, metrics, failed)


def persist_loop_tables(result: LoopResult, stored_answers: DataFrame,
                        stored_scores: DataFrame, stored_metrics: DataFrame,
                        now: datetime | None = None) -> dict[str, DataFrame]:
    """The stored tables after the loop's writes (answers and metrics upserted,
    retry events appended) and the quarantine rows of failed generations."""
    answers = TB.upsert_answers(stored_answers, result.accepted.withColumn(
        "_seq", F.col("retry_count")), now, seq="_seq")
    metrics = TB.upsert_call_metrics(stored_metrics, result.call_metrics.withColumn(
        "_seq", F.col("retry_count")), now, seq="_seq")
    scores = TB.append_retry_scores(stored_scores, result.retry_events, now)
    quarantine = result.failed.select(
        F.lit("generation").alias("topic"), F.lit(None).cast("long").alias("msg_offset"),
        F.lit("generate").alias("stage"),
        F.concat(F.lit("no answer after "), F.col("calls").cast("string"),
                 F.lit(" calls, last failure: "), F.coalesce("last_error", F.lit("none")))
        .alias("reason"),
        F.to_json(F.struct("question_id", "retry_count")).alias("value"))
    return {"answers": answers, "call_metrics": metrics, "retry_scores": scores,
            "quarantine": quarantine}


def score_and_route(prepared: DataFrame, outcomes: DataFrame,
                    threshold: float = DEFAULT_THRESHOLD,
                    max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Score every recorded answer of every question at each retry count 0..limit.

    Each question is expanded to its ``max_retries + 1`` retry counts with a
    generator (not a cross join), joined to the recorded generations and
    scored; failed generations give no row.
    """
    expanded = spread(prepared).select(
        "question_id", "question_text", "answer_ref",
        F.explode(F.sequence(F.lit(0), F.lit(max_retries))).alias("retry_count"))
    attempts = apply_outcomes(expanded, outcomes).filter("succeeded")
    scored = score_rouge_l(attempts)
    route = (F.when(F.col("quality_score") >= F.lit(threshold), F.lit("scored"))
             .when(F.col("retry_count") < F.lit(max_retries), F.lit("retry"))
             .otherwise(F.lit("rejected")))
    return scored.select("question_id", "retry_count", "quality_score", route.alias("route"))


def retry_policy_yield(prepared: DataFrame, outcomes: DataFrame,
                       thresholds: list[float] | None = None,
                       max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """What the loop would yield and cost at each threshold and retry limit.

    One row per threshold (0, 0.05, ..., 1 unless given) and limit 0 to
    ``max_retries``: questions accepted, rejected and failed, successful
    generations, and model calls.

    Every recorded generation is scored once.  A question then is only a short
    list of steps, each with the calls it made and the number of thresholds it
    reaches (-1: it failed).  Questions with equal lists are counted together,
    and the settings are tried on the distinct lists.
    """
    thresholds = sorted(thresholds or [k / 20 for k in range(21)])
    spark = prepared.sparkSession
    expanded = spread(prepared).select(
        "question_id", "answer_ref",
        F.explode(F.sequence(F.lit(0), F.lit(max_retries))).alias("retry_count"))
    attempts = apply_outcomes(expanded, outcomes)
    scored = score_rouge_l(attempts.withColumn("answer_llm", F.coalesce("answer_llm", F.lit(""))))
    reached = F.size(F.filter(F.array(*[F.lit(float(t)) for t in thresholds]),
                              lambda t: t <= F.col("quality_score")))
    step = F.struct("retry_count", F.when(F.col("succeeded"), reached).otherwise(-1).alias("reached"),
                    "calls")
    steps = (scored.groupBy("question_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
             .groupBy("steps").agg(F.count("*").alias("questions")))

    settings = spark.createDataFrame(
        [(k, float(t), limit) for k, t in enumerate(thresholds) for limit in range(max_retries + 1)],
        "k int, threshold double, retry_limit int")
    tried = steps.select("steps", "questions", F.explode(F.sequence(
        F.lit(0), F.lit(len(thresholds) - 1))).alias("k")).select("*", F.explode(F.sequence(
            F.lit(0), F.lit(max_retries))).alias("retry_limit"))
    ends = F.filter(F.slice("steps", 1, F.col("retry_limit") + 1),
                    lambda s: (s["reached"] < 0) | (s["reached"] > F.col("k")))
    tried = tried.withColumn("last", F.coalesce(F.get(ends, F.lit(0))["retry_count"], "retry_limit")) \
        .withColumn("made", F.slice("steps", 1, F.col("last") + 1)) \
        .withColumn("reached", F.element_at("made", -1)["reached"])

    def total(amount) -> Column:
        return F.sum(amount * F.col("questions"))

    failed, accepted = F.col("reached") < 0, F.col("reached") > F.col("k")
    totals = tried.groupBy("k", "retry_limit").agg(
        total(accepted.cast("int")).alias("accepted"),
        total((~accepted & ~failed).cast("int")).alias("rejected"),
        total(failed.cast("int")).alias("failed"),
        total(F.size("made") - failed.cast("int")).alias("generations"),
        total(F.aggregate("made", F.lit(0), lambda n, s: n + s["calls"])).alias("calls"))
    return settings.join(totals, ["k", "retry_limit"], "left").select(
        "threshold", "retry_limit", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (
            "accepted", "rejected", "failed", "generations", "calls")])


def outcome_by_class(result: LoopResult, corpus: DataFrame) -> DataFrame:
    """Loop outcomes per corpus class: which kinds of question the model answers well.

    One row per ``(class_index, outcome)`` with the questions, their mean final
    score (NULL when every generation failed) and mean generations.  Classes
    are skewed, so this is a grouped aggregate that combines map-side.
    """
    classes = corpus.select(F.col("id").cast("string").alias("question_id"), "class_index")
    return (result.outcomes.join(classes, "question_id")
            .groupBy("class_index", "outcome")
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.avg("quality_score").alias("avg_final_score"),
                 F.avg("generations").alias("avg_generations")))


def latency_by_outcome(result: LoopResult) -> DataFrame:
    """Model call cost per final loop outcome.

    For each outcome: questions, successful generations, failed calls before
    those successes, and the mean and maximum latency of a generation
    (waits included).  Failed generations add no latency row, as they write
    no metrics.
    """
    per_question = result.call_metrics.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_gens"),
        F.sum("llm_retries").alias("_failed_calls"),
        F.sum("llm_latency_ms").alias("_latency_sum"),
        F.max("llm_latency_ms").alias("_latency_max"))
    j = result.outcomes.join(per_question, "question_id", "left")
    return j.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("questions"),
        F.coalesce(F.sum("_gens"), F.lit(0)).alias("generations"),
        F.coalesce(F.sum("_failed_calls"), F.lit(0)).alias("failed_calls"),
        (F.sum("_latency_sum") / F.sum("_gens")).alias("avg_latency_ms"),
        F.max("_latency_max").alias("max_latency_ms"))
