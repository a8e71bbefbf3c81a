"""Filling and refreshing the stored answers with the quality loop."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rougegate.operators import corpus as C
from rougegate.operators.reports import rescore_stored_answers
from rougegate.operators.routing import DEFAULT_THRESHOLD
from rougegate.operators.scoring import score_rouge_l
from rougegate.partitioning import spread
from rougegate.plans.quality_loop import Generator, LoopResult, run_rounds
from rougegate.session import ensure_checkpoint_dir


@dataclass
class UpkeepResult:
    """``rows`` is the job's result; ``loop`` holds what must be stored."""

    rows: DataFrame
    loop: LoopResult


def reusable_answers(questions: DataFrame, stored: DataFrame,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The best stored answer to the same question text, if it is good enough.

    Returns ``question_id``, ``llm_answer``, ``quality_score`` and
    ``reused_from``.  Ties go to the smallest id of a stored answer.  Equal
    answers to a text, and equal references, are scored once.
    """
    answers = stored.groupBy("question_text", F.coalesce("llm_answer", F.lit("")).alias("answer_llm")) \
        .agg(F.min("question_id").alias("reused_from"))
    asked = questions.select("question_text", "answer_ref").distinct()
    scored = score_rouge_l(spread(asked.join(answers, "question_text")))
    best = (scored.filter(F.col("quality_score") >= threshold)
            .groupBy("question_text", "answer_ref")
            .agg(F.min(F.struct((-F.col("quality_score")).alias("low"), "reused_from", "answer_llm"))
                 .alias("best")))
    return questions.join(best, ["question_text", "answer_ref"]).select(
        "question_id", "question_text", F.col("best.answer_llm").alias("llm_answer"),
        (-F.col("best.low")).alias("quality_score"), F.col("best.reused_from").alias("reused_from"))


def answer_open_questions(corpus: DataFrame, stored: DataFrame, generate: Generator,
                          threshold: float = DEFAULT_THRESHOLD) -> UpkeepResult:
    """Answer every question without a stored answer.

    A good stored answer to the same text is reused; the model is asked only
    for the other questions.
    """
    ensure_checkpoint_dir(corpus.sparkSession)
    opened = C.skip_answered(C.prepare_questions(corpus), stored)
    reused = reusable_answers(opened, stored, threshold).checkpoint()
    loop = run_rounds(opened.join(reused, "question_id", "left_anti"), generate, threshold)
    answers = loop.accepted.select("question_id", F.col("answer_llm").alias("llm_answer"))
    asked = loop.outcomes.join(answers, "question_id", "left").select(
        "question_id", "outcome", "llm_answer", "quality_score",
        F.lit(None).cast("string").alias("reused_from"), "generations")
    rows = asked.unionByName(reused.select(
        "question_id", F.lit("reused").alias("outcome"), "llm_answer", "quality_score",
        "reused_from", F.lit(0).alias("generations")))
    stored_too = loop.accepted.unionByName(reused.select(
        "question_id", "question_text", F.col("llm_answer").alias("answer_llm"), "quality_score",
        F.lit(0).alias("retry_count")))
    return UpkeepResult(rows, replace(loop, accepted=stored_too))


def refresh_stored_answers(stored: DataFrame, corpus: DataFrame, generate: Generator,
                           threshold: float = DEFAULT_THRESHOLD) -> UpkeepResult:
    """The answers table with weak answers replaced where the model does better.

    ``action`` is 'kept' (the answer reaches the threshold), 'replaced',
    'weak' (no better answer was accepted) or 'unknown' (no such question in
    the corpus; the row stays as it is).  Scores are brought up to date.
    """
    ensure_checkpoint_dir(corpus.sparkSession)
    rescored = rescore_stored_answers(stored, corpus, threshold).checkpoint()
    weak = rescored.filter(~F.col("accepted")).select("question_id")
    loop = run_rounds(C.prepare_questions(corpus).join(weak, "question_id", "left_semi"),
                      generate, threshold)
    better = loop.accepted.select("question_id", F.col("answer_llm").alias("_answer"),
                                  F.col("quality_score").alias("_score"))
    joined = (stored.join(rescored.select("question_id", "new_score", "accepted"), "question_id", "left")
              .join(better, "question_id", "left"))
    replaced = F.col("_score").isNotNull()
    action = (F.when(F.col("new_score").isNull(), "unknown").when(F.col("accepted"), "kept")
              .when(replaced, "replaced").otherwise("weak"))
    rows = joined.select(
        "question_id", action.alias("action"), "question_text",
        F.when(replaced, F.col("_answer")).otherwise(F.col("llm_answer")).alias("llm_answer"),
        F.coalesce("_score", "new_score", "score").alias("score"), "created_at")
    return UpkeepResult(rows, loop)
