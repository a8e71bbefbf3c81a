"""Reports over the topics and stored tables.

All are grouped aggregates (combined map-side, so hot questions cost one
partial row per task), anti joins, or single-pass global aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rougegate.functions.text import strip_ws
from rougegate.partitioning import spread
from rougegate.operators import messages as M
from rougegate.operators.earlier import greatest_earlier
from rougegate.operators.routing import DEFAULT_MAX_RETRIES, DEFAULT_THRESHOLD
from rougegate.operators.scoring import (f1_expr, measure_overlap, recall_expr, score_bin,
                                         score_rouge_l)


def acceptance_by_retry(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                        max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Per incoming retry count: records and how many were accepted, requeued, rejected."""
    s, rc = F.col("quality_score"), F.col("retry_count")
    acc = s >= F.lit(threshold)
    req = ~acc & (rc < F.lit(max_retries))
    return scored.groupBy("retry_count").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(acc, 1)).alias("scored"),
        F.count(F.when(req, 1)).alias("requeued"),
        F.count(F.when(~acc & ~req, 1)).alias("rejected"))


def threshold_sweep(scored: DataFrame, steps: int = 20) -> DataFrame:
    """Passing answers at each threshold ``k / steps``, k = 0..steps.

    One global aggregate computes every threshold's count in a single pass;
    ``stack`` then turns the columns into rows.
    """
    s = F.col("quality_score")
    counts = [F.count(F.when(s >= F.lit(k / steps), 1)).alias(f"p{k}") for k in range(steps + 1)]
    agg = scored.agg(F.count(F.lit(1)).alias("total"), *counts)
    stack = ", ".join(f"cast({k / steps!r} as double), p{k}" for k in range(steps + 1))
    rows = agg.selectExpr("total", f"stack({steps + 1}, {stack}) as (threshold, passed)")
    return rows.select(
        "threshold", "passed",
        F.when(F.col("total") == 0, F.lit(0.0))
         .otherwise(F.col("passed") / F.col("total")).alias("share"))


def metric_disagreement(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs that F1 and recall would route differently at the threshold."""
    o = measure_overlap(pairs)
    f1 = f1_expr(F.col("m"), F.col("n"), F.col("lcs"))
    rec = recall_expr(F.col("m"), F.col("lcs"))
    t = o.select("msg_offset", f1.alias("quality_score"), rec.alias("recall"))
    pf = F.col("quality_score") >= F.lit(threshold)
    pr = F.coalesce(F.col("recall") >= F.lit(threshold), F.lit(False))
    return t.filter(pf != pr).select("msg_offset", "quality_score", "recall",
                                     pf.alias("passes_f1"))


def score_histogram(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Pairs per (incoming retry count, F1 bin of width ``1 / bins``)."""
    o = measure_overlap(pairs)
    return (o.select("retry_count", score_bin(F.col("m"), F.col("n"), F.col("lcs"), bins)
                     .alias("bin"))
             .groupBy("retry_count", "bin").agg(F.count(F.lit(1)).alias("pairs")))


def retry_score_summary(stored_scores: DataFrame) -> DataFrame:
    """Per question: events, largest retry count and score range of the history."""
    return stored_scores.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("retry_count").alias("max_retry_count"),
        F.min("quality_score").alias("min_score"),
        F.max("quality_score").alias("max_score"),
        F.avg("quality_score").alias("avg_score"))


HOUR_MS = 3_600_000


def latency_summary(stored_metrics: DataFrame) -> DataFrame:
    """Per failed-call count: questions, mean and max latency, and hour-long waits."""
    lat = F.col("llm_latency_ms")
    return stored_metrics.groupBy("llm_retries").agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg(lat.cast("double")).alias("avg_latency_ms"),
        F.max(lat).alias("max_latency_ms"),
        F.count(F.when(lat >= F.lit(HOUR_MS), 1)).alias("hour_waits"))


def rescore_stored_answers(stored_answers: DataFrame, corpus: DataFrame,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Recompute stored answers' F1 against the corpus reference."""
    refs = corpus.select(F.col("id").cast("string").alias("question_id"),
                         strip_ws(F.coalesce("best_answer", F.lit(""))).alias("answer_ref"))
    pairs = spread(stored_answers).select(
        "question_id", F.col("score").alias("stored_score"),
        F.coalesce("llm_answer", F.lit("")).alias("answer_llm")).join(refs, "question_id")
    scored = score_rouge_l(pairs, out="new_score")
    return scored.select("question_id", "stored_score", "new_score",
                         (F.col("new_score") >= F.lit(threshold)).alias("accepted"))


def quarantine_summary(topics: dict[str, DataFrame]) -> DataFrame:
    """Quarantined records per (topic, stage) and their share of the topic."""
    q = M.quarantine_records(topics).groupBy("topic", "stage") \
        .agg(F.count(F.lit(1)).alias("records"))
    totals = None
    for name, df in topics.items():
        t = df.agg(F.count(F.lit(1)).alias("total")).withColumn("topic", F.lit(name))
        totals = t if totals is None else totals.unionByName(t)
    return q.join(totals, "topic").select(
        "topic", "stage", "records", (F.col("records") / F.col("total")).alias("share"))


def quarantine_by_hour(topics: dict[str, DataFrame]) -> DataFrame:
    """Quarantined records per topic, stage and broker hour, to spot producer incidents."""
    q = M.quarantine_records(topics, keep=("msg_time",))
    return q.groupBy("topic", "stage", F.date_trunc("hour", "msg_time").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("records"))


def answer_churn(updates: DataFrame) -> DataFrame:
    """How often each question's accepted answer changed, and whether the newest
    answer scored below the best one seen.

    ``updates`` are valid accepted-answer records (``msg_offset``,
    ``question_id``, ``answer_llm``, ``quality_score``).  Everything is a
    grouped aggregate: the distinct count is split into two aggregation levels
    by Spark and the newest score is a ``max_by`` on the offset, so a hot
    question never has its records sorted in one task.
    """
    g = updates.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.countDistinct("answer_llm").alias("distinct_answers"),
        F.max("quality_score").alias("best_score"),
        F.max_by("quality_score", "msg_offset").alias("last_score"))
    return g.withColumn("regressed", F.coalesce(F.col("last_score") < F.col("best_score"),
                                                F.lit(False)))


def draws_per_question(valid_requests: DataFrame) -> DataFrame:
    """Valid pending requests per question, split into new draws and requeues."""
    new = F.coalesce(F.col("retry_count"), F.lit(0)) == 0
    return valid_requests.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(new, 1)).alias("new_requests"),
        F.count(F.when(~new, 1)).alias("requeues"))


def pending_backlog(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid requests with a trace id that no decoded response carries."""
    traced = requests.filter(F.col("trace_id").isNotNull())
    answered = responses.filter(F.col("trace_id").isNotNull()).select("trace_id").distinct()
    return traced.join(answered, "trace_id", "left_anti").select(
        "msg_offset", "question_id", "retry_count", "trace_id")


def redelivered_records(topics: dict[str, DataFrame]) -> DataFrame:
    """Records repeating an earlier record's value in the same topic.

    Values are grouped by their SHA-256 digest (32 bytes) and length, so only
    digests are shuffled, not message texts; the grouped minimum combines
    map-side even when one value is redelivered very often.
    """
    out = None
    for name, df in topics.items():
        keyed = df.filter(F.col("value").isNotNull() & (F.col("value") != "")).select(
            "msg_offset", F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"),
            F.length("value").alias("_len"))
        first = keyed.groupBy("_digest", "_len").agg(F.min("msg_offset").alias("first_offset"))
        rep = keyed.join(first, ["_digest", "_len"]).filter(
            F.col("msg_offset") > F.col("first_offset")).select(
            F.lit(name).alias("topic"), "msg_offset", "first_offset")
        out = rep if out is None else out.unionByName(rep)
    return out


def approx_distinct_questions(topics: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct question ids in each topic's valid records."""
    out = None
    for name, df in topics.items():
        ids = M.good(M.CONSUMERS[name](df)).select("question_id")
        est = ids.agg(F.approx_count_distinct("question_id", rsd).alias("distinct_questions")) \
                 .select(F.lit(name).alias("topic"), "distinct_questions")
        out = est if out is None else out.unionByName(est)
    return out


def approx_latency_quantiles(stored_metrics: DataFrame,
                             quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate latency quantiles (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    p = stored_metrics.agg(F.percentile_approx("llm_latency_ms", list(quantiles), accuracy)
                           .alias("_p"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"),
                         F.col("_p").alias("llm_latency_ms"))
    return p.select(F.inline(pairs)).select(F.col("q").cast("double"),
                                            F.col("llm_latency_ms").cast("long"))


def top_questions(valid_requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested questions and their request counts.

    The counts are exact: a grouped count combines map-side and the top-n is
    a per-partition ``TakeOrderedAndProject``, which scales as well as a
    frequency sketch and has no estimation error.
    """
    counts = valid_requests.groupBy("question_id").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.col("requests").desc(), F.col("question_id")).limit(n)


def score_regressions(updates: DataFrame, parts: int | None = None) -> DataFrame:
    """Accepted updates that scored below the question's update before them.

    Updates without a score are passed over.  ``parts``: see
    :func:`~rougegate.operators.earlier.greatest_earlier`.
    """
    scored = updates.filter(F.col("quality_score").isNotNull()).select(
        "msg_offset", "question_id", "quality_score",
        F.struct("msg_offset", "quality_score").alias("update"))
    # offsets rise, so the greatest earlier update is the one just before
    found = greatest_earlier(scored, "question_id", ["msg_offset"], "update", parts)
    return found.filter(F.col("quality_score") < F.col("earlier.quality_score")).select(
        "msg_offset", "question_id", "quality_score",
        F.col("earlier.msg_offset").alias("previous_offset"),
        F.col("earlier.quality_score").alias("previous_score"))
