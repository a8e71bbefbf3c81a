"""A hot question holding a third of all requests: results stay exact and the
request-to-model join is split by adaptive skew handling, not broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from rougegate.operators import generation as G
from rougegate.operators import reports as RP

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_question(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        n = 30_000
        requests = spark.range(n).select(
            F.col("id").alias("msg_offset"),
            F.when(F.col("id") % 3 == 0, F.lit("1"))
             .otherwise((F.col("id") % 997 + 2).cast("string")).alias("question_id"),
            F.lit(0).alias("retry_count"), F.lit("q").alias("question_text"))
        replies = spark.range(1, 1000).select(
            F.col("id").cast("string").alias("question_id"), F.lit(0).alias("retry_count"),
            F.lit(1).alias("call_no"), F.lit("ok").alias("outcome"),
            F.lit(None).cast("string").alias("error_message"),
            F.concat(F.lit("answer "), F.col("id").cast("string")).alias("reply_text"),
            F.lit(5).cast("long").alias("latency_ms"))
        attempts = G.apply_outcomes(requests, G.recorded_outcomes(replies))
        summary = attempts.groupBy("succeeded").count()
        rows = {r.succeeded: r["count"] for r in summary.collect()}
        assert rows == {True: n}
        hot = attempts.filter("question_id = '1'").select("answer_llm").distinct().collect()
        assert [r.answer_llm for r in hot] == ["answer 1"]
        assert attempts.count() == n
        attempts.collect()
        final = attempts._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in final and "BroadcastHashJoin" not in final
        counts = {r.question_id: r.requests for r in
                  RP.draws_per_question(requests).collect()}
        assert counts["1"] == n // 3 and sum(counts.values()) == n
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
