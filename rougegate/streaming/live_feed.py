"""The question feed beside the answer persister.

A draw is skipped if its question has a stored answer at the time of the
draw.  Draws and accepted answers arrive in two topics, in any order.  So both
are logged as streams first, and each draw is then compared with the answers
whose messages are older than it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rougegate.operators import messages as M
from rougegate.operators import tables as TB
from rougegate.operators.earlier import greatest_earlier
from rougegate.sources.topics import publish_once, write_log
from rougegate.streaming import pipelines as PL
from rougegate.streaming import services as SV

DRAWS_LOG_SCHEMA = ("msg_partition int, msg_offset bigint, msg_time timestamp, question_id string, "
                    "value string, stage string, reason string, kind string")
JUDGED = ("msg_partition int, msg_offset bigint, msg_time timestamp, question_id string, value string, "
          "skipped boolean, llm_answer string, score double")


def draws_log_stream(requests: DataFrame) -> DataFrame:
    """Requests by kind: 'draw' (never tried before), 'requeue' or 'invalid'."""
    kind = (F.when(F.col("_stage").isNotNull(), "invalid")
            .when(F.coalesce("retry_count", F.lit(0)) == 0, "draw").otherwise("requeue"))
    return M.parse_requests(requests).select(
        "msg_partition", "msg_offset", "msg_time", "question_id", "value",
        F.col("_stage").alias("stage"), F.col("_reason").alias("reason"), kind.alias("kind"))


def answers_at_draws(draws: DataFrame, updates: DataFrame, stored: DataFrame,
                     parts: int | None = None) -> DataFrame:
    """Adds to each draw whether it is ``skipped``, and the stored answer at that moment.

    Of the updates with a smaller ``msg_time``, the one with the highest offset
    counts; without one, the row of ``stored`` does, if there is any.
    """
    place = ["msg_partition", "msg_offset", "msg_time", "question_id"]
    nothing = F.lit(None).cast("struct<msg_offset:bigint,answer_llm:string,quality_score:double>")
    rows = draws.select(*place, "value", F.lit(0).alias("_kind"), nothing.alias("update")).unionByName(
        updates.select(*place, F.lit(None).cast("string").alias("value"), F.lit(1).alias("_kind"),
                       F.struct("msg_offset", "answer_llm", "quality_score").alias("update")))
    # at equal times draws come first, so that they don't see the update
    seen = greatest_earlier(rows, "question_id", ["msg_time", "_kind", "msg_partition", "msg_offset"],
                            "update", parts).filter("_kind = 0")
    known = stored.select("question_id", "llm_answer", "score", F.lit(True).alias("_stored"))
    updated = F.col("earlier").isNotNull()
    return seen.join(known, "question_id", "left").select(
        *place, "value", (updated | F.col("_stored").isNotNull()).alias("skipped"),
        F.when(updated, F.col("earlier.answer_llm")).otherwise(F.col("llm_answer")).alias("llm_answer"),
        F.when(updated, F.col("earlier.quality_score")).otherwise(F.col("score")).alias("score"))


def run_live_feed(spark: SparkSession, draws, accepted, stored_answers: DataFrame,
                  work_dir: str) -> DataFrame:
    """Read new draws and answers, bring the answers table up to date and publish.

    Draws are read before answers: every answer older than a draw is then known.
    Each run judges the new draws only, with the answers to their questions.  A
    draw that isn't skipped is published once to ``<work_dir>/requests``, however
    often the job runs.  Returns all draws so far.
    """
    feed, persister = SV.JobFolders(work_dir, "feed"), SV.JobFolders(work_dir, "answer-persister")
    cores = spark.sparkContext.defaultParallelism
    write_log(draws_log_stream(draws.read_stream(spark).repartition(cores)), feed.log, feed.checkpoint,
              partition_by=["kind"]).awaitTermination()
    PL.run_answer_persister(spark, accepted, stored_answers, work_dir, start="earliest")

    def judge(batch: DataFrame, number: int) -> None:
        drawn = batch.select("question_id").distinct()
        updates = SV.read_log(spark, persister.log, SV.ANSWERS_LOG_SCHEMA).filter("kind = 'update'")
        judged = answers_at_draws(batch, updates.join(drawn, "question_id", "left_semi"),
                                  stored_answers.join(drawn, "question_id", "left_semi")).checkpoint()
        TB.append_batch(judged, f"{work_dir}/draws", str(number))
        publish_once(judged.filter(~F.col("skipped")), f"{work_dir}/requests")

    draws = spark.readStream.schema(DRAWS_LOG_SCHEMA).parquet(feed.log).filter("kind = 'draw'")
    (draws.writeStream.option("checkpointLocation", f"{feed.checkpoint}-judged").foreachBatch(judge)
     .trigger(availableNow=True).start().awaitTermination())
    return TB.read_batches(spark, f"{work_dir}/draws", StructType.fromDDL(JUDGED)).select(
        "msg_offset", "question_id", "skipped", "llm_answer", "score")
