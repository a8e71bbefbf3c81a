"""Running the continuous jobs and reading their results.

Each ``run_*`` function starts a job, waits until it has drained what its
source holds (``availableNow``) and returns the job's result read back from
its log.  Production deployments call the ``start_*`` functions of
:mod:`rougegate.streaming.services` with ``available_now=False`` instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate import schemas as S
from rougegate.catalog import read_table
from rougegate.functions.json_fields import JsonRecord, parse_record
from rougegate.operators import tables as TB
from rougegate.operators.messages import CONSUMERS
from rougegate.operators.replay import replay
from rougegate.operators.routing import DEFAULT_MAX_RETRIES, DEFAULT_THRESHOLD
from rougegate.sources.live_table import LiveTable
from rougegate.sources.topics import (TOPIC_COLUMNS, TopicSource, publish_once, resolve_start,
                                      start_filter, table_topic, write_log)
from rougegate.streaming import services as SV

R = JsonRecord()


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def write_snapshot(table: DataFrame, path: str) -> DataFrame:
    """Write a table as a new snapshot under ``path``; earlier ones stay readable."""
    folder = f"{path}/snapshot={time.time_ns()}"
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot under ``path``."""
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max("snapshot")).first()[0]
    return snapshots.filter(F.col("snapshot") == newest).drop("snapshot")


def _cores(spark: SparkSession) -> int:
    """Spread each micro-batch over every core: the runners drain whole topics."""
    return spark.sparkContext.defaultParallelism


# -- plain topic reading and writing --------------------------------------------

def drain_topic(spark: SparkSession, source: TopicSource, work_dir: str, start="earliest",
                consumer: str = "reader") -> DataFrame:
    """Read a topic as a stream from ``start`` into a consumer log; return the log.

    The consumer keeps its position in its own checkpoint, so running it again
    returns the same rows with none repeated or lost.
    """
    folders = SV.JobFolders(work_dir, consumer)
    starts = resolve_start(spark, source, start, folders.checkpoint + "-start")
    stream = source.read_stream(spark).filter(start_filter(starts))
    _await(write_log(stream, folders.log, folders.checkpoint))
    return spark.read.parquet(folders.log).select(*TOPIC_COLUMNS)


def copy_topic(spark: SparkSession, source: TopicSource, work_dir: str) -> DataFrame:
    """Publish every non-null value of a topic to a new topic and read it back."""
    folders = SV.JobFolders(work_dir, "publisher")
    stream = source.read_stream(spark).filter(F.col("value").isNotNull()).select(
        "msg_partition", "msg_offset", F.current_timestamp().alias("msg_time"), "value")
    _await(write_log(stream, folders.log, folders.checkpoint))
    read_back = drain_topic(spark, TopicSource.folder(folders.log), work_dir,
                            consumer="subscriber")
    return read_back.select("value")


def replay_quarantine(quarantined: DataFrame, work_dir: str) -> DataFrame:
    """Repair a quarantine table and publish what its consumers now accept.

    Each recovered message goes once to ``<work_dir>/<topic>``, under the partition
    and offset of its record.  All others are written as the quarantine that remains.
    """
    replayed = write_snapshot(replay(quarantined), f"{work_dir}/replayed")
    for topic in CONSUMERS:
        publish_once(replayed.filter(F.col("recovered") & (F.col("topic") == topic)).select(
            "msg_partition", "msg_offset", F.current_timestamp().alias("msg_time"),
            "value"), f"{work_dir}/{topic}")
    place = ["topic", "msg_partition", "msg_offset"]
    lost = replayed.filter(~F.col("recovered")).select(*place)
    write_snapshot(quarantined.join(lost, place, "left_semi"), f"{work_dir}/quarantine")
    return replayed


# -- worker -------------------------------------------------------------------------

def worker_log(spark: SparkSession, folders: SV.JobFolders) -> DataFrame:
    return SV.read_log(spark, folders.log, SV.WORKER_LOG_SCHEMA)


def run_worker(spark: SparkSession, source: TopicSource, outcomes: DataFrame,
               stored_metrics: DataFrame, work_dir: str, start="earliest") -> DataFrame:
    folders = SV.JobFolders(work_dir, "worker")
    outcomes = outcomes.checkpoint(eager=True)
    _await(SV.start_worker(spark, [source], outcomes, folders, start, parallelism=_cores(spark)))
    _await(SV.start_metrics_table(spark, folders, stored_metrics, f"{work_dir}/call_metrics")[1])
    return worker_log(spark, folders).filter(F.col("kind") == "response").select(
        "source_offset", "question_id", "retry_count", "trace_id", "answer_llm",
        "llm_retries", "llm_latency_ms")


# -- scorer -------------------------------------------------------------------------

def scorer_log(spark: SparkSession, folders: SV.JobFolders) -> DataFrame:
    return SV.read_log(spark, folders.log, SV.SCORER_LOG_SCHEMA)


def run_scorer(spark: SparkSession, source: TopicSource, work_dir: str, start="earliest",
               threshold: float = DEFAULT_THRESHOLD,
               max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    folders = SV.JobFolders(work_dir, "scorer")
    _await(SV.start_scorer(spark, source, folders, start, threshold, max_retries,
                           parallelism=_cores(spark)))
    return scorer_log(spark, folders).filter(F.col("route") != "quarantine").select(
        "source_offset", "route", "question_id", "retry_count", "quality_score")


def run_scored_answers(spark: SparkSession, source, stored_answers: DataFrame, work_dir: str,
                       start="earliest") -> DataFrame:
    """Score a topic of any number of partitions and keep the newest accepted answers.

    The newest answer to a question has the latest record time, then the higher
    partition, then the higher offset: offsets alone repeat across partitions.
    Returns the answers table with the place of the record behind each update.
    """
    run_scorer(spark, source, work_dir, start)
    order = F.struct("source_time", "msg_partition", "source_offset")
    message = F.from_json("value", "answer_llm string, question_text string")
    updates = scorer_log(spark, SV.JobFolders(work_dir, "scorer")).filter(
        "route = 'scored' AND question_id <> ''").select(
        "question_id", "quality_score", "msg_time", order.alias("order"), message.alias("m")).select(
        "*", "m.*")
    newest = updates.groupBy("question_id").agg(F.max("order").alias("last"))
    table = TB.upsert_answers(stored_answers, updates, seq="order", time_col="msg_time")
    return write_snapshot(table.join(newest, "question_id", "left").select(
        *table.columns, F.col("last.msg_partition").alias("source_partition"),
        F.col("last.source_offset").alias("source_offset")), f"{work_dir}/answers")


# -- persisters -----------------------------------------------------------------------

def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """The answers table that a job keeps under ``path``, as it is now."""
    return LiveTable(spark, path, "question_id").refresh().read().select(*S.ANSWERS.fieldNames())


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The call metrics that a job keeps under ``path``, as they are now."""
    return LiveTable(spark, path, "question_id").refresh().read().select(*S.CALL_METRICS.fieldNames())


def retry_history(spark: SparkSession, folders: SV.JobFolders,
                  stored_scores: DataFrame) -> DataFrame:
    """The stored scores and what the persister's log adds; the log is the history's newer part."""
    new = SV.read_log(spark, folders.log, SV.RETRIES_LOG_SCHEMA) \
        .filter(F.col("kind") == "append") \
        .select("question_id", "retry_count", "quality_score",
                F.col("applied_at").cast("timestamp_ntz").alias("created_t"))
    return stored_scores.select("question_id", "retry_count", "quality_score", "created_t") \
        .unionByName(new)


def run_answer_persister(spark: SparkSession, source: TopicSource, stored_answers: DataFrame,
                         work_dir: str, start="latest") -> DataFrame:
    folders = SV.JobFolders(work_dir, "answer-persister")
    _await(SV.start_answer_persister(spark, source, folders, start, parallelism=_cores(spark)))
    _await(SV.start_answers_table(spark, folders, stored_answers, f"{work_dir}/answers")[1])
    return read_answers(spark, f"{work_dir}/answers")


def run_retry_persister(spark: SparkSession, source: TopicSource, stored_scores: DataFrame,
                        work_dir: str, start="latest") -> DataFrame:
    folders = SV.JobFolders(work_dir, "retry-persister")
    _await(SV.start_retry_persister(spark, source, folders, start, parallelism=_cores(spark)))
    return retry_history(spark, folders, stored_scores)


# -- constraint check -------------------------------------------------------------------

def conform_accepted(spark: SparkSession, accepted_topic: DataFrame, stored_answers: DataFrame,
                     work_dir: str) -> DataFrame:
    """Check accepted-topic objects against the answers table's constraints.

    Violating rows are written to a quarantine table under ``work_dir``.
    """
    parsed = parse_record(accepted_topic, ["question_id", "question_text"]) \
        .filter(F.col("_decode_error").isNull())
    candidates = parsed.selectExpr("msg_offset", f"{R.id_text('question_id')} AS question_id",
                                   f"{R.string('question_text')} AS question_text", "value")
    checked = TB.conform_answers(candidates.checkpoint(), stored_answers)
    path = f"{work_dir}/conformance"
    checked.write.parquet(path)
    result = spark.read.parquet(path)
    result.filter(F.col("violation").isNotNull()).select(
        F.lit("accepted").alias("topic"), "msg_offset", F.lit("conform").alias("stage"),
        F.col("violation").alias("reason"), "value").write.parquet(f"{work_dir}/quarantine")
    return result.select("msg_offset", "question_id", "violation")


# -- linked loop -------------------------------------------------------------------------

def run_linked_loop(spark: SparkSession, pending: TopicSource, outcomes: DataFrame,
                    work_dir: str, threshold: float = DEFAULT_THRESHOLD,
                    max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Worker and scorer linked through topics, drained to the end.

    The worker reads the pending topic and the scorer's requeues; the scorer
    reads the worker's responses.  Both run as ``availableNow`` queries in
    turn until a scorer run adds no requeue.  Every valid request ends once as
    accepted, rejected or failed (quarantined).  The two persisters then read
    the scorer's accepted and retry topics, and the answers, retry history and
    call metrics tables are written under ``work_dir``.
    """
    worker = SV.JobFolders(work_dir, "worker")
    scorer = SV.JobFolders(work_dir, "scorer")
    SV.ensure_log(spark, scorer, SV.SCORER_LOG_SCHEMA)
    outcomes = outcomes.checkpoint(eager=True)
    requeues = SV.scorer_topic(scorer, "pending")
    responses = SV.worker_topic(worker, "response")
    # Every hop raises the retry count, so at some pass nothing is requeued.
    while True:
        _await(SV.start_worker(spark, [pending, requeues], outcomes, worker, "earliest",
                               parallelism=_cores(spark)))
        scoring = SV.start_scorer(spark, responses, scorer, "earliest", threshold, max_retries,
                                  parallelism=_cores(spark))
        _await(scoring)
        if not _requeued(scoring):
            break
    persist_linked_tables(spark, worker, scorer, work_dir)
    return linked_loop_outcomes(spark, worker, scorer)


def _requeued(scoring) -> bool:
    """Whether a finished scorer query sent a question back, as far as its progress is kept."""
    batches = scoring.recentProgress
    kept = SparkSession.active().conf.get("spark.sql.streaming.numRecentProgressUpdates", "100")
    return len(batches) >= int(kept) or any(
        b.observedMetrics["scorer"]["requeued"] for b in batches if "scorer" in b.observedMetrics)


def persist_linked_tables(spark: SparkSession, worker: SV.JobFolders, scorer: SV.JobFolders,
                          work_dir: str) -> None:
    """Persist what the linked loop produced, starting from empty stored tables."""
    answers = SV.JobFolders(work_dir, "answer-persister")
    retries = SV.JobFolders(work_dir, "retry-persister")
    _await(SV.start_answer_persister(spark, SV.scorer_topic(scorer, "accepted"), answers,
                                     "earliest", parallelism=_cores(spark)),
           SV.start_retry_persister(spark, SV.scorer_topic(scorer, "retry"), retries,
                                    "earliest", parallelism=_cores(spark)))
    empty = {name: spark.createDataFrame([], schema)
             for name, schema in (("answers", S.ANSWERS), ("metrics", S.CALL_METRICS))}
    _await(SV.start_answers_table(spark, answers, empty["answers"], f"{work_dir}/answers", True)[1],
           SV.start_metrics_table(spark, worker, empty["metrics"], f"{work_dir}/call_metrics", True)[1])


def linked_loop_outcomes(spark: SparkSession, worker: SV.JobFolders,
                         scorer: SV.JobFolders) -> DataFrame:
    """One row per valid request that started a chain, with how the chain ended."""
    origin = [F.col("origin_partition").alias("source_partition"), F.col("origin_offset").alias("source_offset")]
    w = worker_log(spark, worker)
    s = scorer_log(spark, scorer)
    starts = w.filter((F.col("kind") != "invalid") & ~F.col("requeued")) \
        .select(*origin, "question_id")
    generations = w.filter(F.col("kind") == "response").groupBy(*origin) \
        .agg(F.count(F.lit(1)).cast("int").alias("generations"))
    ends = s.filter(F.col("route").isin("scored", "rejected")).select(
        *origin,
        F.when(F.col("route") == "scored", F.lit("accepted")).otherwise(F.lit("rejected"))
         .alias("outcome"),
        F.col("incoming_retry_count").alias("final_retry_count"), "quality_score")
    failed = w.filter(F.col("kind") == "failed").select(
        *origin, F.lit("failed").alias("outcome"),
        F.coalesce(F.col("retry_count"), F.lit(0)).alias("final_retry_count"),
        F.lit(None).cast("double").alias("quality_score"))
    terminal = ends.unionByName(failed)
    place = ["source_partition", "source_offset"]
    return (starts.join(terminal, place, "left")
                  .join(generations, place, "left")
                  .select(*place, "question_id", "outcome", "final_retry_count",
                          "quality_score",
                          F.coalesce("generations", F.lit(0)).alias("generations")))


# -- the generation service -----------------------------------------------------------------

def run_service(spark: SparkSession, base: str, outcomes: DataFrame, work_dir: str,
                start="latest") -> DataFrame:
    """Run the worker and both persisters together as one service, twice.

    The three consumers keep separate checkpoints.  The second run is a
    restart of the whole service and must add nothing.  Returns, per
    consumer and record kind, how many records its log holds.
    """
    outcomes = outcomes.checkpoint(eager=True)
    service = SV.GenerationService(
        spark, work_dir, table_topic(spark, base, "pending_topic"),
        table_topic(spark, base, "accepted_topic"), table_topic(spark, base, "retry_topic"),
        outcomes, start, _cores(spark), read_table(spark, base, "stored_answers"),
        read_table(spark, base, "stored_metrics"))
    for _ in range(2):
        service.start(available_now=True).await_termination()
    worker = service.folders["worker"]
    answers = service.folders["answer-persister"]
    retries = service.folders["retry-persister"]
    logs = {
        "worker": (worker, SV.WORKER_LOG_SCHEMA),
        "answer_persister": (answers, SV.ANSWERS_LOG_SCHEMA),
        "retry_persister": (retries, SV.RETRIES_LOG_SCHEMA),
    }
    out = None
    for name, (folders, schema) in logs.items():
        counts = SV.read_log(spark, folders.log, schema).groupBy("kind") \
            .agg(F.count(F.lit(1)).alias("records")) \
            .select(F.lit(name).alias("consumer"), "kind", "records")
        out = counts if out is None else out.unionByName(counts)
    return out
