"""The continuous jobs: answer worker, quality scorer and the two persisters.

Each job is one Structured Streaming query that reads a topic, decodes and
validates every record once, and appends *one* log with a file sink.  The
log holds every outcome of a record (the message to publish, the keyed
update, the quarantine row), tagged by a partition column, so:

* a record is processed once per query and never lost: quarantined rows go
  to the same log as good ones, and a bad record never stops the stream;
* the file sink's commit log makes each micro-batch land exactly once, so a
  restart from the checkpoint or a replayed batch adds nothing;
* downstream topics and tables are views over the logs
  (:class:`~rougegate.sources.topics.TopicSource.log`), and a keyed table is
  its snapshot merged with the log's updates on read (newest update wins).

A published record keeps the partition and offset of the record it comes
from, and ``msg_time`` is when it was published: tables fed by these topics
order updates by time first.  Every message also carries ``origin_partition`` and
``origin_offset``, the place of the request that started its chain.  The worker
trusts them only in requeues, which it reads from a topic of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate.operators import messages as M
from rougegate.operators import tables as TB
from rougegate.operators.generation import recorded_generator
from rougegate.operators.routing import DEFAULT_MAX_RETRIES, DEFAULT_THRESHOLD, route_tags
from rougegate.operators.scoring import score_rouge_l
from rougegate.sources.live_table import LiveTable
from rougegate.sources.topics import (BATCH_BYTES_A_CORE, TopicSource, make_folder, resolve_start, start_filter,
                                      write_log)

def _now_ms() -> Column:
    return F.unix_millis(F.current_timestamp())


def _union_streams(streams: list[DataFrame]) -> DataFrame:
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _read_sources(spark: SparkSession, sources: list[TopicSource], start, state_dir: str,
                  parallelism: int | None = None) -> DataFrame:
    """The union of the source topics from ``start``.

    ``requeued`` is true for all sources but the first.

    ``parallelism`` round-robin repartitions each micro-batch; set it when a
    topic has fewer partitions (files, or Kafka partitions) than the cluster
    has cores, since decoding and scoring are CPU-bound per record.
    """
    parts = []
    for i, src in enumerate(sources):
        starts = resolve_start(spark, src, start if i == 0 else "earliest",
                               f"{state_dir}/source{i}")
        parts.append(src.read_stream(spark).filter(start_filter(starts))
                     .withColumn("requeued", F.lit(i > 0)))
    stream = _union_streams(parts)
    return stream.repartition(parallelism) if parallelism else stream


@dataclass
class JobFolders:
    """Folders of one job under a root: its log and its checkpoint."""

    root: str
    name: str
    log: str = field(init=False)
    checkpoint: str = field(init=False)

    def __post_init__(self):
        self.log = f"{self.root.rstrip('/')}/{self.name}/log"
        self.checkpoint = f"{self.root.rstrip('/')}/{self.name}/checkpoint"


# -- answer worker --------------------------------------------------------------

def _generator(model) -> Callable[[DataFrame], DataFrame]:
    """A recorded model (summary DataFrame) or a generator callable, as a callable."""
    return recorded_generator(model) if isinstance(model, DataFrame) else model


def _origin(trusted: Column) -> tuple[Column, Column]:
    """Place of the request that started a record's chain: as the record says, or its own."""
    named = trusted & F.col("origin_offset").isNotNull()
    return (F.when(named, F.col("origin_partition")).otherwise(F.col("msg_partition")).alias("origin_partition"),
            F.when(named, F.col("origin_offset")).otherwise(F.col("msg_offset")).alias("origin_offset"))


def worker_log_stream(requests: DataFrame, model) -> DataFrame:
    """Validate requests, generate answers and shape every outcome as a log row.

    ``model`` is a recorded model summary (see ``generation.recorded_outcomes``)
    or a generator such as ``generation.live_generator(make_responder)``;
    invalid records are marked ``_skip`` and never reach a live model.
    """
    parsed = M.parse_requests(requests).withColumn("_skip", F.col("_stage").isNotNull())
    attempts = _generator(model)(parsed)
    valid = F.col("_stage").isNull()
    ok = valid & F.col("succeeded")
    partition, offset = _origin(F.col("requeued"))
    shaped = attempts.select(
        F.when(~valid, F.lit("invalid")).when(ok, F.lit("response"))
         .otherwise(F.lit("failed")).alias("kind"),
        F.col("msg_offset").alias("source_offset"), "requeued",
        "msg_partition", F.col("msg_offset").alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
        "question_id", "question_text", "answer_ref", "retry_count", "trace_id",
        partition, offset, "answer_llm", "llm_retries", "llm_latency_ms",
        "calls", "last_error", F.col("_stage").alias("stage"),
        F.coalesce(F.col("_reason"),
                   F.when(valid & ~F.col("succeeded"),
                          F.concat(F.lit("generation failed after "),
                                   F.col("calls").cast("string"), F.lit(" calls")))
                   ).alias("reason"),
        F.col("value").alias("raw_value"))
    return shaped.select(
        "*", F.when(F.col("kind") == "response",
                    F.to_json(F.struct(
                        "question_id", "answer_llm", _now_ms().alias("ts"), "trace_id",
                        "retry_count", "question_text", "answer_ref", "origin_partition", "origin_offset"),
                        {"ignoreNullFields": "false"}))
              .otherwise(F.col("raw_value")).alias("value")).drop("raw_value")


def start_worker(spark: SparkSession, sources: list[TopicSource], model,
                 folders: JobFolders, start="latest", available_now: bool = True,
                 parallelism: int | None = None):
    """Start the answer worker over one or more request topics."""
    stream = _read_sources(spark, sources, start, folders.checkpoint + "-start", parallelism)
    return write_log(worker_log_stream(stream, model), folders.log, folders.checkpoint,
                     partition_by=["kind"], available_now=available_now,
                     query_name=None)


WORKER_LOG_SCHEMA = (
    "source_offset bigint, requeued boolean, msg_partition int, msg_offset bigint, msg_time timestamp, "
    "question_id string, question_text string, answer_ref string, retry_count int, "
    "trace_id string, origin_partition int, origin_offset bigint, answer_llm string, llm_retries int, "
    "llm_latency_ms bigint, calls int, last_error string, stage string, reason string, "
    "value string, kind string")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def worker_topic(folders: JobFolders, kind: str = "response") -> TopicSource:
    """One record kind of the worker's log as a topic: ``'response'`` is the
    response topic, ``'failed'`` and ``'invalid'`` are its quarantine."""
    return TopicSource.log(folders.log, "kind", kind)


# -- quality scorer ---------------------------------------------------------------

def scorer_log_stream(responses: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                      max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Score each response once and emit one log row per outgoing message."""
    parsed = M.parse_responses(responses)
    scored = score_rouge_l(parsed)
    valid = F.col("_stage").isNull()
    routes = F.when(~valid, F.array(F.lit("quarantine"))).otherwise(
        route_tags(F.col("quality_score"), F.col("retry_count"), threshold, max_retries))
    t = scored.select(*[c for c in scored.columns if c not in ("origin_partition", "origin_offset")],
                      *_origin(F.lit(True)), F.explode(routes).alias("route"))
    rc_out = F.when(F.col("route").isin("pending", "retry"), F.col("retry_count") + 1) \
        .otherwise(F.col("retry_count"))
    t = t.withColumn("_rc_out", rc_out)

    def js(*cols: Column) -> Column:
        return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})

    qid, qtext, ref, llm = (F.col("question_id"), F.col("question_text"),
                            F.col("answer_ref"), F.col("answer_llm"))
    score, rc, trace = F.col("quality_score"), F.col("_rc_out"), F.col("trace_id")
    origin = [F.col("origin_partition"), F.col("origin_offset")]
    value = (F.when(F.col("route") == "scored",
                    js(qid.alias("question_id"), ref.alias("answer_ref"),
                       llm.alias("answer_llm"), score.alias("quality_score"),
                       rc.alias("retry_count"), qtext.alias("question_text"),
                       trace.alias("trace_id"), *origin))
             .when(F.col("route") == "pending",
                   js(qid.alias("question_id"), qtext.alias("question_text"),
                      ref.alias("answer_ref"), rc.alias("retry_count"),
                      trace.alias("trace_id"), *origin))
             .when(F.col("route") == "retry",
                   js(qid.alias("question_id"), qtext.alias("question_text"),
                      ref.alias("answer_ref"), rc.alias("retry_count"),
                      score.alias("quality_score"), trace.alias("trace_id"),
                      *origin))
             .when(F.col("route") == "rejected",
                   js(qid.alias("question_id"), F.lit("low_quality").alias("reason"),
                      score.alias("score"), rc.alias("retry_count"),
                      trace.alias("trace_id"), *origin))
             .otherwise(F.col("value")))
    return t.select(
        "route", F.col("msg_offset").alias("source_offset"), "msg_partition",
        "msg_offset", F.current_timestamp().alias("msg_time"),
        F.col("msg_time").alias("source_time"), "question_id", F.col("_rc_out").alias("retry_count"),
        F.col("retry_count").alias("incoming_retry_count"),
        F.when(valid, F.col("quality_score")).alias("quality_score"),
        *origin, "trace_id",
        F.col("_stage").alias("stage"), F.col("_reason").alias("reason"),
        value.alias("value"))


#: The scorer's output topics and the route that feeds each.
SCORER_TOPICS = {"accepted": "scored", "pending": "pending", "retry": "retry",
                 "rejected": "rejected", "quarantine": "quarantine"}


def scorer_topic(folders: JobFolders, name: str) -> TopicSource:
    """One of the scorer's output topics (see ``SCORER_TOPICS``)."""
    return TopicSource.log(folders.log, "route", SCORER_TOPICS[name])


SCORER_LOG_SCHEMA = (
    "source_offset bigint, msg_partition int, msg_offset bigint, msg_time timestamp, "
    "source_time timestamp, question_id string, retry_count int, incoming_retry_count int, quality_score double, "
    "origin_partition int, origin_offset bigint, trace_id string, stage string, reason string, value string, "
    "route string")


def start_scorer(spark: SparkSession, source: TopicSource, folders: JobFolders,
                 start="earliest", threshold: float = DEFAULT_THRESHOLD,
                 max_retries: int = DEFAULT_MAX_RETRIES, available_now: bool = True,
                 parallelism: int | None = None):
    """Start the quality scorer over a response topic."""
    stream = _read_sources(spark, [source], start, folders.checkpoint + "-start", parallelism)
    requeued = F.count(F.when(F.col("route") == "pending", 1)).alias("requeued")
    log = scorer_log_stream(stream, threshold, max_retries).observe("scorer", requeued)
    return write_log(log, folders.log,
                     folders.checkpoint, partition_by=["route"], available_now=available_now)


# -- persisters -------------------------------------------------------------------

def answers_log_stream(accepted: DataFrame) -> DataFrame:
    parsed = M.parse_accepted(accepted)
    return parsed.select(
        F.when(F.col("_stage").isNull(), F.lit("update")).otherwise(F.lit("invalid"))
         .alias("kind"),
        "msg_offset", "msg_partition", "msg_time", F.current_timestamp().alias("applied_at"),
        "question_id", "question_text", "answer_llm", "quality_score",
        F.col("_stage").alias("stage"), F.col("_reason").alias("reason"), "value")


ANSWERS_LOG_SCHEMA = (
    "msg_offset bigint, msg_partition int, msg_time timestamp, applied_at timestamp, "
    "question_id string, question_text string, answer_llm string, quality_score double, "
    "stage string, reason string, value string, kind string")


def retries_log_stream(retries: DataFrame) -> DataFrame:
    parsed = M.parse_retries(retries)
    return parsed.select(
        F.when(F.col("_stage").isNull(), F.lit("append")).otherwise(F.lit("invalid"))
         .alias("kind"),
        "msg_offset", "msg_partition", "msg_time", F.current_timestamp().alias("applied_at"),
        "question_id", "retry_count", "quality_score",
        F.col("_stage").alias("stage"), F.col("_reason").alias("reason"), "value")


RETRIES_LOG_SCHEMA = (
    "msg_offset bigint, msg_partition int, msg_time timestamp, applied_at timestamp, "
    "question_id string, retry_count int, quality_score double, stage string, "
    "reason string, value string, kind string")


def start_answer_persister(spark: SparkSession, source: TopicSource, folders: JobFolders,
                           start="latest", available_now: bool = True,
                           parallelism: int | None = None):
    """Start the persister of accepted answers."""
    stream = _read_sources(spark, [source], start, folders.checkpoint + "-start", parallelism)
    return write_log(answers_log_stream(stream), folders.log, folders.checkpoint,
                     partition_by=["kind"], available_now=available_now)


def start_retry_persister(spark: SparkSession, source: TopicSource, folders: JobFolders,
                          start="latest", available_now: bool = True,
                          parallelism: int | None = None):
    """Start the persister of retry scores."""
    stream = _read_sources(spark, [source], start, folders.checkpoint + "-start", parallelism)
    return write_log(retries_log_stream(stream), folders.log, folders.checkpoint,
                     partition_by=["kind"], available_now=available_now)


def _place(linked: bool, offset: str = "msg_offset") -> Column:
    """What orders updates: the offset or, for topics that jobs write, time first."""
    time, partition = (F.col("msg_time"), F.col("msg_partition")) if linked else (F.lit(None), F.lit(None))
    return F.struct(time.cast("timestamp").alias("msg_time"), partition.cast("int").alias("msg_partition"),
                    F.col(offset).alias("msg_offset")).alias("last")


def _follow_log(spark: SparkSession, folders: JobFolders, schema: str) -> DataFrame:
    ensure_log(spark, folders, schema)
    size = BATCH_BYTES_A_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", size).parquet(folders.log)


def start_answers_table(spark: SparkSession, folders: JobFolders, stored_answers: DataFrame, path: str,
                        linked: bool = False, available_now: bool = True):
    """Keep the answers table under ``path`` up to date with the persister's log.

    The table starts with ``stored_answers``.  ``linked``: the persister reads a
    topic that the scorer writes.  Returns the table and the query.
    """
    table = LiveTable(spark, path, "question_id")
    table.create(TB.keyed_rows(stored_answers))
    updates = _follow_log(spark, folders, ANSWERS_LOG_SCHEMA).filter("kind = 'update'").select(
        "question_id", "question_text", "answer_llm", "quality_score", _place(linked), F.col("applied_at").alias("at"))
    return table, table.follow(updates, TB.merge_newer_answers, "accepted", f"{folders.checkpoint}-table", available_now)


def start_metrics_table(spark: SparkSession, folders: JobFolders, stored_metrics: DataFrame, path: str,
                        linked: bool = False, available_now: bool = True):
    """Keep the call metrics under ``path`` up to date with the worker's log.

    ``linked``: the worker also reads requeues, whose offsets don't say when they came.
    """
    table = LiveTable(spark, path, "question_id")
    table.create(TB.keyed_rows(stored_metrics))
    updates = _follow_log(spark, folders, WORKER_LOG_SCHEMA).filter("kind = 'response'").select(
        "question_id", "llm_latency_ms", "llm_retries", _place(linked, "source_offset"), F.col("msg_time").alias("at"))
    return table, table.follow(updates, TB.merge_newer_metrics, "worker", f"{folders.checkpoint}-table", available_now)


def ensure_log(spark: SparkSession, folders: JobFolders, schema: str) -> None:
    """Create a job's log folder so other streams can watch it before it writes."""
    make_folder(spark, folders.log, schema)


@dataclass
class GenerationService:
    """The answer worker and both persisters run together as one service.

    Each consumer keeps its own checkpoint under ``root``, so the three keep
    separate positions; stopping and starting the service resumes all three
    where they stopped.  ``available_now=True`` drains what the topics hold and
    returns (batch-style runs and tests); otherwise the queries run until
    :meth:`stop`.

    With ``stored_answers`` and ``stored_metrics``, the tables ``<root>/answers``
    and ``<root>/call_metrics`` start from them and follow the consumers while
    the service runs.
    """

    spark: SparkSession
    root: str
    pending: TopicSource
    accepted: TopicSource
    retry: TopicSource
    model: object
    start_at: object = "latest"
    parallelism: int | None = None
    stored_answers: DataFrame | None = None
    stored_metrics: DataFrame | None = None
    queries: list = field(default_factory=list)
    tables: dict[str, LiveTable] = field(default_factory=dict)
    _draining: bool = False

    @property
    def folders(self) -> dict[str, JobFolders]:
        return {name: JobFolders(self.root, name)
                for name in ("worker", "answer-persister", "retry-persister")}

    def start(self, available_now: bool = False) -> "GenerationService":
        f = self.folders
        self.queries = [
            start_worker(self.spark, [self.pending], self.model, f["worker"], self.start_at,
                         available_now, self.parallelism),
            start_answer_persister(self.spark, self.accepted, f["answer-persister"],
                                   self.start_at, available_now, self.parallelism),
            start_retry_persister(self.spark, self.retry, f["retry-persister"],
                                  self.start_at, available_now, self.parallelism),
        ]
        self._draining = available_now
        if not available_now:
            self._start_tables(False)
        return self

    def _start_tables(self, available_now: bool) -> None:
        f = self.folders
        for name, start, folders, stored in (
                ("answers", start_answers_table, f["answer-persister"], self.stored_answers),
                ("call_metrics", start_metrics_table, f["worker"], self.stored_metrics)):
            if stored is not None:
                self.tables[name], query = start(self.spark, folders, stored, f"{self.root}/{name}",
                                                 available_now=available_now)
                self.queries.append(query)

    def await_termination(self) -> None:
        """Waits for all queries.  When they have drained their topics, the tables follow."""
        for q in self.queries:
            q.awaitTermination()
        if self._draining:
            self._draining = False
            self._start_tables(True)
            self.await_termination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
        self.queries = []
