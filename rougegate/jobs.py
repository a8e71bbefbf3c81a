"""Ready-to-run jobs over a folder of tables.

Every function here takes a session and the folder holding the tables
(``qa_corpus``, the four ``*_topic`` tables, ``model_replies`` and the three
``stored_*`` tables, one ``<name>.parquet`` each) and returns the job's
result as a DataFrame.  Jobs that write (topics, merged tables, logs) write
under a fresh folder inside the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate.catalog import read_table, read_topics
from rougegate.operators import corpus as C
from rougegate.operators import generation as G
from rougegate.operators import messages as M
from rougegate.operators import reports as RP
from rougegate.operators import routing as RT
from rougegate.operators import scoring as S
from rougegate.operators import tables as TB
from rougegate.plans import change_feed as CF
from rougegate.plans import feed as FD
from rougegate.plans import quality_loop as QL
from rougegate.plans import topic_split as TS
from rougegate.plans import upkeep as UP
from rougegate.session import ensure_checkpoint_dir, new_work_dir
from rougegate.sources import topics as TP
from rougegate.sources.keyed_topics import KeyedFolder
from rougegate.streaming import live_feed as LF
from rougegate.streaming import pipelines as PL


def _corpus(spark, base):
    return read_table(spark, base, "qa_corpus")


def _topic(spark, base, short):
    return read_table(spark, base, f"{short}_topic")


def _outcomes(spark, base) -> DataFrame:
    return G.recorded_outcomes(read_table(spark, base, "model_replies"))


def _valid_requests_full(spark, base) -> DataFrame:
    return M.good(M.parse_requests(_topic(spark, base, "pending")))


def _attempts(spark, base) -> DataFrame:
    return G.apply_outcomes(_valid_requests_full(spark, base), _outcomes(spark, base))


# -- corpus -------------------------------------------------------------------

def scan_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Id and the three text columns of every corpus row."""
    return C.scan_corpus(_corpus(spark, base))


def prepare_questions(spark: SparkSession, base: str) -> DataFrame:
    """Question text and stripped reference answer per corpus row; empty questions dropped."""
    return C.prepare_questions(_corpus(spark, base))


def skip_answered(spark: SparkSession, base: str) -> DataFrame:
    """Prepared questions that have no stored answer yet."""
    return C.skip_answered(C.prepare_questions(_corpus(spark, base)),
                           read_table(spark, base, "stored_answers"))


def answered_hits(spark: SparkSession, base: str) -> DataFrame:
    """Prepared questions skipped because an answer is stored, with that answer."""
    return C.answered_hits(C.prepare_questions(_corpus(spark, base)),
                           read_table(spark, base, "stored_answers"))


def build_requests(spark: SparkSession, base: str) -> DataFrame:
    """New request records (attempt and retry count 0, fresh trace id, timestamp)."""
    return C.build_requests(C.prepare_questions(_corpus(spark, base)))


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """JSON text of unsent requests, nulls written as JSON null."""
    return C.encode_messages(C.prepare_questions(_corpus(spark, base)))


def sample_questions(spark: SparkSession, base: str, k: int = 1000, seed: int = 0) -> DataFrame:
    """k independent uniform draws of corpus ids, with replacement."""
    return C.sample_questions(_corpus(spark, base), k, seed)


def sample_questions_distinct(spark: SparkSession, base: str, k: int = 1000,
                              seed: int = 0) -> DataFrame:
    """k distinct corpus ids drawn uniformly without replacement."""
    return C.sample_questions_distinct(_corpus(spark, base), k, seed)


def tokenize_texts(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case word tokens of every corpus best answer."""
    from rougegate.functions.text import tokenize
    return _corpus(spark, base).select("id", tokenize("best_answer").alias("tokens"))


def feed_questions(spark: SparkSession, base: str, k: int = 1000, seed: int = 0) -> DataFrame:
    """Draw, prepare, skip answered questions and publish requests to a pending topic."""
    topic_dir = new_work_dir(spark, "pending-feed")
    return FD.feed_questions(spark, _corpus(spark, base),
                             lambda: read_table(spark, base, "stored_answers"),
                             topic_dir, k, seed)


# -- messages -----------------------------------------------------------------

def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Generated-answer records decoded with the scorer's defaults."""
    return M.decode_messages(_topic(spark, base, "response"))


def filter_valid_requests(spark: SparkSession, base: str) -> DataFrame:
    """Request records with a truthy id and a non-empty question."""
    return M.filter_valid_requests(_topic(spark, base, "pending"))


def filter_valid_answers(spark: SparkSession, base: str) -> DataFrame:
    """Accepted-answer records with a truthy id and a string answer."""
    return M.filter_valid_answers(_topic(spark, base, "accepted"))


def filter_valid_retry_scores(spark: SparkSession, base: str) -> DataFrame:
    """Retry records with a truthy id and numeric retry count and score."""
    return M.filter_valid_retry_scores(_topic(spark, base, "retry"))


def quarantine_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record its consumer rejects, with topic, stage, reason and raw value.

    They are written to a quarantine table and read back from it.
    """
    return _write_and_read(spark, M.quarantine_records(read_topics(spark, base)), "quarantine")


def replay_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined records, repaired where their meaning is clear and published again."""
    quarantined = M.quarantine_records(read_topics(spark, base), keep=("msg_partition",))
    replayed = PL.replay_quarantine(_write_and_read(spark, quarantined, "quarantine"), new_work_dir(spark, "replay"))
    return replayed.drop("msg_partition")


def merge_pending(spark: SparkSession, base: str) -> DataFrame:
    """New requests and requeued questions as one pending stream, repeats kept."""
    new = C.build_requests(C.prepare_questions(_corpus(spark, base))) \
        .withColumn("origin", F.lit("new"))
    requeued = RT.requeue_questions(_topic(spark, base, "response")).drop("msg_offset") \
        .withColumn("origin", F.lit("requeue"))
    merged = new.unionByName(requeued, allowMissingColumns=True)
    return merged.select("origin", "question_id", "question_text", "answer_ref", "attempt",
                         "retry_count", "trace_id", "ts")


# -- scoring and routing ----------------------------------------------------------

def measure_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of both answers and their LCS length, per response."""
    return S.measure_overlap(decode_messages(spark, base)).select("msg_offset", "m", "n", "lcs")


def score_rouge_l(spark: SparkSession, base: str) -> DataFrame:
    """ROUGE-L F1 of every response against its reference."""
    return S.score_rouge_l(decode_messages(spark, base)).select("msg_offset", "quality_score")


def score_rouge_l_recall(spark: SparkSession, base: str) -> DataFrame:
    """ROUGE-L recall (LCS over reference length) of every response."""
    return S.score_rouge_l_recall(decode_messages(spark, base)).select("msg_offset", "recall")


def align_answers(spark: SparkSession, base: str) -> DataFrame:
    """The shared tokens of one LCS of every response pair."""
    return S.align_answers(decode_messages(spark, base)).select("msg_offset", "common")


def route_by_quality(spark: SparkSession, base: str) -> DataFrame:
    """Responses tagged scored, pending plus retry, or rejected."""
    return RT.route_by_quality(_topic(spark, base, "response"))


def accepted_answers(spark: SparkSession, base: str) -> DataFrame:
    """The accepted-answer messages the scorer publishes."""
    return RT.accepted_answers(_topic(spark, base, "response"))


def requeue_questions(spark: SparkSession, base: str) -> DataFrame:
    """The requeue messages: same prompt, retry count raised by one."""
    return RT.requeue_questions(_topic(spark, base, "response"))


def retry_events(spark: SparkSession, base: str) -> DataFrame:
    """The retry audit messages with the failed score."""
    return RT.retry_events(_topic(spark, base, "response"))


def rejected_answers(spark: SparkSession, base: str) -> DataFrame:
    """The rejection messages of low-scoring answers out of retries."""
    return RT.rejected_answers(_topic(spark, base, "response"))


# -- generation -----------------------------------------------------------------

def generate_with_retries(spark: SparkSession, base: str) -> DataFrame:
    """Calls, waits and failures of every valid request's generation."""
    return G.generate_with_retries(_attempts(spark, base))


def generate_answers(spark: SparkSession, base: str) -> DataFrame:
    """The model answer of every valid request whose generation succeeds.

    Failed generations go to a quarantine table.
    """
    attempts = _attempts(spark, base)
    G.failed_generations(attempts).write.parquet(new_work_dir(spark, "failed-generations"))
    return G.generate_answers(attempts)


def measure_calls(spark: SparkSession, base: str) -> DataFrame:
    """Latency (waits included) and failed calls of every successful generation."""
    return G.measure_calls(_attempts(spark, base))


def failed_generations(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests whose generation used up its calls, with the last failure."""
    return G.failed_generations(_attempts(spark, base))


def build_responses(spark: SparkSession, base: str) -> DataFrame:
    """Response records carrying question, reference, answer and trace."""
    return G.build_responses(_attempts(spark, base))


# -- stored tables --------------------------------------------------------------

def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Net effect of the accepted updates per question: last values, first time."""
    return TB.latest_accepted(_topic(spark, base, "accepted"))


def upsert_answers(spark: SparkSession, base: str) -> DataFrame:
    """The stored answers table after merging the accepted topic (written anew)."""
    merged = TB.upsert_answers(read_table(spark, base, "stored_answers"),
                               TB.accepted_updates(_topic(spark, base, "accepted")))
    return _write_and_read(spark, merged, "answers")


def upsert_call_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The stored metrics table after merging measured generations (written anew)."""
    latest = _valid_requests_full(spark, base).groupBy("question_id", "retry_count").agg(
        F.max("msg_offset").alias("msg_offset"))  # equal requests have equal outcomes
    measured = G.measure_calls(G.apply_outcomes(latest, _outcomes(spark, base)))
    merged = TB.upsert_call_metrics(read_table(spark, base, "stored_metrics"), measured)
    return _write_and_read(spark, merged, "call-metrics")


def append_retry_scores(spark: SparkSession, base: str) -> DataFrame:
    """The retry score history after appending the valid retry records.

    Only the new rows are written; the stored history stays where it is.
    """
    valid = M.filter_valid_retry_scores(_topic(spark, base, "retry"))
    new = TB.append_batch(TB.new_retry_scores(valid), new_work_dir(spark, "retry-scores"), "first")
    return read_table(spark, base, "stored_scores").select(*new.columns).unionByName(new)


def conform_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Constraint violations of accepted-topic objects; violators quarantined."""
    return PL.conform_accepted(spark, _topic(spark, base, "accepted"),
                               read_table(spark, base, "stored_answers"),
                               new_work_dir(spark, "conform"))


def answers_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """What each day's accepted answers changed in the answers table."""
    return CF.deliver_daily(TB.accepted_updates(_topic(spark, base, "accepted")),
                            read_table(spark, base, "stored_answers"), new_work_dir(spark, "change-feed"))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a merged table to a fresh folder (never over the table it reads)."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# -- reports ----------------------------------------------------------------------

def acceptance_by_retry(spark: SparkSession, base: str) -> DataFrame:
    """Accepted, requeued and rejected counts per incoming retry count."""
    return RP.acceptance_by_retry(RT.scored_responses(_topic(spark, base, "response")))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Passing answers at thresholds 0, 0.05, ..., 1."""
    return RP.threshold_sweep(RT.scored_responses(_topic(spark, base, "response")))


def metric_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Pairs that F1 and recall would route differently at 0.5."""
    return RP.metric_disagreement(decode_messages(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """F1 distribution in ten bins per incoming retry count."""
    return RP.score_histogram(decode_messages(spark, base))


def retry_score_summary(spark: SparkSession, base: str) -> DataFrame:
    """Events, retry counts and score range of the stored history per question."""
    return RP.retry_score_summary(read_table(spark, base, "stored_scores"))


def latency_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stored call latency by failed-call count, with hour-long waits."""
    return RP.latency_summary(read_table(spark, base, "stored_metrics"))


def rescore_stored_answers(spark: SparkSession, base: str) -> DataFrame:
    """Stored answers rescored against the corpus reference."""
    return RP.rescore_stored_answers(read_table(spark, base, "stored_answers"),
                                     _corpus(spark, base))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined records per topic and stage, with their share."""
    return RP.quarantine_summary(read_topics(spark, base))


def quarantine_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined records per topic, stage and broker hour."""
    return RP.quarantine_by_hour(read_topics(spark, base))


def answer_churn(spark: SparkSession, base: str) -> DataFrame:
    """Accepted updates, distinct answers and score regressions per question."""
    return RP.answer_churn(TB.accepted_updates(_topic(spark, base, "accepted")))


def score_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Accepted updates that scored below the update before them."""
    return RP.score_regressions(TB.accepted_updates(_topic(spark, base, "accepted")))


def draws_per_question(spark: SparkSession, base: str) -> DataFrame:
    """Valid pending requests per question, new draws and requeues apart."""
    return RP.draws_per_question(filter_valid_requests(spark, base))


def pending_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Valid traced requests that have no response yet."""
    return RP.pending_backlog(_valid_requests_full(spark, base), decode_messages(spark, base))


def redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    """Records repeating an earlier record's value in the same topic."""
    return RP.redelivered_records(read_topics(spark, base))


def approx_distinct_questions(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct questions per topic."""
    return RP.approx_distinct_questions(read_topics(spark, base))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p90 and p99 of stored call latency."""
    return RP.approx_latency_quantiles(read_table(spark, base, "stored_metrics"))


def approx_top_questions(spark: SparkSession, base: str) -> DataFrame:
    """The ten most requested questions and their request counts."""
    return RP.top_questions(filter_valid_requests(spark, base))


# -- loop -------------------------------------------------------------------------

def score_and_route(spark: SparkSession, base: str) -> DataFrame:
    """Every recorded answer of every question scored and routed."""
    return QL.score_and_route(C.prepare_questions(_corpus(spark, base)), _outcomes(spark, base))


def _model(spark: SparkSession, base: str) -> QL.Generator:
    ensure_checkpoint_dir(spark)
    return QL.recorded_generator(_outcomes(spark, base).checkpoint(eager=True))


def _loop(spark: SparkSession, base: str) -> QL.LoopResult:
    return QL.run_rounds(C.prepare_questions(_corpus(spark, base)), _model(spark, base))


def outcome_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Batch-loop outcomes per corpus class."""
    return QL.outcome_by_class(_loop(spark, base), _corpus(spark, base))


def loop_latency_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Model call cost of the batch loop per final outcome."""
    return QL.latency_by_outcome(_loop(spark, base))


def tune_retry_policy(spark: SparkSession, base: str) -> DataFrame:
    """Yield and cost of the quality loop at each threshold and retry limit."""
    return QL.retry_policy_yield(C.prepare_questions(_corpus(spark, base)), _outcomes(spark, base))


def _store_loop(spark: SparkSession, base: str, loop: QL.LoopResult, rows: DataFrame,
                name: str, skip: tuple[str, ...] = ()) -> DataFrame:
    """Write the tables that a loop changes, and the job's rows; returns these, read back."""
    out = new_work_dir(spark, name)
    written = QL.persist_loop_tables(loop, read_table(spark, base, "stored_answers"),
                                     read_table(spark, base, "stored_scores"),
                                     read_table(spark, base, "stored_metrics"))
    for table, df in written.items():
        if table not in skip:
            df.write.parquet(f"{out}/{table}")
    rows.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def run_quality_loop(spark: SparkSession, base: str) -> DataFrame:
    """The batch feedback cycle per question; also writes its tables."""
    result = _loop(spark, base)
    return _store_loop(spark, base, result, result.outcomes, "quality-loop")


def answer_open_questions(spark: SparkSession, base: str) -> DataFrame:
    """Answers for all open questions, reused or from the model; also stores them."""
    done = UP.answer_open_questions(_corpus(spark, base), read_table(spark, base, "stored_answers"),
                                    _model(spark, base))
    return _store_loop(spark, base, done.loop, done.rows, "open-questions")


def refresh_stored_answers(spark: SparkSession, base: str) -> DataFrame:
    """The answers table, rescored and with weak answers replaced; written anew."""
    done = UP.refresh_stored_answers(read_table(spark, base, "stored_answers"), _corpus(spark, base),
                                     _model(spark, base))
    return _store_loop(spark, base, done.loop, done.rows, "refreshed-answers", skip=("answers",))


# -- streams ----------------------------------------------------------------------

def read_topic(spark: SparkSession, base: str) -> DataFrame:
    """The pending topic read as a stream from the earliest offset."""
    return PL.drain_topic(spark, TP.table_topic(spark, base, "pending_topic"),
                          new_work_dir(spark, "read-topic"), start="earliest")


def write_topic(spark: SparkSession, base: str) -> DataFrame:
    """Every non-null pending value published to a new topic and read back."""
    return PL.copy_topic(spark, TP.table_topic(spark, base, "pending_topic"),
                         new_work_dir(spark, "write-topic"))


def split_topics_by_question(spark: SparkSession, base: str) -> DataFrame:
    """The four topics published anew, with eight partitions keyed by question."""
    folder = new_work_dir(spark, "keyed-topics")
    read = [TS.split_topic(topic, KeyedFolder(f"{folder}/{name}")).select(
        F.lit(name).alias("topic"), F.col("source_offset").alias("msg_offset"),
        F.col("msg_key").alias("message_key"), F.col("msg_partition").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"), "value") for name, topic in read_topics(spark, base).items()]
    return reduce(DataFrame.unionByName, read)


def worker_stream(spark: SparkSession, base: str) -> DataFrame:
    """The answer worker drained over the pending topic."""
    return PL.run_worker(spark, TP.table_topic(spark, base, "pending_topic"),
                         _outcomes(spark, base), read_table(spark, base, "stored_metrics"),
                         new_work_dir(spark, "worker"), start="earliest")


def quality_stream(spark: SparkSession, base: str) -> DataFrame:
    """The quality scorer drained over the response topic."""
    return PL.run_scorer(spark, TP.table_topic(spark, base, "response_topic"),
                         new_work_dir(spark, "scorer"), start="earliest")


def persist_answers_stream(spark: SparkSession, base: str) -> DataFrame:
    """The answer persister drained from offset 0; the merged answers table."""
    return PL.run_answer_persister(spark, TP.table_topic(spark, base, "accepted_topic"),
                                   read_table(spark, base, "stored_answers"),
                                   new_work_dir(spark, "answers"), start=0)


def persist_retries_stream(spark: SparkSession, base: str) -> DataFrame:
    """The retry persister drained from offset 0; the score history."""
    return PL.run_retry_persister(spark, TP.table_topic(spark, base, "retry_topic"),
                                  read_table(spark, base, "stored_scores"),
                                  new_work_dir(spark, "retries"), start=0)


def quality_loop_stream(spark: SparkSession, base: str) -> DataFrame:
    """Worker and scorer linked through topics until every chain ends."""
    return PL.run_linked_loop(spark, TP.table_topic(spark, base, "pending_topic"),
                              _outcomes(spark, base), new_work_dir(spark, "linked-loop")).drop("source_partition")


def generation_service(spark: SparkSession, base: str) -> DataFrame:
    """Worker and both persisters run (and restarted) as one service."""
    return PL.run_service(spark, base, _outcomes(spark, base), new_work_dir(spark, "service"),
                          start="earliest")


def feed_with_live_answers(spark: SparkSession, base: str) -> DataFrame:
    """Draws of the feed, skipped if an answer was stored at that moment."""
    return LF.run_live_feed(spark, TP.table_topic(spark, base, "pending_topic"),
                            TP.table_topic(spark, base, "accepted_topic"),
                            read_table(spark, base, "stored_answers"), new_work_dir(spark, "live-feed"))
