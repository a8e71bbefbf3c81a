"""The continuous jobs: drained streams equal the batch results, and restarts
or replays add nothing."""

from __future__ import annotations

import json
from datetime import datetime

import regex

from rougegate import jobs
from rougegate.catalog import read_table
from rougegate.functions.lcs import lcs_len
from rougegate.operators import generation as G
from rougegate.operators import messages as M
from rougegate.schemas import RETRY_SCORES, TOPIC
from rougegate.sources.topics import TopicSource, make_folder, publish_batch
from rougegate.streaming import pipelines as PL
from rougegate.streaming import services as SV


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_read_topic_restart_and_start(spark, sf0001, tmp_path):
    src = TopicSource.table(sf0001, "pending_topic")
    table = read_table(spark, sf0001, "pending_topic")
    cols = ["msg_partition", "msg_offset", "msg_time", "value"]
    first = rows(PL.drain_topic(spark, src, str(tmp_path)), cols)
    assert first == rows(table, cols)
    again = rows(PL.drain_topic(spark, src, str(tmp_path)), cols)
    assert again == first
    tail = PL.drain_topic(spark, src, str(tmp_path / "from10"), start={0: 10})
    assert min(r.msg_offset for r in tail.collect()) == 10
    latest = PL.drain_topic(spark, src, str(tmp_path / "latest"), start="latest")
    assert latest.count() == 0


def test_write_topic_publishes_each_value_once(spark, sf0001, tmp_path):
    src = TopicSource.table(sf0001, "retry_topic")
    out = PL.copy_topic(spark, src, str(tmp_path))
    want = sorted(r.value for r in read_table(spark, sf0001, "retry_topic").collect()
                  if r.value is not None)
    assert sorted(r.value for r in out.collect()) == want
    assert sorted(r.value for r in PL.copy_topic(spark, src, str(tmp_path)).collect()) == want


def test_quality_stream_equals_batch_and_restart_adds_nothing(spark, sf0001, tmp_path):
    src = TopicSource.table(sf0001, "response_topic")
    cols = ["source_offset", "route", "question_id", "retry_count", "quality_score"]
    streamed = rows(PL.run_scorer(spark, src, str(tmp_path)), cols)
    batch = rows(jobs.route_by_quality(spark, sf0001).withColumnRenamed(
        "msg_offset", "source_offset"), cols)
    assert streamed == batch
    assert rows(PL.run_scorer(spark, src, str(tmp_path)), cols) == streamed
    log = PL.scorer_log(spark, SV.JobFolders(str(tmp_path), "scorer"))
    quarantined = log.filter("route = 'quarantine'").count()
    bad = M.bad(M.parse_responses(read_table(spark, sf0001, "response_topic")), "response")
    assert quarantined == bad.count()


def test_worker_stream_equals_batch(spark, sf0001, tmp_path):
    src = TopicSource.table(sf0001, "pending_topic")
    outcomes = G.recorded_outcomes(read_table(spark, sf0001, "model_replies"))
    stored = read_table(spark, sf0001, "stored_metrics")
    streamed = PL.run_worker(spark, src, outcomes, stored, str(tmp_path))
    batch = G.apply_outcomes(M.good(M.parse_requests(read_table(spark, sf0001, "pending_topic"))),
                             outcomes).filter("succeeded")
    assert rows(streamed, ["source_offset", "answer_llm", "llm_latency_ms"]) == \
        rows(batch.withColumnRenamed("msg_offset", "source_offset"),
             ["source_offset", "answer_llm", "llm_latency_ms"])
    log = PL.worker_log(spark, SV.JobFolders(str(tmp_path), "worker"))
    assert log.count() == read_table(spark, sf0001, "pending_topic").count()


def test_persisters_equal_batch_merges(spark, sf0001, tmp_path):
    stored = read_table(spark, sf0001, "stored_answers")
    src = TopicSource.table(sf0001, "accepted_topic")
    streamed = PL.run_answer_persister(spark, src, stored, str(tmp_path), start=0)
    batch = jobs.upsert_answers(spark, sf0001)
    cols = ["question_id", "question_text", "llm_answer", "score"]
    assert rows(streamed, cols) == rows(batch, cols)
    again = PL.run_answer_persister(spark, src, stored, str(tmp_path), start=0)
    assert rows(again, [*cols, "created_at"]) == rows(streamed, [*cols, "created_at"])
    scores = read_table(spark, sf0001, "stored_scores")
    rsrc = TopicSource.table(sf0001, "retry_topic")
    hist = PL.run_retry_persister(spark, rsrc, scores, str(tmp_path), start=0)
    valid = jobs.filter_valid_retry_scores(spark, sf0001).count()
    assert hist.count() == scores.count() + valid
    folders = SV.JobFolders(str(tmp_path), "retry-persister")
    SV.start_retry_persister(spark, rsrc, folders, start=0).awaitTermination()
    log = SV.read_log(spark, folders.log, SV.RETRIES_LOG_SCHEMA)
    assert log.filter("kind = 'append'").count() == valid


_TOKEN = regex.compile(r"[\p{L}\p{N}_]+")


def _f1(ref, cand):
    a, b = _TOKEN.findall(ref.lower()), _TOKEN.findall(cand.lower())
    if not a or not b:
        return 0.0
    return 2 * lcs_len(a, b) / (len(a) + len(b))


def test_linked_loop_matches_a_direct_simulation(spark, sf0001, tmp_path):
    outcomes = G.recorded_outcomes(read_table(spark, sf0001, "model_replies"))
    result = {r.source_offset: r for r in PL.run_linked_loop(
        spark, TopicSource.table(sf0001, "pending_topic"), outcomes, str(tmp_path)).collect()}
    gen = {(r.question_id, r.retry_count): r for r in outcomes.collect()}
    valid = M.good(M.parse_requests(read_table(spark, sf0001, "pending_topic"))).collect()
    assert sorted(result) == sorted(r.msg_offset for r in valid)
    for req in valid:
        rc, generations, score = req.retry_count or 0, 0, None
        while True:
            g = gen.get((req.question_id, rc))
            if g is None or not g.succeeded:
                outcome, score = "failed", None
                break
            generations += 1
            score = _f1(req.answer_ref or "", g.answer_llm)
            if score >= 0.5:
                outcome = "accepted"
                break
            if rc >= 3:
                outcome = "rejected"
                break
            rc += 1
        got = result[req.msg_offset]
        assert (got.outcome, got.final_retry_count, got.generations) == \
            (outcome, rc, generations), req.msg_offset
        if score is None:
            assert got.quality_score is None
        else:
            assert abs(got.quality_score - score) < 1e-12


def test_linked_loop_persists_its_tables(spark, sf0001, tmp_path):
    outcomes = G.recorded_outcomes(read_table(spark, sf0001, "model_replies"))
    result = PL.run_linked_loop(spark, TopicSource.table(sf0001, "pending_topic"), outcomes,
                                str(tmp_path))
    accepted = {r.question_id for r in result.collect() if r.outcome == "accepted"}
    answers = PL.read_answers(spark, str(tmp_path / "answers"))
    assert {r.question_id for r in answers.collect()} == accepted
    retries = PL.retry_history(spark, SV.JobFolders(str(tmp_path), "retry-persister"),
                               spark.createDataFrame([], RETRY_SCORES)).count()
    scorer = PL.scorer_log(spark, SV.JobFolders(str(tmp_path), "scorer"))
    assert retries == scorer.filter("route = 'retry'").count()
    metrics = PL.read_metrics(spark, str(tmp_path / "call_metrics"))
    assert metrics.count() == metrics.select("question_id").distinct().count() > 0


class EchoResponder:
    """A made-up model for the test: answers every question with its own text."""

    def __call__(self, prompt, max_tokens):
        return "  " + prompt + "  "


def test_worker_with_a_live_responder(spark, sf0001, tmp_path):
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folders = SV.JobFolders(str(tmp_path), "worker")
    model = G.live_generator(EchoResponder, sleep=lambda s: None)
    SV.start_worker(spark, [TopicSource.table(sf0001, "pending_topic")], model, folders,
                    start="earliest").awaitTermination()
    log = PL.worker_log(spark, folders)
    responses = log.filter("kind = 'response'").collect()
    valid = M.good(M.parse_requests(read_table(spark, sf0001, "pending_topic"))).count()
    assert len(responses) == valid
    assert all(r.answer_llm == r.question_text.strip() for r in responses)
    assert all(r.calls == 0 for r in log.filter("kind = 'invalid'").collect())
    assert log.filter("kind = 'failed'").count() == 0


def test_service_runs_continuously_and_restarts(spark, sf0001, tmp_path):
    outcomes = G.recorded_outcomes(read_table(spark, sf0001, "model_replies")).checkpoint()
    service = SV.GenerationService(
        spark, str(tmp_path), TopicSource.table(sf0001, "pending_topic"),
        TopicSource.table(sf0001, "accepted_topic"), TopicSource.table(sf0001, "retry_topic"),
        outcomes, "earliest", 4)

    def sizes():
        return {name: spark.read.parquet(f.log).count() for name, f in service.folders.items()}

    service.start()
    for q in service.queries:
        q.processAllAvailable()
    service.stop()
    first = sizes()
    assert first["worker"] == read_table(spark, sf0001, "pending_topic").count()
    service.start()
    for q in service.queries:
        q.processAllAvailable()
    service.stop()
    assert sizes() == first


def _publish(spark, folder, offset, value):
    row = [(offset, 0, datetime(2026, 3, 2), value)]
    publish_batch(spark.createDataFrame(row, TOPIC), folder)


def test_latest_on_an_empty_topic_reads_what_comes_later(spark, tmp_path):
    folder = str(tmp_path / "topic")
    make_folder(spark, folder, TOPIC)
    for offset in range(3):
        log = PL.drain_topic(spark, TopicSource.folder(folder), str(tmp_path), "latest")
        assert log.count() == offset
        _publish(spark, folder, offset, "text")


def test_linked_loop_trusts_no_origin_and_keeps_the_newest_answer(spark, tmp_path):
    """A made-up request names an origin; a later request replaces a requeued answer."""
    folder, work = str(tmp_path / "topic"), str(tmp_path / "work")
    request = {"question_id": "7", "question_text": "q", "answer_ref": "one two three"}
    outcomes = spark.createDataFrame(
        [("7", 0, "other"), ("7", 1, "one two three"), ("7", 2, "one two")],
        "question_id string, retry_count int, answer string")
    replies = outcomes.selectExpr(
        "question_id", "retry_count", "1 AS call_no", "'ok' AS outcome",
        "CAST(NULL AS STRING) AS error_message", "answer AS reply_text", "CAST(retry_count AS BIGINT) AS latency_ms")
    model = G.recorded_outcomes(replies)
    _publish(spark, folder, 5, json.dumps(request | {"origin_offset": 99}))
    first = PL.run_linked_loop(spark, TopicSource.folder(folder), model, work)
    assert [(r.source_offset, r.outcome, r.final_retry_count) for r in first.collect()] == \
        [(5, "accepted", 1)]
    _publish(spark, folder, 6, json.dumps(request | {"retry_count": 2}))
    second = PL.run_linked_loop(spark, TopicSource.folder(folder), model, work)
    assert sorted(r.source_offset for r in second.collect()) == [5, 6]
    answer, = PL.read_answers(spark, f"{work}/answers").collect()
    assert answer.llm_answer == "one two"
    metrics, = PL.read_metrics(spark, f"{work}/call_metrics").collect()
    assert metrics.llm_latency_ms == 2
