"""Jobs without reference SQL, checked against plain Python replays of the same rules."""

from __future__ import annotations

import json

import regex

from rougegate import jobs
from rougegate.catalog import read_table
from rougegate.operators import generation as G
from rougegate.operators import messages as M
from rougegate.streaming import pipelines as PL
from tests.test_scoring import _dp_walk

_TOKEN = regex.compile(r"[\p{L}\p{N}_]+")


def test_alignment_matches_a_plain_dp_walk(spark, sf001):
    decoded = {r.msg_offset: r for r in jobs.decode_messages(spark, sf001).collect()}
    got = {r.msg_offset: list(r.common) for r in jobs.align_answers(spark, sf001).collect()}
    assert got.keys() == decoded.keys()
    for off, r in decoded.items():
        a = _TOKEN.findall(r.answer_ref.lower())
        b = _TOKEN.findall(r.answer_llm.lower())
        assert got[off] == _dp_walk(a, b), off


def test_upsert_answers_matches_a_replay(spark, sf001):
    stored = {r.question_id: r.asDict() for r in
              read_table(spark, sf001, "stored_answers").collect()}
    updates = sorted(M.good(M.parse_accepted(read_table(spark, sf001, "accepted_topic")))
                     .collect(), key=lambda r: r.msg_offset)
    want = {k: dict(v) for k, v in stored.items()}
    for u in updates:
        row = want.get(u.question_id)
        if row is None:
            row = want[u.question_id] = {"question_id": u.question_id, "created_at": None}
        if u.question_id not in stored:
            row["question_text"] = u.question_text or ""
        row["llm_answer"] = u.answer_llm
        row["score"] = u.quality_score
    got = {r.question_id: r for r in jobs.upsert_answers(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for qid, w in want.items():
        g = got[qid]
        assert (g.question_text, g.llm_answer, g.score) == \
            (w["question_text"], w["llm_answer"], w["score"]), qid
        if qid in stored:
            assert g.created_at == stored[qid]["created_at"]
        else:
            assert g.created_at is not None


def test_build_responses(spark, sf001):
    requests = {r.msg_offset: r for r in
                M.good(M.parse_requests(read_table(spark, sf001, "pending_topic"))).collect()}
    answers = {r.source_offset: r.answer_llm for r in jobs.generate_answers(spark, sf001).collect()}
    got = jobs.build_responses(spark, sf001).collect()
    assert {r.source_offset for r in got} == set(answers)
    for r in got:
        req = requests[r.source_offset]
        assert (r.question_id, r.question_text, r.retry_count) == \
            (req.question_id, req.question_text, req.retry_count)
        raw = json.loads(read_value(spark, sf001, r.source_offset))
        ref = raw.get("answer_ref")
        assert r.answer_ref == (ref if isinstance(ref, str) else "")
        assert r.trace_id == (raw.get("trace_id") or None)
        assert r.answer_llm == answers[r.source_offset] and r.ts > 1.7e12


def read_value(spark, sf, offset):
    return read_table(spark, sf, "pending_topic").filter(f"msg_offset = {offset}").first().value


def test_generation_service_counts(spark, sf0001, tmp_path):
    outcomes = G.recorded_outcomes(read_table(spark, sf0001, "model_replies"))
    counts = {(r.consumer, r.kind): r.records for r in
              PL.run_service(spark, sf0001, outcomes, str(tmp_path), start="earliest").collect()}
    pending = read_table(spark, sf0001, "pending_topic")
    valid = M.good(M.parse_requests(pending))
    ok = G.apply_outcomes(valid, outcomes).filter("succeeded").count()
    assert counts[("worker", "response")] == ok
    assert counts[("worker", "failed")] == valid.count() - ok
    assert counts.get(("worker", "invalid"), 0) == pending.count() - valid.count()
    accepted = jobs.filter_valid_answers(spark, sf0001).count()
    assert counts[("answer_persister", "update")] == accepted
    retries = jobs.filter_valid_retry_scores(spark, sf0001).count()
    assert counts[("retry_persister", "append")] == retries
