"""The generation policy: recorded calls and a scripted live responder."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from rougegate.operators import generation as G

# The scripted responder below runs in Python workers, which cannot import
# the test module, so it travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = ("question_id string, retry_count int, call_no int, outcome string, "
                "error_message string, reply_text string, latency_ms long")

# Scripted call outcomes, made up for the test: (question, calls).
SCRIPTS = {
    "ok": [("ok", None, "  text \n", 100)],
    "empty": [("ok", None, None, 100)],
    "err-ok": [("error", "timeout", None, 10), ("ok", None, "t", 100)],
    "err-err-ok": [("error", "e", None, 10), ("error", "e", None, 10), ("ok", None, "t", 100)],
    "quota-err-ok": [("quota", "Quota exceeded", None, 10), ("error", "e", None, 10),
                     ("ok", None, "t", 100)],
    "err-err-err": [("error", "e", None, 10)] * 3,
    "quota-x3": [("quota", "QUOTA", None, 10)] * 3,
    "ok-then-more": [("ok", None, "first", 5), ("error", "e", None, 10)],
}


def replies(spark):
    rows = [(q, 0, i + 1, o, m, t, lat) for q, calls in SCRIPTS.items()
            for i, (o, m, t, lat) in enumerate(calls)]
    rows.append(("err-ok", 0, 2, "ok", None, "t", 100))     # a repeated copy of a call
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_recorded_outcomes(spark):
    out = {r.question_id: r for r in G.recorded_outcomes(replies(spark)).collect()}
    assert (out["ok"].calls, out["ok"].llm_retries, out["ok"].wait_ms) == (1, 0, 0)
    assert out["ok"].answer_llm == "text" and out["ok"].llm_latency_ms == 100
    assert out["empty"].answer_llm == ""
    assert (out["err-ok"].llm_retries, out["err-ok"].wait_ms) == (1, 2000)
    assert out["err-ok"].llm_latency_ms == 110 + 2000
    assert (out["err-err-ok"].llm_retries, out["err-err-ok"].wait_ms) == (2, 6000)
    assert out["quota-err-ok"].wait_ms == 3_600_000 + 4000
    assert out["quota-err-ok"].llm_latency_ms == 120 + 3_604_000
    f = out["err-err-err"]
    assert (f.succeeded, f.calls, f.wait_ms, f.last_error, f.llm_latency_ms) == \
        (False, 3, 6000, "error", None)
    q = out["quota-x3"]
    assert (q.succeeded, q.wait_ms, q.last_error) == (False, 7_200_000, "quota")
    assert out["ok-then-more"].answer_llm == "first" and out["ok-then-more"].calls == 1


def test_requests_without_recorded_calls_fail(spark):
    reqs = spark.createDataFrame([(1, "ok", None), (2, "missing", 0), (3, "ok", 1)],
                                 "msg_offset long, question_id string, retry_count int")
    att = {r.msg_offset: r for r in
           G.apply_outcomes(reqs, G.recorded_outcomes(replies(spark))).collect()}
    assert att[1].succeeded and att[1].answer_llm == "text"
    assert (att[2].succeeded, att[2].calls) == (False, 0)
    assert att[3].succeeded is False


class Scripted:
    """A responder that replays a fixed outcome list per prompt (made up for the test)."""

    def __init__(self):
        self.seen = {}

    def __call__(self, prompt, max_tokens):
        calls = SCRIPTS[prompt]
        k = self.seen.get(prompt, 0)
        self.seen[prompt] = k + 1
        outcome, message, text, _lat = calls[k]
        if outcome != "ok":
            raise RuntimeError(message)
        return text


def test_live_responder_policy(spark):
    reqs = spark.createDataFrame([(i, q, q) for i, q in enumerate(SCRIPTS)],
                                 "msg_offset long, question_id string, question_text string")
    out = {r.question_id: r for r in G.respond(
        reqs.coalesce(1), Scripted, sleep=lambda s: None, clock=lambda: 0.0).collect()}
    assert out["ok"].answer_llm == "text" and out["ok"].llm_retries == 0
    assert out["empty"].answer_llm == ""
    assert (out["err-err-ok"].llm_retries, out["err-err-ok"].wait_ms) == (2, 6000)
    assert out["quota-err-ok"].wait_ms == 3_604_000
    assert (out["err-err-err"].succeeded, out["err-err-err"].last_error) == (False, "error")
    assert (out["quota-x3"].wait_ms, out["quota-x3"].last_error) == (7_200_000, "quota")
