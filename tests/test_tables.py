"""Keyed merges, appends and constraint checks on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from rougegate.operators import tables as TB

T1 = datetime(2026, 3, 1, 10, 0, 0)
NOW = datetime(2026, 3, 5, 12, 0, 0)
ANSWERS = ("question_id string, question_text string, llm_answer string, score double, "
           "created_at timestamp_ntz")
METRICS = "question_id string, llm_latency_ms long, llm_retries int, created_at timestamp_ntz"


def test_upsert_answers_newest_wins_and_first_time_stays(spark):
    stored = spark.createDataFrame([("1", "q1", "old", 0.9, T1), ("2", "q2", None, None, T1)],
                                   ANSWERS)
    updates = spark.createDataFrame(
        [(10, "1", "ignored", "first", 0.9), (11, "1", None, "second", 0.6),
         (12, "3", None, "new", None), (13, "4", "text4", "a", 0.7), (14, "4", None, "b", 0.8)],
        "msg_offset long, question_id string, question_text string, answer_llm string, "
        "quality_score double")
    out = {r.question_id: r for r in TB.upsert_answers(stored, updates, NOW).collect()}
    assert (out["1"].llm_answer, out["1"].score, out["1"].created_at) == ("second", 0.6, T1)
    assert out["1"].question_text == "q1"
    assert (out["2"].llm_answer, out["2"].created_at) == (None, T1)
    assert (out["3"].question_text, out["3"].llm_answer, out["3"].created_at) == ("", "new", NOW)
    assert (out["4"].question_text, out["4"].llm_answer) == ("", "b")


def test_upsert_metrics_replaces_not_sums(spark):
    stored = spark.createDataFrame([("1", 50, 0, T1)], METRICS)
    measured = spark.createDataFrame([(1, "1", 6100, 2), (2, "1", 80, 0), (3, "9", 10, 1)],
                                     "source_offset long, question_id string, "
                                     "llm_latency_ms long, llm_retries int")
    out = {r.question_id: r for r in TB.upsert_call_metrics(stored, measured, NOW).collect()}
    assert (out["1"].llm_latency_ms, out["1"].llm_retries, out["1"].created_at) == (80, 0, T1)
    assert (out["9"].llm_latency_ms, out["9"].created_at) == (10, NOW)


def test_append_keeps_repeats(spark):
    stored = spark.createDataFrame([("1", 1, 0.1, T1), ("1", 1, 0.1, T1)],
                                   "question_id string, retry_count int, quality_score double, "
                                   "created_t timestamp_ntz")
    new = spark.createDataFrame([(5, "2", 1, 0.2), (6, "2", 1, 0.2)],
                                "msg_offset long, question_id string, retry_count int, "
                                "quality_score double")
    assert TB.append_retry_scores(stored, new, NOW).count() == 4


def test_conform_violations(spark):
    stored = spark.createDataFrame([("1", "q", None, None, T1)], ANSWERS)
    cands = spark.createDataFrame(
        [(1, None, "q"), (2, "5", None), (3, "1", "q"), (4, "6", "q"), (5, "6", ""),
         (6, "7", "")],
        "msg_offset long, question_id string, question_text string")
    out = {r.msg_offset: r.violation for r in TB.conform_answers(cands, stored).collect()}
    assert out == {1: "not_null:question_id", 2: "not_null:question_text", 3: "duplicate_key",
                   4: None, 5: "duplicate_key", 6: None}


def test_latest_per_key(spark):
    ups = spark.createDataFrame([(1, "a", "x", 0.5, T1), (3, "a", "y", None, NOW),
                                 (2, "a", "z", 0.9, NOW)],
                                "msg_offset long, question_id string, answer_llm string, "
                                "quality_score double, msg_time timestamp")
    row = TB.latest_per_key(ups, "question_id", "msg_offset", ["answer_llm", "quality_score"],
                            time_col="msg_time").first()
    assert (row.last_msg_offset, row.answer_llm, row.quality_score, row.updates) == \
        (3, "y", None, 3)


def test_a_replayed_batch_appends_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("7", 1), ("7", 1)], "question_id string, retry_count int")
    for batch, size in (("a", 2), ("b", 4), ("a", 4)):
        assert TB.append_batch(rows, str(tmp_path), batch).count() == size
