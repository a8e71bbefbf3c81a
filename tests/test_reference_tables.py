"""Corpus, generation, table, report and loop jobs against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from rougegate import jobs
from rougegate.operators import reference_sql as REF
from rougegate.plans import reference_sql as PREF
from tests.oracle import assert_same, duck

CASES = {
    "scan_corpus": REF.SCAN_CORPUS_SQL,
    "prepare_questions": REF.PREPARED_QUESTIONS_SQL,
    "skip_answered": REF.SKIP_ANSWERED_SQL,
    "answered_hits": REF.ANSWERED_HITS_SQL,
    "tokenize_texts": REF.TOKENIZE_TEXTS_SQL,
    "generate_with_retries": REF.GENERATE_WITH_RETRIES_SQL,
    "generate_answers": REF.GENERATE_ANSWERS_SQL,
    "measure_calls": REF.MEASURE_CALLS_SQL,
    "failed_generations": REF.FAILED_GENERATIONS_SQL,
    "worker_stream": REF.WORKER_STREAM_SQL,
    "latest_per_key": REF.LATEST_PER_KEY_SQL,
    "retry_score_summary": REF.RETRY_SCORE_SUMMARY_SQL,
    "latency_summary": REF.LATENCY_SUMMARY_SQL,
    "rescore_stored_answers": REF.RESCORE_STORED_ANSWERS_SQL,
    "draws_per_question": REF.DRAWS_PER_QUESTION_SQL,
    "pending_backlog": REF.PENDING_BACKLOG_SQL,
    "redelivered_records": REF.REDELIVERED_RECORDS_SQL,
    "score_and_route": PREF.SCORE_AND_ROUTE_SQL,
    "run_quality_loop": PREF.QUALITY_LOOP_SQL,
    "quality_loop_stream": PREF.QUALITY_LOOP_STREAM_SQL,
    "conform_to_table": REF.CONFORM_TO_TABLE_SQL,
    "outcome_by_class": PREF.OUTCOME_BY_CLASS_SQL,
    "loop_latency_by_outcome": PREF.LOOP_LATENCY_BY_OUTCOME_SQL,
    "quarantine_summary": REF.QUARANTINE_SUMMARY_SQL,
    "quarantine_by_hour": REF.QUARANTINE_BY_HOUR_SQL,
    "answer_churn": REF.ANSWER_CHURN_SQL,
    "feed_with_live_answers": REF.FEED_WITH_LIVE_ANSWERS_SQL,
    "score_regressions": REF.SCORE_REGRESSIONS_SQL,
    "tune_retry_policy": PREF.RETRY_POLICY_YIELD_SQL,
    "answer_open_questions": PREF.OPEN_QUESTIONS_SQL,
    "refresh_stored_answers": PREF.REFRESHED_ANSWERS_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same(df, con, CASES[name]) > 0
