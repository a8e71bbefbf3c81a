"""Message, scoring and report jobs against DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from rougegate import jobs
from rougegate.operators import reference_sql as REF
from tests.oracle import assert_same, duck

CASES = {
    "decode_messages": REF.DECODED_RESPONSES_SQL,
    "filter_valid_requests": REF.VALID_REQUESTS_SQL,
    "filter_valid_answers": REF.VALID_ANSWERS_SQL,
    "filter_valid_retry_scores": REF.VALID_RETRY_SCORES_SQL,
    "measure_overlap": REF.MEASURE_OVERLAP_SQL,
    "score_rouge_l": REF.SCORE_ROUGE_L_SQL,
    "score_rouge_l_recall": REF.SCORE_ROUGE_L_RECALL_SQL,
    "route_by_quality": REF.ROUTE_BY_QUALITY_SQL,
    "quality_stream": REF.QUALITY_STREAM_SQL,
    "accepted_answers": REF.ACCEPTED_ANSWERS_SQL,
    "requeue_questions": REF.REQUEUE_QUESTIONS_SQL,
    "retry_events": REF.RETRY_EVENTS_SQL,
    "rejected_answers": REF.REJECTED_ANSWERS_SQL,
    "acceptance_by_retry": REF.ACCEPTANCE_BY_RETRY_SQL,
    "threshold_sweep": REF.THRESHOLD_SWEEP_SQL,
    "metric_disagreement": REF.METRIC_DISAGREEMENT_SQL,
    "score_histogram": REF.SCORE_HISTOGRAM_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same(df, con, CASES[name]) > 0
