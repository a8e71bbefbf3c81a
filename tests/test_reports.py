"""Approximate reports against exact counts, and laws of the score reports."""

from __future__ import annotations

from collections import Counter

from rougegate import jobs
from rougegate.catalog import read_table
from rougegate.operators import messages as M
from rougegate.catalog import read_topics


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r.topic: r.distinct_questions for r in
           jobs.approx_distinct_questions(spark, sf001).collect()}
    for name, df in read_topics(spark, sf001).items():
        exact = M.good(M.CONSUMERS[name](df)).select("question_id").dropna().distinct().count()
        assert abs(est[name] - exact) <= 0.05 * exact, name


def test_latency_quantiles_rank_error(spark, sf001):
    values = sorted(r.llm_latency_ms for r in read_table(spark, sf001, "stored_metrics").collect())
    n = len(values)
    for r in jobs.approx_latency_quantiles(spark, sf001).collect():
        assert r.llm_latency_ms in values
        at_or_below = sum(1 for v in values if v <= r.llm_latency_ms)
        assert abs(at_or_below - r.q * n) <= 0.01 * n + 1, r.q


def test_top_questions(spark, sf001):
    counts = Counter(r.question_id for r in jobs.filter_valid_requests(spark, sf001).collect())
    top = jobs.approx_top_questions(spark, sf001).collect()
    assert len(top) == min(10, len(counts))
    tenth = sorted(counts.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert r.requests == counts[r.question_id]
        assert r.requests >= tenth


def test_threshold_sweep_laws(spark, sf001):
    rows = sorted(jobs.threshold_sweep(spark, sf001).collect())
    total = jobs.score_rouge_l(spark, sf001).count()
    assert len(rows) == 21 and rows[0].passed == total
    assert all(a.passed >= b.passed for a, b in zip(rows, rows[1:]))


def test_acceptance_by_retry_adds_up(spark, sf001):
    for r in jobs.acceptance_by_retry(spark, sf001).collect():
        assert r.scored + r.requeued + r.rejected == r.records


def test_histogram_counts_every_pair(spark, sf001):
    pairs = sum(r.pairs for r in jobs.score_histogram(spark, sf001).collect())
    assert pairs == jobs.decode_messages(spark, sf001).count()


def test_route_views_match_routes(spark, sf001):
    routes = Counter(r.route for r in jobs.route_by_quality(spark, sf001).collect())
    assert jobs.accepted_answers(spark, sf001).count() == routes["scored"]
    assert jobs.requeue_questions(spark, sf001).count() == routes["pending"]
    assert jobs.retry_events(spark, sf001).count() == routes["retry"]
    assert jobs.rejected_answers(spark, sf001).count() == routes["rejected"]


def test_merge_pending_keeps_both_sides(spark, sf001):
    merged = jobs.merge_pending(spark, sf001)
    origins = Counter(r.origin for r in merged.collect())
    assert origins["new"] == jobs.prepare_questions(spark, sf001).count()
    assert origins["requeue"] == jobs.requeue_questions(spark, sf001).count()
    requeues = merged.filter("origin = 'requeue'").collect()
    assert all(r.attempt is None and r.ts is None for r in requeues)
