"""Reference SQL (DuckDB dialect) for the batch plans over the recorded model.

``score_and_route`` scores every recorded generation of every prepared
question; the quality loop is the first final step of each question among
its retry counts 0..3, which SQL can state without a loop because the
recorded model answers a given ``(question, retry count)`` the same way
every time.
"""

from __future__ import annotations

from rougegate.operators.reference_sql import (GENERATIONS_SQL, PREPARED_QUESTIONS_SQL,
                                              RESCORE_STORED_ANSWERS_SQL, SKIP_ANSWERED_SQL,
                                              VALID_REQUESTS_FULL_SQL, overlap_sql)

_STEPS = f"""
WITH q AS ({PREPARED_QUESTIONS_SQL}),
s AS (SELECT q.question_id, q.answer_ref, rc.retry_count
      FROM q, (SELECT unnest(range(0, 4))::INTEGER AS retry_count) rc),
g AS (SELECT s.question_id, s.retry_count, s.answer_ref,
             coalesce(gen.succeeded, false) AS succeeded, gen.answer_llm,
             coalesce(gen.calls, 0) AS calls
      FROM s LEFT JOIN ({GENERATIONS_SQL}) gen USING (question_id, retry_count)),
o AS ({overlap_sql("SELECT question_id || ':' || retry_count AS k2, answer_ref, answer_llm "
                   "FROM g WHERE succeeded", "k2")})
SELECT g.question_id, g.retry_count, g.succeeded, g.calls, g.answer_llm,
       CASE WHEN g.succeeded THEN
            CASE WHEN o.m = 0 OR o.n = 0 THEN 0.0 ELSE 2.0 * o.lcs / (o.m + o.n) END END
           AS quality_score
FROM g LEFT JOIN o ON o.k2 = g.question_id || ':' || g.retry_count
"""

#: score_and_route: every successful recorded generation, scored and routed.
SCORE_AND_ROUTE_SQL = f"""
SELECT question_id, retry_count, quality_score,
       CASE WHEN quality_score >= 0.5 THEN 'scored'
            WHEN retry_count < 3 THEN 'retry' ELSE 'rejected' END AS route
FROM ({_STEPS}) WHERE succeeded
"""

#: run_quality_loop: each question's first final step.
QUALITY_LOOP_SQL = f"""
WITH st AS ({_STEPS}),
fin AS (SELECT *, CASE WHEN NOT succeeded THEN 'failed'
                       WHEN quality_score >= 0.5 THEN 'accepted'
                       WHEN retry_count >= 3 THEN 'rejected' END AS outcome
        FROM st),
first_end AS (SELECT question_id, min(retry_count) AS final_retry_count
              FROM fin WHERE outcome IS NOT NULL GROUP BY question_id)
SELECT f.question_id, f.outcome, f.retry_count AS final_retry_count, f.quality_score,
       (SELECT count(*) FROM fin x WHERE x.question_id = f.question_id
          AND x.succeeded AND x.retry_count <= f.retry_count)::INTEGER AS generations
FROM fin f JOIN first_end e
  ON f.question_id = e.question_id AND f.retry_count = e.final_retry_count
"""


def _chain_steps(max_hops: int = 4) -> str:
    """Each valid request record's chain: its steps from its own retry count on."""
    return f"""
WITH req AS ({VALID_REQUESTS_FULL_SQL}),
s AS (SELECT r.msg_offset, r.question_id, r.answer_ref,
             coalesce(r.retry_count, 0) + h.hop AS retry_count, h.hop
      FROM req r, (SELECT unnest(range(0, {max_hops}))::INTEGER AS hop) h
      WHERE h.hop = 0 OR coalesce(r.retry_count, 0) + h.hop <= 3),
g AS (SELECT s.*, coalesce(gen.succeeded, false) AS succeeded, gen.answer_llm
      FROM s LEFT JOIN ({GENERATIONS_SQL}) gen USING (question_id, retry_count)),
o AS ({overlap_sql("SELECT msg_offset || ':' || hop AS k2, answer_ref, answer_llm "
                   "FROM g WHERE succeeded", "k2")})
SELECT g.msg_offset, g.question_id, g.retry_count, g.hop, g.succeeded,
       CASE WHEN g.succeeded THEN
            CASE WHEN o.m = 0 OR o.n = 0 THEN 0.0 ELSE 2.0 * o.lcs / (o.m + o.n) END END
           AS quality_score
FROM g LEFT JOIN o ON o.k2 = g.msg_offset || ':' || g.hop
"""


#: quality_loop_stream: how each valid request's chain ends.
QUALITY_LOOP_STREAM_SQL = f"""
WITH st AS ({_chain_steps()}),
fin AS (SELECT *, CASE WHEN NOT succeeded THEN 'failed'
                       WHEN quality_score >= 0.5 THEN 'accepted'
                       WHEN retry_count >= 3 THEN 'rejected' END AS outcome
        FROM st),
first_end AS (SELECT msg_offset, min(hop) AS hop FROM fin WHERE outcome IS NOT NULL
              GROUP BY msg_offset)
SELECT f.msg_offset AS source_offset, f.question_id, f.outcome,
       f.retry_count AS final_retry_count, f.quality_score,
       (SELECT count(*) FROM fin x WHERE x.msg_offset = f.msg_offset
          AND x.succeeded AND x.hop <= f.hop)::INTEGER AS generations
FROM fin f JOIN first_end e ON f.msg_offset = e.msg_offset AND f.hop = e.hop
"""

#: outcome_by_class: loop outcomes per corpus class.
OUTCOME_BY_CLASS_SQL = f"""
SELECT c.class_index, l.outcome, count(*) AS questions,
       avg(l.quality_score) AS avg_final_score, avg(l.generations) AS avg_generations
FROM ({QUALITY_LOOP_SQL}) l JOIN qa_corpus c ON l.question_id = CAST(c.id AS VARCHAR)
GROUP BY c.class_index, l.outcome
"""

#: loop_latency_by_outcome: call cost of the loop's successful generations per outcome.
LOOP_LATENCY_BY_OUTCOME_SQL = f"""
WITH l AS ({QUALITY_LOOP_SQL}),
gens AS (SELECT l.question_id, g.llm_retries, g.llm_latency_ms
         FROM l JOIN ({GENERATIONS_SQL}) g
           ON g.question_id = l.question_id AND g.retry_count <= l.final_retry_count
         WHERE g.succeeded),
per_q AS (SELECT question_id, count(*) AS gens, sum(llm_retries) AS failed_calls,
                 sum(llm_latency_ms) AS latency_sum, max(llm_latency_ms) AS latency_max
          FROM gens GROUP BY question_id)
SELECT l.outcome, count(*) AS questions, coalesce(sum(p.gens), 0) AS generations,
       coalesce(sum(p.failed_calls), 0) AS failed_calls,
       sum(p.latency_sum) / sum(p.gens) AS avg_latency_ms, max(p.latency_max) AS max_latency_ms
FROM l LEFT JOIN per_q p USING (question_id)
GROUP BY l.outcome
"""

#: tune_retry_policy: the loop's totals at each threshold and retry limit.
RETRY_POLICY_YIELD_SQL = f"""
WITH st AS MATERIALIZED ({_STEPS}),
settings AS (SELECT t.k / 20.0::DOUBLE AS threshold, l.n AS retry_limit
             FROM (SELECT unnest(range(0, 21)) AS k) t, (SELECT unnest(range(0, 4))::INTEGER AS n) l),
fin AS (SELECT p.threshold, p.retry_limit, st.*,
               CASE WHEN NOT succeeded THEN 'failed' WHEN quality_score >= p.threshold THEN 'accepted'
                    WHEN retry_count >= p.retry_limit THEN 'rejected' END AS outcome
        FROM st JOIN settings p ON st.retry_count <= p.retry_limit),
ends AS (SELECT threshold, retry_limit, question_id, min(retry_count) AS last
         FROM fin WHERE outcome IS NOT NULL GROUP BY ALL)
SELECT f.threshold, f.retry_limit,
       count(*) FILTER (WHERE f.outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE f.outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE f.outcome = 'failed') AS failed,
       count(*) FILTER (WHERE f.succeeded) AS generations, sum(f.calls)::BIGINT AS calls
FROM fin f JOIN ends e USING (threshold, retry_limit, question_id)
WHERE f.retry_count <= e.last GROUP BY ALL
"""

_LOOP_ANSWERS = f"""
SELECT l.*, CASE WHEN l.outcome = 'accepted' THEN s.answer_llm END AS llm_answer
FROM ({QUALITY_LOOP_SQL}) l
JOIN ({_STEPS}) s ON s.question_id = l.question_id AND s.retry_count = l.final_retry_count
"""

#: answer_open_questions: a good stored answer to the same text, else the loop's.
OPEN_QUESTIONS_SQL = f"""
WITH opened AS ({SKIP_ANSWERED_SQL}),
pairs AS (SELECT o.question_id, o.answer_ref, s.question_id AS source,
                 coalesce(s.llm_answer, '') AS answer_llm
          FROM opened o JOIN stored_answers s ON s.question_text = o.question_text),
o AS ({overlap_sql("SELECT question_id || ':' || source AS k2, answer_ref, answer_llm FROM pairs",
                   "k2")}),
good AS (SELECT p.*, 2.0 * o.lcs / (o.m + o.n) AS score
         FROM pairs p JOIN o ON o.k2 = p.question_id || ':' || p.source
         WHERE o.m > 0 AND o.n > 0 AND 2.0 * o.lcs / (o.m + o.n) >= 0.5),
best AS (SELECT * FROM good
         QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY score DESC, source) = 1)
SELECT opened.question_id, CASE WHEN b.source IS NULL THEN l.outcome ELSE 'reused' END AS outcome,
       CASE WHEN b.source IS NULL THEN l.llm_answer ELSE b.answer_llm END AS llm_answer,
       CASE WHEN b.source IS NULL THEN l.quality_score ELSE b.score END AS quality_score,
       b.source AS reused_from,
       CASE WHEN b.source IS NULL THEN l.generations ELSE 0 END AS generations
FROM opened JOIN ({_LOOP_ANSWERS}) l USING (question_id) LEFT JOIN best b USING (question_id)
"""

#: refresh_stored_answers: each stored answer after rescoring and asking again.
REFRESHED_ANSWERS_SQL = f"""
SELECT s.question_id,
       CASE WHEN r.question_id IS NULL THEN 'unknown' WHEN r.accepted THEN 'kept'
            WHEN l.outcome = 'accepted' THEN 'replaced' ELSE 'weak' END AS action,
       s.question_text,
       CASE WHEN NOT r.accepted AND l.outcome = 'accepted' THEN l.llm_answer
            ELSE s.llm_answer END AS llm_answer,
       CASE WHEN r.question_id IS NULL THEN s.score
            WHEN NOT r.accepted AND l.outcome = 'accepted' THEN l.quality_score
            ELSE r.new_score END AS score,
       s.created_at
FROM stored_answers s LEFT JOIN ({RESCORE_STORED_ANSWERS_SQL}) r USING (question_id)
LEFT JOIN ({_LOOP_ANSWERS}) l USING (question_id)
"""
