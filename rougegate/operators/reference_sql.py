"""Reference SQL (DuckDB dialect) stating what the message, scoring and report
jobs return, used by the tests to check the Spark results value by value.

Each constant is one query over the tables registered as views under their
own names (``response_topic``, ``qa_corpus``, ...).  The SQL is written
independently of the Spark code: JSON types come from ``json_type``, the
LCS length from the longest strictly increasing run of match positions
(Hunt and Szymanski, 1977) folded with ``list_reduce``.
"""

from __future__ import annotations

TOKEN_RE = r"[\p{L}\p{N}_]+"

#: Python's ``str.strip()`` white space, as a DuckDB string literal.
WHITESPACE_SQL = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) "
    "|| chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) "
    "|| chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) "
    "|| chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) "
    "|| chr(8287) || chr(12288)"
)


def _jt(field: str) -> str:
    return f"try(json_type(value, '$.\"{field}\"'))"


def _js(field: str) -> str:
    return f"json_extract_string(value, '$.\"{field}\"')"


def _is_str(f: str) -> str:
    return f"coalesce({_jt(f)} = 'VARCHAR', false)"


def _is_int(f: str) -> str:
    return f"coalesce({_jt(f)} IN ('BIGINT', 'UBIGINT'), false)"


def _is_num(f: str) -> str:
    return f"coalesce({_jt(f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"


def _missing(f: str) -> str:
    return f"({_jt(f)} IS NULL OR {_jt(f)} = 'NULL')"


def _int_value(f: str) -> str:
    return f"try_cast({_js(f)} AS INTEGER)"


def _truthy_id() -> str:
    return (f"(({_is_str('question_id')} AND {_js('question_id')} <> '') OR "
            f"({_is_num('question_id')} AND try_cast({_js('question_id')} AS DOUBLE) <> 0))")


def _id_text() -> str:
    return (f"CASE WHEN {_is_str('question_id')} OR {_is_num('question_id')} "
            f"THEN {_js('question_id')} END")


DECODE_OK = (
    "(value IS NOT NULL AND value <> '' AND json_valid(value) "
    "AND try(json_type(value)) = 'OBJECT' "
    "AND len(try(json_keys(value))) = len(list_distinct(try(json_keys(value)))))"
)


def _text_or_empty(f: str) -> str:
    return f"CASE WHEN {_is_str(f)} THEN {_js(f)} ELSE '' END"


RESPONSE_OK = " AND ".join([
    f"({_missing('question_id')} OR {_is_str('question_id')} OR {_is_num('question_id')})",
    *[f"({_missing(f)} OR {_is_str(f)})" for f in ("question_text", "answer_ref", "answer_llm")],
    f"({_missing('retry_count')} OR ({_is_int('retry_count')} "
    f"AND {_int_value('retry_count')} IS NOT NULL))",
    f"({_missing('trace_id')} OR {_is_str('trace_id')})",
    f"({_missing('ts')} OR {_is_int('ts')})",
])

#: decode_messages: typed generated-answer records with the scorer's defaults.
DECODED_RESPONSES_SQL = f"""
SELECT msg_offset,
       {_id_text()} AS question_id,
       {_text_or_empty('question_text')} AS question_text,
       {_text_or_empty('answer_ref')} AS answer_ref,
       {_text_or_empty('answer_llm')} AS answer_llm,
       coalesce(CASE WHEN {_is_int('retry_count')} THEN {_int_value('retry_count')} END, 0)
           AS retry_count,
       nullif(CASE WHEN {_is_str('trace_id')} THEN {_js('trace_id')} END, '') AS trace_id,
       CASE WHEN {_is_int('ts')} THEN epoch_ms(try_cast({_js('ts')} AS BIGINT)) END AS ts
FROM (SELECT msg_offset, value FROM response_topic WHERE {DECODE_OK})
WHERE {RESPONSE_OK}
"""

#: filter_valid_requests: pending records with a truthy id and question text.
VALID_REQUESTS_SQL = f"""
SELECT msg_offset, {_id_text()} AS question_id, {_js('question_text')} AS question_text,
       CASE WHEN {_is_int('retry_count')} THEN {_int_value('retry_count')} END AS retry_count
FROM (SELECT msg_offset, value FROM pending_topic WHERE {DECODE_OK})
WHERE {_truthy_id()}
  AND {_is_str('question_text')} AND {_js('question_text')} <> ''
  AND ({_missing('retry_count')} OR ({_is_int('retry_count')}
       AND {_int_value('retry_count')} IS NOT NULL))
"""

#: Valid requests with the extra fields the worker carries.
VALID_REQUESTS_FULL_SQL = f"""
SELECT msg_offset, {_id_text()} AS question_id, {_js('question_text')} AS question_text,
       CASE WHEN {_is_int('retry_count')} THEN {_int_value('retry_count')} END AS retry_count,
       nullif(CASE WHEN {_is_str('trace_id')} THEN {_js('trace_id')} END, '') AS trace_id,
       {_text_or_empty('answer_ref')} AS answer_ref
FROM (SELECT msg_offset, value FROM pending_topic WHERE {DECODE_OK})
WHERE {_truthy_id()}
  AND {_is_str('question_text')} AND {_js('question_text')} <> ''
  AND ({_missing('retry_count')} OR ({_is_int('retry_count')}
       AND {_int_value('retry_count')} IS NOT NULL))
"""

#: filter_valid_answers: accepted records with a truthy id and a string answer.
VALID_ANSWERS_SQL = f"""
SELECT msg_offset, {_id_text()} AS question_id, {_js('answer_llm')} AS answer_llm
FROM (SELECT msg_offset, value FROM accepted_topic WHERE {DECODE_OK})
WHERE {_truthy_id()} AND {_is_str('answer_llm')}
"""

_WHOLE_RC = (f"({_is_num('retry_count')} AND try_cast({_js('retry_count')} AS DOUBLE) "
             f"= floor(try_cast({_js('retry_count')} AS DOUBLE)) "
             f"AND try_cast(try_cast({_js('retry_count')} AS DOUBLE) AS INTEGER) IS NOT NULL)")

#: filter_valid_retry_scores: retry records with numeric count and score.
VALID_RETRY_SCORES_SQL = f"""
SELECT msg_offset, {_id_text()} AS question_id,
       try_cast(try_cast({_js('retry_count')} AS DOUBLE) AS INTEGER) AS retry_count,
       try_cast({_js('quality_score')} AS DOUBLE) AS quality_score
FROM (SELECT msg_offset, value FROM retry_topic WHERE {DECODE_OK})
WHERE {_truthy_id()} AND {_WHOLE_RC} AND {_is_num('quality_score')}
"""


def _tokens(expr: str) -> str:
    return f"regexp_extract_all(lower(coalesce({expr}, '')), '{TOKEN_RE}')"


def overlap_sql(pairs_sql: str, key: str = "msg_offset") -> str:
    """``key, m, n, lcs`` for pairs given by ``pairs_sql`` (``key, answer_ref, answer_llm``)."""
    return f"""
WITH pairs AS ({pairs_sql}),
toks AS (SELECT {key} AS k, {_tokens('answer_ref')} AS a, {_tokens('answer_llm')} AS b
         FROM pairs),
ua AS (SELECT k, unnest(a) AS tok, generate_subscripts(a, 1) AS i FROM toks),
ub AS (SELECT k, unnest(b) AS tok, generate_subscripts(b, 1) AS j FROM toks),
lists AS (SELECT ua.k, list(j ORDER BY i ASC, j DESC) AS js
          FROM ua JOIN ub ON ua.k = ub.k AND ua.tok = ub.tok GROUP BY ua.k),
lis AS (SELECT k, len(list_reduce(js, lambda acc, x:
            CASE WHEN list_position(list_transform(acc, lambda e: e >= x), true) IS NULL
                 THEN list_append(acc, x)
                 ELSE list_concat(
                        acc[1:list_position(list_transform(acc, lambda e: e >= x), true) - 1],
                        [x],
                        acc[list_position(list_transform(acc, lambda e: e >= x), true) + 1:])
            END, []::BIGINT[])) AS lcs FROM lists)
SELECT toks.k AS {key}, len(a)::INTEGER AS m, len(b)::INTEGER AS n,
       coalesce(lis.lcs, 0)::INTEGER AS lcs
FROM toks LEFT JOIN lis ON toks.k = lis.k
"""


def _f1(m: str = "m", n: str = "n", lcs: str = "lcs") -> str:
    return (f"CASE WHEN {m} = 0 OR {n} = 0 THEN 0.0 "
            f"ELSE 2.0 * {lcs} / ({m} + {n}) END")


#: measure_overlap over decoded responses.
MEASURE_OVERLAP_SQL = overlap_sql(
    f"SELECT msg_offset, answer_ref, answer_llm FROM ({DECODED_RESPONSES_SQL})")

#: score_rouge_l over decoded responses.
SCORE_ROUGE_L_SQL = f"""
SELECT msg_offset, {_f1()} AS quality_score FROM ({MEASURE_OVERLAP_SQL})
"""

#: score_rouge_l_recall over decoded responses.
SCORE_ROUGE_L_RECALL_SQL = f"""
SELECT msg_offset, CASE WHEN m = 0 THEN NULL ELSE lcs / m END::DOUBLE AS recall
FROM ({MEASURE_OVERLAP_SQL})
"""

_SCORED_RESPONSES = f"""
SELECT d.*, o.m, o.n, o.lcs, {_f1('o.m', 'o.n', 'o.lcs')} AS quality_score
FROM ({DECODED_RESPONSES_SQL}) d JOIN ({MEASURE_OVERLAP_SQL}) o USING (msg_offset)
"""

_ROUTED = f"""
SELECT s.*, r.route,
       CASE WHEN r.route IN ('pending', 'retry') THEN s.retry_count + 1
            ELSE s.retry_count END AS rc_out
FROM ({_SCORED_RESPONSES}) s
JOIN (SELECT 'scored' AS route UNION ALL SELECT 'pending' UNION ALL SELECT 'retry'
      UNION ALL SELECT 'rejected') r
  ON (r.route = 'scored' AND s.quality_score >= 0.5)
  OR (r.route IN ('pending', 'retry') AND s.quality_score < 0.5 AND s.retry_count < 3)
  OR (r.route = 'rejected' AND s.quality_score < 0.5 AND s.retry_count >= 3)
"""

#: route_by_quality: tagged rows of every decoded response.
ROUTE_BY_QUALITY_SQL = f"""
SELECT msg_offset, route, question_id, rc_out AS retry_count, quality_score FROM ({_ROUTED})
"""

QUALITY_STREAM_SQL = f"""
SELECT msg_offset AS source_offset, route, question_id, rc_out AS retry_count, quality_score
FROM ({_ROUTED})
"""

ACCEPTED_ANSWERS_SQL = f"""
SELECT msg_offset, question_id, question_text, answer_ref, answer_llm, quality_score,
       rc_out AS retry_count, trace_id
FROM ({_ROUTED}) WHERE route = 'scored'
"""

REQUEUE_QUESTIONS_SQL = f"""
SELECT msg_offset, question_id, question_text, answer_ref, rc_out AS retry_count, trace_id
FROM ({_ROUTED}) WHERE route = 'pending'
"""

RETRY_EVENTS_SQL = f"""
SELECT msg_offset, question_id, question_text, answer_ref, rc_out AS retry_count,
       quality_score, trace_id
FROM ({_ROUTED}) WHERE route = 'retry'
"""

REJECTED_ANSWERS_SQL = f"""
SELECT msg_offset, question_id, 'low_quality' AS reason, quality_score AS score,
       rc_out AS retry_count, trace_id
FROM ({_ROUTED}) WHERE route = 'rejected'
"""

ACCEPTANCE_BY_RETRY_SQL = f"""
SELECT retry_count, count(*) AS records,
       count(*) FILTER (WHERE quality_score >= 0.5) AS scored,
       count(*) FILTER (WHERE quality_score < 0.5 AND retry_count < 3) AS requeued,
       count(*) FILTER (WHERE quality_score < 0.5 AND retry_count >= 3) AS rejected
FROM ({_SCORED_RESPONSES}) GROUP BY retry_count
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({_SCORED_RESPONSES}),
t AS (SELECT k / 20 AS threshold FROM range(0, 21) r(k))
SELECT t.threshold, count(s.msg_offset) AS passed,
       CASE WHEN (SELECT count(*) FROM s) = 0 THEN 0.0
            ELSE count(s.msg_offset) / (SELECT count(*) FROM s) END AS share
FROM t LEFT JOIN s ON s.quality_score >= t.threshold
GROUP BY t.threshold
"""

METRIC_DISAGREEMENT_SQL = f"""
WITH s AS (SELECT msg_offset, quality_score,
                  CASE WHEN m = 0 THEN NULL ELSE lcs / m END::DOUBLE AS recall
           FROM ({_SCORED_RESPONSES}))
SELECT msg_offset, quality_score, recall, quality_score >= 0.5 AS passes_f1
FROM s WHERE (quality_score >= 0.5) <> coalesce(recall >= 0.5, false)
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT retry_count,
       CASE WHEN m = 0 OR n = 0 THEN 0 ELSE least((20 * lcs) // (m + n), 9) END::INTEGER AS bin,
       count(*) AS pairs
FROM ({_SCORED_RESPONSES}) GROUP BY ALL
"""


# -- corpus -------------------------------------------------------------------

def _strip(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE_SQL})"


#: prepare_questions: question text and stripped reference per corpus row.
PREPARED_QUESTIONS_SQL = f"""
SELECT * FROM (
  SELECT CAST(id AS VARCHAR) AS question_id,
         {_strip("coalesce(question_title, '') || ' ' || coalesce(question_content, '')")}
             AS question_text,
         {_strip("coalesce(best_answer, '')")} AS answer_ref
  FROM qa_corpus)
WHERE question_text <> ''
"""

SCAN_CORPUS_SQL = """
SELECT id, question_title, question_content, best_answer FROM qa_corpus
"""

SKIP_ANSWERED_SQL = f"""
SELECT * FROM ({PREPARED_QUESTIONS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM stored_answers s WHERE s.question_id = p.question_id)
"""

ANSWERED_HITS_SQL = f"""
SELECT p.question_id, p.question_text, s.llm_answer, s.score
FROM ({PREPARED_QUESTIONS_SQL}) p JOIN stored_answers s USING (question_id)
"""

TOKENIZE_TEXTS_SQL = f"""
SELECT id, {_tokens('best_answer')} AS tokens FROM qa_corpus
"""

# -- generation -----------------------------------------------------------------

#: One row per (question_id, retry_count) of the recorded model: the calls a
#: generation makes, whether it succeeds, its waits, latency and answer.
GENERATIONS_SQL = f"""
WITH calls AS (
  SELECT DISTINCT question_id, retry_count, call_no, outcome, error_message, reply_text,
         latency_ms, coalesce(contains(lower(error_message), 'quota'), false) AS quota
  FROM model_replies WHERE call_no BETWEEN 1 AND 3),
g AS (
  SELECT question_id, retry_count,
         min(call_no) FILTER (WHERE outcome = 'ok') AS ok_call,
         max(call_no) AS last_call
  FROM calls GROUP BY question_id, retry_count),
made AS (
  SELECT g.question_id, g.retry_count, coalesce(g.ok_call, g.last_call) AS n_calls, g.ok_call,
         c.call_no, c.quota, c.latency_ms, c.reply_text
  FROM g JOIN calls c USING (question_id, retry_count)
  WHERE c.call_no <= coalesce(g.ok_call, g.last_call))
SELECT question_id, retry_count, n_calls::INTEGER AS calls, ok_call IS NOT NULL AS succeeded,
       (ok_call - 1)::INTEGER AS llm_retries,
       coalesce(sum(CASE WHEN call_no < n_calls THEN
                     CASE WHEN quota THEN 3600000 ELSE least(2 ** call_no, 60) * 1000 END
                END), 0)::BIGINT AS wait_ms,
       CASE WHEN ok_call IS NOT NULL THEN
            (sum(latency_ms) + coalesce(sum(CASE WHEN call_no < n_calls THEN
                 CASE WHEN quota THEN 3600000 ELSE least(2 ** call_no, 60) * 1000 END END), 0)
            )::BIGINT END AS llm_latency_ms,
       CASE WHEN ok_call IS NOT NULL THEN
            {_strip("coalesce(max(reply_text) FILTER (WHERE call_no = ok_call), '')")} END
           AS answer_llm,
       CASE WHEN ok_call IS NULL THEN
            CASE WHEN bool_or(quota) FILTER (WHERE call_no = n_calls) THEN 'quota'
                 ELSE 'error' END END AS last_error
FROM made GROUP BY question_id, retry_count, n_calls, ok_call
"""

ATTEMPTS_SQL = f"""
SELECT r.msg_offset, r.question_id, r.question_text, r.retry_count, r.trace_id, r.answer_ref,
       coalesce(g.calls, 0) AS calls, coalesce(g.succeeded, false) AS succeeded,
       g.llm_retries, coalesce(g.wait_ms, 0) AS wait_ms, g.llm_latency_ms, g.answer_llm,
       g.last_error
FROM ({VALID_REQUESTS_FULL_SQL}) r
LEFT JOIN ({GENERATIONS_SQL}) g
  ON g.question_id = r.question_id AND g.retry_count = coalesce(r.retry_count, 0)
"""

GENERATE_WITH_RETRIES_SQL = f"""
SELECT msg_offset AS source_offset, question_id, calls, succeeded, llm_retries, wait_ms
FROM ({ATTEMPTS_SQL})
"""

GENERATE_ANSWERS_SQL = f"""
SELECT msg_offset AS source_offset, question_id, retry_count, answer_llm
FROM ({ATTEMPTS_SQL}) WHERE succeeded
"""

MEASURE_CALLS_SQL = f"""
SELECT msg_offset AS source_offset, question_id, llm_latency_ms, llm_retries
FROM ({ATTEMPTS_SQL}) WHERE succeeded
"""

FAILED_GENERATIONS_SQL = f"""
SELECT msg_offset AS source_offset, question_id, retry_count, calls, last_error
FROM ({ATTEMPTS_SQL}) WHERE NOT succeeded
"""

WORKER_STREAM_SQL = f"""
SELECT msg_offset AS source_offset, question_id, retry_count, trace_id, answer_llm,
       llm_retries, llm_latency_ms
FROM ({ATTEMPTS_SQL}) WHERE succeeded
"""

# -- stored tables and reports -----------------------------------------------------

_ACCEPTED_UPDATES = f"""
SELECT msg_offset, msg_time, {_id_text()} AS question_id, {_js('answer_llm')} AS answer_llm,
       CASE WHEN {_is_num('quality_score')} THEN try_cast({_js('quality_score')} AS DOUBLE) END
           AS quality_score
FROM (SELECT msg_offset, msg_time, value FROM accepted_topic WHERE {DECODE_OK})
WHERE {_truthy_id()} AND {_is_str('answer_llm')}
"""

LATEST_PER_KEY_SQL = f"""
SELECT question_id, max(msg_offset) AS last_offset,
       arg_max(answer_llm, msg_offset) AS answer_llm,
       arg_max(quality_score, msg_offset) AS quality_score,
       min(msg_time) AS first_time, count(*) AS updates
FROM ({_ACCEPTED_UPDATES}) GROUP BY question_id
"""

RETRY_SCORE_SUMMARY_SQL = """
SELECT question_id, count(*) AS events, max(retry_count) AS max_retry_count,
       min(quality_score) AS min_score, max(quality_score) AS max_score,
       avg(quality_score) AS avg_score
FROM stored_scores GROUP BY question_id
"""

LATENCY_SUMMARY_SQL = """
SELECT llm_retries, count(*) AS questions, avg(llm_latency_ms::DOUBLE) AS avg_latency_ms,
       max(llm_latency_ms) AS max_latency_ms,
       count(*) FILTER (WHERE llm_latency_ms >= 3600000) AS hour_waits
FROM stored_metrics GROUP BY llm_retries
"""

RESCORE_STORED_ANSWERS_SQL = f"""
WITH pairs AS (
  SELECT s.question_id, s.score AS stored_score, coalesce(s.llm_answer, '') AS answer_llm,
         {_strip("coalesce(c.best_answer, '')")} AS answer_ref
  FROM stored_answers s JOIN qa_corpus c ON s.question_id = CAST(c.id AS VARCHAR)),
o AS ({overlap_sql("SELECT question_id, answer_ref, answer_llm FROM pairs", "question_id")})
SELECT pairs.question_id, stored_score, {_f1('o.m', 'o.n', 'o.lcs')} AS new_score,
       {_f1('o.m', 'o.n', 'o.lcs')} >= 0.5 AS accepted
FROM pairs JOIN o USING (question_id)
"""

DRAWS_PER_QUESTION_SQL = f"""
SELECT question_id, count(*) AS requests,
       count(*) FILTER (WHERE coalesce(retry_count, 0) = 0) AS new_requests,
       count(*) FILTER (WHERE coalesce(retry_count, 0) <> 0) AS requeues
FROM ({VALID_REQUESTS_SQL}) GROUP BY question_id
"""

PENDING_BACKLOG_SQL = f"""
SELECT r.msg_offset, r.question_id, r.retry_count, r.trace_id
FROM ({VALID_REQUESTS_FULL_SQL}) r
WHERE r.trace_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({DECODED_RESPONSES_SQL}) d WHERE d.trace_id = r.trace_id)
"""


def _repeats(topic: str, table: str) -> str:
    return f"""
SELECT '{topic}' AS topic, msg_offset, min(msg_offset) OVER (PARTITION BY value) AS first_offset
FROM {table} WHERE value IS NOT NULL AND value <> ''
"""


REDELIVERED_RECORDS_SQL = f"""
SELECT * FROM ({' UNION ALL '.join(_repeats(t, f'{t}_topic')
                                   for t in ('pending', 'response', 'accepted', 'retry'))})
WHERE msg_offset > first_offset
"""

#: conform_to_table: constraint violations of accepted-topic objects.
CONFORM_TO_TABLE_SQL = f"""
WITH c AS (
  SELECT msg_offset, {_id_text()} AS question_id,
         CASE WHEN {_is_str('question_text')} THEN {_js('question_text')} END AS question_text
  FROM accepted_topic WHERE {DECODE_OK}),
firsts AS (SELECT question_id, min(msg_offset) AS first_offset FROM c
           WHERE question_id IS NOT NULL GROUP BY question_id)
SELECT c.msg_offset, c.question_id,
       CASE WHEN c.question_id IS NULL THEN 'not_null:question_id'
            WHEN c.question_text IS NULL THEN 'not_null:question_text'
            WHEN EXISTS (SELECT 1 FROM stored_answers s WHERE s.question_id = c.question_id)
              OR f.first_offset < c.msg_offset THEN 'duplicate_key' END AS violation
FROM c LEFT JOIN firsts f USING (question_id)
"""


def _quarantined(topic: str, valid_sql: str) -> str:
    return f"""
SELECT '{topic}' AS topic, t.msg_offset, t.msg_time,
       CASE WHEN NOT coalesce({DECODE_OK}, false) THEN 'decode' ELSE 'validate' END AS stage
FROM {topic}_topic t
WHERE t.msg_offset NOT IN (SELECT msg_offset FROM ({valid_sql}))
"""


_QUARANTINED = " UNION ALL ".join([
    _quarantined("pending", VALID_REQUESTS_SQL),
    _quarantined("response", DECODED_RESPONSES_SQL),
    _quarantined("accepted", VALID_ANSWERS_SQL),
    _quarantined("retry", VALID_RETRY_SCORES_SQL),
])

#: quarantine_summary: quarantined records per (topic, stage) and their share.
QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({_QUARANTINED}),
totals AS (SELECT 'pending' AS topic, count(*) AS total FROM pending_topic
           UNION ALL SELECT 'response', count(*) FROM response_topic
           UNION ALL SELECT 'accepted', count(*) FROM accepted_topic
           UNION ALL SELECT 'retry', count(*) FROM retry_topic)
SELECT q.topic, q.stage, count(*) AS records, count(*) / any_value(t.total) AS share
FROM q JOIN totals t USING (topic) GROUP BY q.topic, q.stage
"""

#: quarantine_by_hour: quarantined records per topic, stage and hour.
QUARANTINE_BY_HOUR_SQL = f"""
SELECT topic, stage, date_trunc('hour', msg_time) AS hour, count(*) AS records
FROM ({_QUARANTINED}) GROUP BY ALL
"""

#: answer_churn: answer changes and score regressions per question.
ANSWER_CHURN_SQL = f"""
SELECT question_id, count(*) AS updates, count(DISTINCT answer_llm) AS distinct_answers,
       max(quality_score) AS best_score, arg_max(quality_score, msg_offset) AS last_score,
       coalesce(arg_max(quality_score, msg_offset) < max(quality_score), false) AS regressed
FROM ({_ACCEPTED_UPDATES}) GROUP BY question_id
"""

#: score_regressions: updates that scored below the question's update before them.
SCORE_REGRESSIONS_SQL = f"""
SELECT * FROM (
  SELECT msg_offset, question_id, quality_score,
         lag(msg_offset) OVER w AS previous_offset, lag(quality_score) OVER w AS previous_score
  FROM ({_ACCEPTED_UPDATES}) WHERE quality_score IS NOT NULL
  WINDOW w AS (PARTITION BY question_id ORDER BY msg_offset))
WHERE quality_score < previous_score
"""

#: feed_with_live_answers: each first-try request and the answer stored before it.
FEED_WITH_LIVE_ANSWERS_SQL = f"""
WITH draws AS (SELECT v.msg_offset, v.question_id, p.msg_time
               FROM ({VALID_REQUESTS_SQL}) v JOIN pending_topic p USING (msg_offset)
               WHERE coalesce(v.retry_count, 0) = 0),
seen AS (SELECT d.msg_offset, max(u.msg_offset) AS last
         FROM draws d JOIN ({_ACCEPTED_UPDATES}) u
           ON u.question_id = d.question_id AND u.msg_time < d.msg_time
         GROUP BY d.msg_offset)
SELECT d.msg_offset, d.question_id, (seen.last IS NOT NULL OR s.question_id IS NOT NULL) AS skipped,
       CASE WHEN seen.last IS NULL THEN s.llm_answer ELSE u.answer_llm END AS llm_answer,
       CASE WHEN seen.last IS NULL THEN s.score ELSE u.quality_score END AS score
FROM draws d LEFT JOIN seen USING (msg_offset)
LEFT JOIN ({_ACCEPTED_UPDATES}) u ON u.msg_offset = seen.last
LEFT JOIN stored_answers s ON s.question_id = d.question_id
"""
