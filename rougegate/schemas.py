"""Explicit schemas of the stored tables, topics and messages.

Nothing is inferred: every table and message has a fixed ``StructType`` and
consumers pick message fields by name, ignoring the rest.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Input CSV columns, bound by position (the header's names do not matter).
CORPUS_CSV = T.StructType([
    T.StructField("class_index", T.IntegerType(), True),
    T.StructField("question_title", T.StringType(), True),
    T.StructField("question_content", T.StringType(), True),
    T.StructField("best_answer", T.StringType(), True),
])

#: The corpus table: a serial id followed by the four CSV columns.
CORPUS = T.StructType([T.StructField("id", T.LongType(), False), *CORPUS_CSV.fields])

#: Accepted answers, one row per question.
ANSWERS = T.StructType([
    T.StructField("question_id", T.StringType(), False),
    T.StructField("question_text", T.StringType(), False),
    T.StructField("llm_answer", T.StringType(), True),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
])

#: Score history of failed answers; no key, repeats allowed.
RETRY_SCORES = T.StructType([
    T.StructField("question_id", T.StringType(), True),
    T.StructField("retry_count", T.IntegerType(), True),
    T.StructField("quality_score", T.DoubleType(), True),
    T.StructField("created_t", T.TimestampNTZType(), True),
])

#: Last call metrics per question.
CALL_METRICS = T.StructType([
    T.StructField("question_id", T.StringType(), False),
    T.StructField("llm_latency_ms", T.LongType(), False),
    T.StructField("llm_retries", T.IntegerType(), False),
    T.StructField("created_at", T.TimestampNTZType(), True),
])

#: A topic read as records (the shape of a Kafka record without key/headers).
TOPIC = T.StructType([
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_partition", T.IntegerType(), False),
    T.StructField("msg_time", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

#: The recorded model: one row per call of one generation.
MODEL_REPLIES = T.StructType([
    T.StructField("question_id", T.StringType(), False),
    T.StructField("retry_count", T.IntegerType(), False),
    T.StructField("call_no", T.IntegerType(), False),
    T.StructField("outcome", T.StringType(), False),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("reply_text", T.StringType(), True),
    T.StructField("latency_ms", T.LongType(), False),
])

#: Where quarantined records go.
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("stage", T.StringType(), False),
    T.StructField("reason", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

#: A new request on the pending topic.
REQUEST_FIELDS = ["question_id", "question_text", "answer_ref", "attempt",
                  "retry_count", "trace_id", "ts"]
