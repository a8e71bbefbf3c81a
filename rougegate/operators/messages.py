"""Decoding, validating and encoding topic messages.

Each topic has one consumer with its own rules:

==========  ==========================  =====================================
topic       consumer                    keeps a record when
==========  ==========================  =====================================
pending     :func:`parse_requests`      id truthy, question text non-empty,
                                        retry count an integer or absent
response    :func:`parse_responses`     every field has its expected JSON type
accepted    :func:`parse_accepted`      id truthy, answer a string
retry       :func:`parse_retries`       id truthy, retry count a whole number,
                                        quality score a number
==========  ==========================  =====================================

A consumer returns every record with its decoded fields plus ``_stage`` and
``_reason``: both NULL for a good record, otherwise stage ``'decode'`` (value
NULL, '', not JSON, not an object, repeated key) or ``'validate'``.  The good
and bad branches are the two sides of one filter, so together they are
exactly the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rougegate.functions.json_fields import JsonRecord, drop_parsed, parse_record
from rougegate.partitioning import spread

R = JsonRecord()

def _finish(df: DataFrame, names: list[str], fields: dict[str, str],
            rules: list[tuple[str, str]]) -> DataFrame:
    """Attach decoded fields and the first failing rule.

    ``fields`` and ``rules`` are SQL expression text.  The fields, stage and
    reason are built as one struct and unpacked with ``inline``: a filter on
    ``_stage`` then stays above the generator instead of being pushed into the
    scan with the whole decode inlined into it, so each value is parsed once.
    """
    reason = "CASE " + " ".join(f"WHEN NOT ({ok}) THEN '{why}'" for ok, why in rules) + " END"
    parts = ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    struct = (f"named_struct({parts}, "
              f"'_stage', CASE WHEN _decode_error IS NOT NULL THEN 'decode' "
              f"WHEN ({reason}) IS NOT NULL THEN 'validate' END, "
              f"'_reason', coalesce(_decode_error, {reason}))")
    keep = [f"`{c}`" for c in drop_parsed(df, names)]
    return df.selectExpr(*keep, f"inline(array({struct}))")


def _missing_or(cond: str, name: str) -> str:
    return f"({R.missing(name)} OR ({cond}))"


def _int_fits(name: str) -> str:
    return f"{R.is_integer(name)} AND {R.integer(name)} IS NOT NULL"


REQUEST_FIELDS = ["question_id", "question_text", "answer_ref", "attempt", "retry_count",
                  "trace_id", "ts", "origin_partition", "origin_offset"]
RESPONSE_FIELDS = ["question_id", "question_text", "answer_ref", "answer_llm", "retry_count",
                   "trace_id", "ts", "origin_partition", "origin_offset"]
ACCEPTED_FIELDS = ["question_id", "question_text", "answer_ref", "answer_llm", "quality_score",
                   "retry_count", "trace_id"]
RETRY_FIELDS = ["question_id", "retry_count", "quality_score", "trace_id"]


#: Milliseconds of the years 1 to 9999; other times can't be read or written.
TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _time_fits(name: str) -> str:
    return f"coalesce({R.bigint(name)} BETWEEN {TIME_RANGE[0]} AND {TIME_RANGE[1]}, false)"


def _trace_id() -> str:
    return f"nullif({R.string('trace_id')}, '')"


def parse_requests(topic: DataFrame) -> DataFrame:
    """The worker's view of pending-topic records (new requests and requeues)."""
    df = parse_record(spread(topic), REQUEST_FIELDS)
    fields = {
        "question_id": R.id_text("question_id"),
        "question_text": R.string("question_text"),
        "answer_ref": f"coalesce({R.string('answer_ref')}, '')",
        "attempt": R.integer("attempt"),
        "retry_count": R.integer("retry_count"),
        "trace_id": _trace_id(),
        "ts": R.double("ts"),
        "origin_partition": R.integer("origin_partition"),
        "origin_offset": R.bigint("origin_offset"),
    }
    rules = [
        (R.truthy_id("question_id"), "question_id absent or falsy"),
        (f"{R.is_string('question_text')} AND {R.get('question_text', 'string')} != ''",
         "question_text absent or empty"),
        (_missing_or(_int_fits("retry_count"), "retry_count"), "retry_count is not an integer"),
    ]
    return _finish(df, REQUEST_FIELDS, fields, rules)


def parse_responses(topic: DataFrame) -> DataFrame:
    """The scorer's view of response-topic records, with its defaults."""
    df = parse_record(spread(topic), RESPONSE_FIELDS)
    fields = {
        "question_id": R.id_text("question_id"),
        "question_text": f"coalesce({R.string('question_text')}, '')",
        "answer_ref": f"coalesce({R.string('answer_ref')}, '')",
        "answer_llm": f"coalesce({R.string('answer_llm')}, '')",
        "retry_count": f"coalesce({R.integer('retry_count')}, 0)",
        "trace_id": _trace_id(),
        "ts": f"CASE WHEN {_time_fits('ts')} THEN timestamp_millis({R.bigint('ts')}) END",
        "origin_partition": R.integer("origin_partition"),
        "origin_offset": R.bigint("origin_offset"),
    }
    rules = [
        (_missing_or(f"{R.is_string('question_id')} OR {R.is_number('question_id')}",
                     "question_id"), "question_id has the wrong type"),
        *[(_missing_or(R.is_string(f), f), f"{f} is not a string")
          for f in ("question_text", "answer_ref", "answer_llm")],
        (_missing_or(_int_fits("retry_count"), "retry_count"), "retry_count is not an integer"),
        (_missing_or(R.is_string("trace_id"), "trace_id"), "trace_id is not a string"),
        (_missing_or(R.is_integer("ts"), "ts"), "ts is not an integer"),
        (_missing_or(_time_fits("ts"), "ts"), "ts is out of range"),
    ]
    return _finish(df, RESPONSE_FIELDS, fields, rules)


def parse_accepted(topic: DataFrame) -> DataFrame:
    """The answer persister's view of accepted-topic records."""
    df = parse_record(spread(topic), ACCEPTED_FIELDS)
    fields = {
        "question_id": R.id_text("question_id"),
        "question_text": R.string("question_text"),
        "answer_ref": R.string("answer_ref"),
        "answer_llm": R.string("answer_llm"),
        "quality_score": R.double("quality_score"),
        "retry_count": R.integer("retry_count"),
        "trace_id": _trace_id(),
    }
    rules = [
        (R.truthy_id("question_id"), "question_id absent or falsy"),
        (R.is_string("answer_llm"), "answer_llm is not a string"),
    ]
    return _finish(df, ACCEPTED_FIELDS, fields, rules)


def parse_retries(topic: DataFrame) -> DataFrame:
    """The retry persister's view of retry-topic records."""
    df = parse_record(spread(topic), RETRY_FIELDS)
    fields = {
        "question_id": R.id_text("question_id"),
        "retry_count": R.whole_integer("retry_count"),
        "quality_score": R.double("quality_score"),
        "trace_id": _trace_id(),
    }
    rules = [
        (R.truthy_id("question_id"), "question_id absent or falsy"),
        (R.is_number("retry_count"), "retry_count is not a number"),
        (f"{R.whole_integer('retry_count')} IS NOT NULL", "retry_count is not a whole integer"),
        (R.is_number("quality_score"), "quality_score is not a number"),
    ]
    return _finish(df, RETRY_FIELDS, fields, rules)


#: Consumer of each topic, by the topic's short name.
CONSUMERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "pending": parse_requests,
    "response": parse_responses,
    "accepted": parse_accepted,
    "retry": parse_retries,
}


def good(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_stage").isNull()).drop("_stage", "_reason")


def bad(parsed: DataFrame, topic_name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsed.filter(F.col("_stage").isNotNull()).select(
        F.lit(topic_name).alias("topic"), "msg_offset",
        F.col("_stage").alias("stage"), F.col("_reason").alias("reason"), "value",
        *keep)


# -- views returning one result each ------------------------------------------

def decode_messages(response_topic: DataFrame) -> DataFrame:
    """Decoded generated-answer records, with the scorer's defaults."""
    return good(parse_responses(response_topic)).select(
        "msg_offset", "question_id", "question_text", "answer_ref", "answer_llm",
        "retry_count", "trace_id", "ts")


def filter_valid_requests(pending_topic: DataFrame) -> DataFrame:
    return good(parse_requests(pending_topic)).select(
        "msg_offset", "question_id", "question_text", "retry_count")


def filter_valid_answers(accepted_topic: DataFrame) -> DataFrame:
    return good(parse_accepted(accepted_topic)).select(
        "msg_offset", "question_id", "answer_llm")


def filter_valid_retry_scores(retry_topic: DataFrame) -> DataFrame:
    return good(parse_retries(retry_topic)).select(
        "msg_offset", "question_id", "retry_count", "quality_score")


def quarantine_records(topics: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record its consumer rejects, with topic, stage, reason and raw value.

    ``topics`` maps short topic names ('pending', 'response', 'accepted',
    'retry') to topic tables.  ``keep`` names more columns of them to carry along.
    """
    parts = [bad(CONSUMERS[name](df), name, keep) for name, df in topics.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_json(cols: list[str]) -> Column:
    """One JSON object per row with exactly ``cols`` as keys; nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
