"""Message validation and decoding on hand-made records, including broken ones.

Every value below is made up for the test; several are deliberately malformed.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rougegate.operators import messages as M
from rougegate.operators import routing as RT


def topic(spark, values):
    rows = [(i, 0, "2026-03-02 00:00:00", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_time string, "
                                       "value string") \
        .withColumn("msg_time", F.to_timestamp("msg_time"))


def kept(df):
    return sorted(r.msg_offset for r in df.collect())


BROKEN = [None, "", "{not json", '{"question_id": "7"', "[1, 2]", '"text"',
          '{"question_id": "7", "question_id": "8", "question_text": "q"}',
          '{"question_id": "7", "question_text": "q"} trailing',
          '{"question_id": "7", "question_text": "q"}{"question_id": "8"}',
          '{"question_id": "7", "question_text": "q"}}',
          '{"question_id": "7", "question_text": "q"} {}',
          '{"question_id": "7", "question_text": "q"},{}',
          '{"question_id": "7", "question_text": "q"}]']


def test_requests_validation(spark):
    values = [
        json.dumps({"question_id": "7", "question_text": "q"}),          # 0 kept
        json.dumps({"question_id": "0", "question_text": "q"}),          # 1 kept: "0" is truthy
        json.dumps({"question_id": 7, "question_text": " "}),            # 2 kept
        json.dumps({"question_text": "q"}),                               # 3 absent id
        json.dumps({"question_id": None, "question_text": "q"}),         # 4 null id
        json.dumps({"question_id": "", "question_text": "q"}),           # 5 empty id
        json.dumps({"question_id": 0, "question_text": "q"}),            # 6 zero id
        json.dumps({"question_id": False, "question_text": "q"}),        # 7 false id
        json.dumps({"question_id": "7"}),                                 # 8 absent text
        json.dumps({"question_id": "7", "question_text": None}),         # 9 null text
        json.dumps({"question_id": "7", "question_text": ""}),           # 10 empty text
        json.dumps({"question_id": "7", "question_text": "q", "retry_count": 1.5}),  # 11
        json.dumps({"question_id": "7", "question_text": "q", "retry_count": "1"}),  # 12
        json.dumps({"question_id": "7", "question_text": "q", "retry_count": 2}),    # 13 kept
        *BROKEN,
    ]
    df = topic(spark, values)
    good = M.filter_valid_requests(df)
    assert kept(good) == [0, 1, 2, 13]
    rows = {r.msg_offset: r for r in good.collect()}
    assert rows[2].question_id == "7" and rows[2].question_text == " "
    assert rows[0].retry_count is None and rows[13].retry_count == 2
    bad = M.quarantine_records({"pending": df}).collect()
    assert sorted(r.msg_offset for r in bad) == sorted(set(range(len(values))) - {0, 1, 2, 13})
    stages = {r.msg_offset: r.stage for r in bad}
    assert all(stages[14 + i] == "decode" for i in range(len(BROKEN)))
    assert stages[3] == "validate" and stages[11] == "validate"
    assert {r.msg_offset: r.value for r in bad}[14 + 2] == "{not json"


def test_answers_validation(spark):
    values = [
        json.dumps({"question_id": "7", "answer_llm": "a"}),     # kept
        json.dumps({"question_id": "7", "answer_llm": ""}),      # kept
        json.dumps({"question_id": "7"}),
        json.dumps({"question_id": "7", "answer_llm": None}),
        json.dumps({"question_id": "7", "answer_llm": 5}),
        json.dumps({"question_id": 0, "answer_llm": "a"}),
    ]
    assert kept(M.filter_valid_answers(topic(spark, values))) == [0, 1]


def test_retry_scores_validation(spark):
    values = [
        json.dumps({"question_id": "7", "retry_count": 0, "quality_score": 0}),       # kept
        json.dumps({"question_id": "7", "retry_count": 0, "quality_score": 0.25}),    # kept
        '{"question_id": "7", "retry_count": 0, "quality_score": 1e-05}',             # kept
        json.dumps({"question_id": "7", "quality_score": 0.1}),
        json.dumps({"question_id": "7", "retry_count": None, "quality_score": 0.1}),
        json.dumps({"question_id": "7", "retry_count": "1", "quality_score": 0.1}),
        json.dumps({"question_id": "7", "retry_count": 1}),
        json.dumps({"question_id": "7", "retry_count": 1, "quality_score": "0.1"}),
        json.dumps({"question_id": "7", "retry_count": 1.5, "quality_score": 0.1}),
    ]
    good = M.filter_valid_retry_scores(topic(spark, values))
    assert kept(good) == [0, 1, 2]
    assert {r.msg_offset: r.quality_score for r in good.collect()}[2] == 1e-05


def test_decode_defaults_and_types(spark):
    values = [
        json.dumps({"question_id": 12, "answer_llm": "x", "ts": 1772411131282,
                    "trace_id": "", "extra": [1]}),
        json.dumps({"question_id": "5", "answer_ref": "é\n\"q\"", "retry_count": None}),
        json.dumps({"question_id": "5", "answer_llm": 5}),
        json.dumps({"question_id": "5", "retry_count": "2"}),
        json.dumps({"question_id": True}),
        '{"question_id": "5", "answer_ref": "caf\\u00e9"}',
    ]
    rows = {r.msg_offset: r for r in M.decode_messages(topic(spark, values)).collect()}
    assert sorted(rows) == [0, 1, 5]
    assert rows[0].question_id == "12" and rows[0].question_text == ""
    assert rows[0].trace_id is None and rows[0].retry_count == 0
    assert rows[0].ts is not None
    assert rows[1].answer_ref == "é\n\"q\"" and rows[1].retry_count == 0
    assert rows[5].answer_ref == "café"


def test_good_and_bad_partition_the_input(spark, sf001):
    from rougegate.catalog import read_topics
    topics = read_topics(spark, sf001)
    for name, df in topics.items():
        parsed = M.CONSUMERS[name](df)
        total = df.count()
        assert M.good(parsed).count() + M.bad(parsed, name).count() == total


def test_routing_vectors(spark):
    rows = [(0, 0.5, 0), (1, 1.0, 3), (2, 4 / 9, 0), (3, 4 / 9, 2), (4, 4 / 9, 3), (5, 0.0, 7)]
    df = spark.createDataFrame(rows, "msg_offset long, quality_score double, retry_count int")
    got = sorted((r.msg_offset, r.route, r.retry_count) for r in RT.route(df).collect())
    assert got == [(0, "scored", 0), (1, "scored", 3), (2, "pending", 1), (2, "retry", 1),
                   (3, "pending", 3), (3, "retry", 3), (4, "rejected", 3), (5, "rejected", 7)]


def test_times_out_of_range_are_set_aside(spark):
    values = [json.dumps({"question_id": "7", "ts": ts})
              for ts in (1772409600000, 1772409600000000000, -(2 ** 62))]
    df = topic(spark, values)
    assert kept(M.decode_messages(df)) == [0]
    bad = M.quarantine_records({"response": df}).collect()
    assert {r.msg_offset: r.reason for r in bad} == dict.fromkeys((1, 2), "ts is out of range")


def test_numeric_ids_become_decimal_text(spark):
    df = topic(spark, ['{"question_id": 1e20, "question_text": "q"}',
                       '{"question_id": 1.5, "question_text": "q"}'])
    ids = {r.msg_offset: r.question_id for r in M.filter_valid_requests(df).collect()}
    assert ids == {0: "100000000000000000000", 1: "1.5"}


def test_text_after_the_object_is_refused_whatever_it_is(spark):
    """Broken on purpose: the text tries to look like the end of a record."""
    values = ['{"question_id": "1"},"end-of-record"]', '{"question_id": "1"},"h1"]', '{"question_id": "1"} {}']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    parsed = M.parse_responses(rows.selectExpr("0 AS msg_partition", "current_timestamp() AS msg_time", "*"))
    assert {r._stage for r in parsed.collect()} == {"decode"}
