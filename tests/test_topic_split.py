"""Topics dealt out by question, against one record at a time."""

from __future__ import annotations

import zlib
from collections import Counter
from datetime import datetime

import pytest

from rougegate import jobs
from rougegate.operators import messages as M
from rougegate.catalog import read_table
from rougegate.plans.topic_split import deal_by_question, split_topic
from rougegate.sources.keyed_topics import KeyedFolder

TOPIC = "msg_partition int, msg_offset bigint, msg_time timestamp, value string"


@pytest.fixture
def topic(spark):
    # messages made up for the test, some of them broken on purpose
    values = ['{"question_id": "17"}', '{"question_id": 17, "retry_count": "x"}', None, "", "{", '{"question_id": 0}',
              '{"question_id": ""}', '{"question_id": "é"}', '{"question_id": 1.5}', '{"question_id": true}'] * 30
    return spark.createDataFrame([(i % 2, i * 3, datetime(2026, 3, 2), v) for i, v in enumerate(values)], TOPIC)


def test_questions_keep_their_order(topic):
    rows = deal_by_question(topic).collect()
    keys = ["17", "17", "", "", "", "", "", "é", "1.5", ""] * 30
    want, next_offset = {}, Counter()
    for i, key in enumerate(keys):
        part = zlib.crc32(key.encode()) % 8
        want[i * 3] = (key, part, next_offset[part])
        next_offset[part] += 1
    assert {r.source_offset: (r.msg_key, r.msg_partition, r.msg_offset) for r in rows} == want
    assert len(rows) == len(want) and zlib.crc32(b"17") % 8 == 2


def test_a_restart_publishes_the_rest(topic, tmp_path):
    target = KeyedFolder(str(tmp_path / "topic"))
    dealt = deal_by_question(topic)
    target.append(dealt.filter("msg_partition = 2 AND msg_offset < 7"))  # as far as a lost run came
    for _ in range(2):
        got = split_topic(topic, target)
        assert sorted(map(str, got.select(*dealt.columns).collect())) == sorted(map(str, dealt.collect()))


def test_all_records_of_all_topics(spark, sf0001):
    rows = jobs.split_topics_by_question(spark, sf0001).collect()
    known = {r.msg_offset: r.question_id for r in M.filter_valid_requests(read_table(spark, sf0001, "pending_topic")).collect()}
    keys = {r.msg_offset: r.message_key for r in rows if r.topic == "pending"}
    assert known and all(keys[offset] == key for offset, key in known.items())
    for name in ("pending", "response", "accepted", "retry"):
        old = {r.msg_offset: r.value for r in read_table(spark, sf0001, f"{name}_topic").collect()}
        new = [r for r in rows if r.topic == name]
        assert {r.msg_offset: r.value for r in new} == old and len(new) == len(old)
        order = sorted(new, key=lambda r: r.msg_offset)
        for part in range(8):
            assert [r.new_offset for r in order if r.new_partition == part] == list(
                range(sum(r.new_partition == part for r in new)))
