"""Replaying a quarantine, topics with several partitions, and bounded micro-batches."""

from __future__ import annotations

import json
from datetime import datetime

from rougegate import jobs
from rougegate.catalog import read_table
from rougegate.operators import messages as M
from rougegate.operators.replay import repair_value
from rougegate.schemas import ANSWERS, TOPIC
from rougegate.sources.topics import TopicSource
from rougegate.streaming import live_feed as LF
from rougegate.streaming import pipelines as PL

DAY = datetime(2026, 3, 2)


def test_repairs():
    # messages broken on purpose for the test
    assert json.loads(repair_value('{"a": 1, "a": 2, "retry_count": "2"}')) == {"a": 2, "retry_count": 2}
    for text in ("two", " 2", "", "02", "2\n", "NaN"):
        value = {"retry_count": text, "quality_score": "1e-5"}
        assert json.loads(repair_value(json.dumps(value))) == {"retry_count": text, "quality_score": 1e-5}
    assert [repair_value(v) for v in (None, "", "[1]", '{"a": 1', "{} {}", '{"a": NaN}')] == [None] * 6


def test_replay_publishes_each_recovered_message_once(spark, tmp_path):
    # messages broken on purpose for the test
    values = ['{"question_id": "1", "question_id": "7", "retry_count": "2", "quality_score": "0.25"}',
              '{"question_id": "1", "retry_count": "x", "quality_score": 0.2}', "", None,
              '{"question_id": "3", "retry_count": 1, "quality_score": 0.1}']
    topic = spark.createDataFrame([(0, i, DAY, v) for i, v in enumerate(values)] + [(1, 0, DAY, values[0])],
                                  "msg_partition int, msg_offset bigint, msg_time timestamp, value string")
    bad = M.quarantine_records({"retry": topic}, keep=("msg_partition",))
    for _ in range(2):
        rows = {r.msg_offset + 10 * r.msg_partition: r for r in PL.replay_quarantine(bad, str(tmp_path)).collect()}
    assert {k: (r.recovered, r.question_id) for k, r in rows.items()} == {
        0: (True, "7"), 1: (False, None), 2: (False, None), 3: (False, None), 10: (True, "7")}
    published = spark.read.parquet(f"{tmp_path}/retry").collect()
    assert sorted((r.msg_partition, r.msg_offset, json.loads(r.value)["retry_count"]) for r in published) == [
        (0, 0, 2), (1, 0, 2)]
    assert PL.read_snapshot(spark, f"{tmp_path}/quarantine").count() == 3


def test_replay_covers_the_quarantine(spark, sf0001):
    replayed = jobs.replay_quarantine(spark, sf0001)
    assert replayed.count() == jobs.quarantine_records(spark, sf0001).count()
    assert replayed.filter("recovered AND value IS NULL OR NOT recovered AND value IS NOT NULL").isEmpty()


class PairedTopic:
    """A source of its own kind: only ``read`` and ``read_stream`` are needed."""

    def __init__(self, path):
        self.files = TopicSource(path, batch_bytes=1)

    def read(self, spark):
        return self.files.read(spark)

    def read_stream(self, spark):
        return self.files.read_stream(spark)


def _response(question, answer, reference="a b c d"):
    return json.dumps({"question_id": question, "answer_llm": answer, "answer_ref": reference})


def test_newest_answer_where_offsets_repeat(spark, tmp_path):
    late = DAY.replace(hour=5)
    rows = [  # offset, partition, time, value
        (0, 0, late, _response("1", "a b c")), (0, 1, DAY, _response("1", "a b c d")),
        (1, 1, late, _response("2", "a b c")), (1, 2, late, _response("2", "a b c d")),
        (0, 2, late, _response("2", "b c d")), (1, 0, late, _response("", "a b c d")),
        (0, 3, late, _response("9", "x"))]
    for i, row in enumerate(rows):  # one file a record, so that each is a micro-batch
        spark.createDataFrame([row], TOPIC).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stored = spark.createDataFrame([("9", "q", "old", 0.7, DAY)], ANSWERS)
    for _ in range(2):
        table = PL.run_scored_answers(spark, PairedTopic(f"{tmp_path}/in"), stored, str(tmp_path))
        got = {r.question_id: (r.llm_answer, r.source_partition, r.source_offset) for r in table.collect()}
        assert got == {"1": ("a b c", 0, 0), "2": ("a b c d", 2, 1), "9": ("old", None, None)}
    batches = [p for p in (tmp_path / "scorer/checkpoint/commits").iterdir() if p.name.isdigit()]
    assert len(batches) >= len(rows)


def test_live_feed_publishes_open_draws_once(spark, sf0001, tmp_path):
    pending, accepted = (TopicSource.table(sf0001, f"{n}_topic") for n in ("pending", "accepted"))
    stored = read_table(spark, sf0001, "stored_answers")
    for _ in range(2):
        draws = LF.run_live_feed(spark, pending, accepted, stored, str(tmp_path))
    want = sorted(r.msg_offset for r in draws.filter("NOT skipped").collect())
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{tmp_path}/requests").collect()) == want
    assert want and draws.filter("skipped").count()
