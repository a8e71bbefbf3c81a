"""Tables that follow updates in batches: equal to one merge, safe after a crash."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rougegate import jobs
from rougegate.catalog import read_table
from rougegate.operators import tables as TB
from rougegate.sources.live_table import LiveTable

COLUMNS = ["question_id", "question_text", "llm_answer", "score", "created_at"]


def rows(df, columns=COLUMNS):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_batches_in_any_order_equal_one_merge(spark, sf0001, tmp_path):
    stored = read_table(spark, sf0001, "stored_answers")
    updates = TB.accepted_updates(read_table(spark, sf0001, "accepted_topic")).checkpoint()
    want = rows(TB.upsert_answers(stored, updates, time_col="msg_time"))
    empty_place = F.struct(F.lit(None).cast("timestamp").alias("msg_time"),
                           F.lit(None).cast("int").alias("msg_partition"), "msg_offset")
    placed = updates.withColumn("last", empty_place).withColumn("at", F.col("msg_time"))
    table = LiveTable(spark, f"{tmp_path}/answers", "question_id", 4)
    table.create(TB.keyed_rows(stored))
    for number, rest in enumerate((2, 0, 1)):
        batch = placed.filter(F.col("msg_offset") % 3 == rest)
        table.apply(batch, TB.merge_newer_answers, "topic", number)
        table.apply(batch.limit(1).withColumn("answer_llm", F.lit("again")), TB.merge_newer_answers, "topic", number)
    assert rows(table.read()) == want
    assert rows(LiveTable(spark, f"{tmp_path}/answers", "question_id", 4).refresh().read()) == want


def _set(old, new):
    return old.join(new.select("k"), "k", "left_anti").unionByName(new)


def test_only_touched_parts_are_written_and_a_lost_attempt_is_not_read(spark, tmp_path):
    path = f"{tmp_path}/table"
    table = LiveTable(spark, path, "k", 8)
    table.create(spark.range(100).select(F.col("id").alias("k"), F.lit(0).alias("v")))
    before = dict(table._held)
    one = spark.createDataFrame([(7, 1)], "k long, v int")

    def stop(*_):
        raise RuntimeError("lost in mid-batch")

    with pytest.raises(RuntimeError):  # new rows are written, but no version
        table.apply(one, _set, "s", 0, changes=stop)
    again = LiveTable(spark, path, "k", 8).refresh()
    assert again._held == before and again.read().filter("v = 1").isEmpty()
    again.apply(one, _set, "s", 0)
    assert sum(again._held[p] != before[p] for p in before) == 1
    assert again.read().count() == 100 and again.read().filter("v = 1").count() == 1


def test_batch_appends_survive_a_crash(spark, tmp_path):
    folder = f"{tmp_path}/history"
    new = spark.createDataFrame([(1,), (1,), (2,)], "a int")
    new.limit(2).write.parquet(f"{folder}/rows/attempt=lost")  # left behind without a record
    assert TB.append_batch(new, folder, "first").count() == 3
    assert TB.append_batch(new, folder, "first").count() == 3
    assert TB.append_batch(new, folder, "second").count() == 6


def test_changes_lead_from_the_stored_table_to_the_merged_one(spark, sf0001):
    feed = jobs.answers_change_feed(spark, sf0001).collect()
    assert len({(r.delivery_date, r.question_id) for r in feed}) == len(feed)
    table = {r.question_id: (r.llm_answer, r.score) for r in read_table(spark, sf0001, "stored_answers").collect()}
    for r in sorted(feed, key=lambda r: r.delivery_date):
        assert (r.change == "insert") == (r.question_id not in table)
        assert table.get(r.question_id, (None, None)) == (r.old_answer, r.old_score)
        assert r.change == "insert" or (r.old_answer, r.old_score) != (r.new_answer, r.new_score)
        table[r.question_id] = r.new_answer, r.new_score
    merged = jobs.upsert_answers(spark, sf0001).collect()
    assert table == {r.question_id: (r.llm_answer, r.score) for r in merged}


def test_same_offsets_in_two_partitions_stay_two_requests(spark, tmp_path):
    """Made-up requests and answers; one question is answered at once, one after a retry."""
    import json

    from rougegate.operators import generation as G
    from rougegate.schemas import TOPIC
    from rougegate.sources.topics import TopicSource, publish_batch
    from rougegate.streaming import pipelines as PL
    requests = [(0, p, datetime(2026, 3, 2), json.dumps(
        {"question_id": str(p), "question_text": "q", "answer_ref": "one two three"})) for p in (0, 1)]
    publish_batch(spark.createDataFrame(requests, TOPIC), f"{tmp_path}/topic")
    replies = spark.createDataFrame(
        [("0", 0, "one two three"), ("1", 0, "other"), ("1", 1, "one two three")],
        "question_id string, retry_count int, reply_text string").selectExpr(
        "*", "1 AS call_no", "'ok' AS outcome", "CAST(NULL AS STRING) AS error_message", "1L AS latency_ms")
    found = PL.run_linked_loop(spark, TopicSource.folder(f"{tmp_path}/topic"), G.recorded_outcomes(replies),
                               f"{tmp_path}/work")
    assert sorted((r.source_partition, r.source_offset, r.outcome, r.generations) for r in found.collect()) == [
        (0, 0, "accepted", 1), (1, 0, "accepted", 2)]
