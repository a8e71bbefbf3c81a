"""A request that waits for its model doesn't hold up others."""

from __future__ import annotations

import json
import os
import sys
import time
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import functions as F

from rougegate.schemas import TOPIC
from rougegate.sources.topics import TopicSource, publish_batch
from rougegate.streaming import services as SV
from rougegate.streaming.patient import patient_generator


class BusyModel:
    """Made up for the test: refuses one question always, and one until it has left a file."""

    def __call__(self, prompt, max_tokens):
        if prompt == "never":
            raise ValueError("broken")
        if prompt.startswith("/") and not os.path.exists(prompt):
            open(prompt, "w").close()
            raise ValueError("Quota exceeded")
        return f" {prompt}! "


def test_others_go_on_while_one_waits(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    later = f"{tmp_path}/asked"
    questions = [later, "never", "now", "", "soon"]
    rows = [(i, 0, datetime(2026, 3, 2), json.dumps({"question_id": "1", "question_text": q}))
            for i, q in enumerate(questions)]
    publish_batch(spark.createDataFrame(rows, TOPIC), f"{tmp_path}/topic")
    folders = SV.JobFolders(str(tmp_path), "worker")
    model = patient_generator(BusyModel, max_calls=3, quota_wait_ms=5_000, backoff_ms=lambda k: 100)
    stream = TopicSource.folder(f"{tmp_path}/topic").read_stream(spark).withColumn("requeued", F.lit(False))
    query = (SV.worker_log_stream(stream, model).writeStream.format("parquet").partitionBy("kind")
             .option("checkpointLocation", folders.checkpoint).start(folders.log))
    found, end = {}, time.time() + 200
    try:
        while len(found) < 5 and time.time() < end and query.isActive:
            time.sleep(1)
            if query.recentProgress:
                log = SV.read_log(spark, folders.log, SV.WORKER_LOG_SCHEMA)
                found = {r.source_offset: r for r in log.collect()}
    finally:
        query.stop()
    assert max(found[i].msg_time for i in (2, 3, 4)) < found[0].msg_time
    assert {k: (r.kind, r.answer_llm, r.llm_retries) for k, r in found.items()} == {
        0: ("response", f"{later}!", 1), 1: ("failed", None, None), 2: ("response", "now!", 0),
        3: ("invalid", None, None), 4: ("response", "soon!", 0)}
    assert found[0].llm_latency_ms >= 5_000 > found[2].llm_latency_ms and found[1].calls == 3
