"""Dealing a topic out to partitions by question, so that several workers share it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rougegate.functions.json_fields import JsonRecord, drop_parsed, parse_record
from rougegate.operators.corpus import dense_ids
from rougegate.partitioning import spread
from rougegate.sources.keyed_topics import KeyedTopic, publish_rest

R = JsonRecord()


def with_key(topic: DataFrame) -> DataFrame:
    """Adds ``msg_key``: the question id of the message, or '' if it has none or can't be read."""
    parsed = parse_record(spread(topic), ["question_id"])
    key = (f"CASE WHEN _decode_error IS NULL AND {R.truthy_id('question_id')} "
           f"THEN {R.id_text('question_id')} ELSE '' END AS msg_key")
    return parsed.selectExpr(*drop_parsed(parsed, ["question_id"]), key)


def deal_by_question(topic: DataFrame, partitions: int = 8) -> DataFrame:
    """The records with the partition of their question and new offsets from 0, in the old order.

    The offsets are counted over all tasks, so a partition with most of the
    records is no single task's work.
    """
    dealt = with_key(topic).withColumnRenamed("msg_offset", "source_offset").withColumn(
        "old_partition", F.col("msg_partition")).withColumn(
        "msg_partition", (F.crc32(F.col("msg_key").cast("binary")) % partitions).cast("int"))
    rows = dense_ids(dealt, ["msg_partition", "source_offset", "old_partition"])
    first = rows.groupBy("msg_partition").agg(F.min("_row").alias("_first"))  # one row a partition
    return rows.join(F.broadcast(first), "msg_partition").withColumn(
        "msg_offset", F.col("_row") - F.col("_first")).drop("_row", "_first", "old_partition")


def split_topic(topic: DataFrame, target: KeyedTopic, partitions: int = 8) -> DataFrame:
    """Publishes a topic's records to ``target``, dealt out by question; returns what a reader gets."""
    publish_rest(deal_by_question(topic, partitions), target)
    return target.read(topic.sparkSession)
