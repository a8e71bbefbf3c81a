"""Topics whose records have keys, kept in a folder or by a Kafka broker.

A record has the columns of :data:`KEYED`.  ``source_offset`` is where it was
in the topic that it was copied from.  Both kinds of topic have ``read`` and
``append``, so :func:`publish_rest` and its callers work with either.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate.sources.live_table import read_if_there

KEYED = ("msg_partition int, msg_offset bigint, msg_time timestamp, msg_key string, value string, "
         "source_offset bigint")
COLUMNS = [column.split()[0] for column in KEYED.split(", ")]


class KeyedTopic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame: ...

    def append(self, records: DataFrame) -> None: ...


@dataclass(frozen=True)
class KeyedFolder:
    """A topic in a folder of Parquet files; an append adds all its records or none."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_if_there(spark, self.path, KEYED)

    def append(self, records: DataFrame) -> None:
        records.select(*COLUMNS).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KeyedKafkaTopic:
    """A Kafka topic; needs the Kafka connector on the classpath.

    The broker numbers the records of a partition as they arrive, so one task
    sends each partition, in order.
    """

    servers: str
    topic: str

    def read(self, spark: SparkSession) -> DataFrame:
        rows = (spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.topic).option("includeHeaders", "true").load())
        source = F.filter("headers", lambda h: h["key"] == "source_offset")[0]["value"]
        return rows.select(
            F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"), F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            source.cast("string").cast("bigint").alias("source_offset"))

    def append(self, records: DataFrame) -> None:
        source = F.struct(F.lit("source_offset").alias("key"),
                          F.col("source_offset").cast("string").cast("binary").alias("value"))
        (records.repartition("msg_partition").sortWithinPartitions("msg_partition", "msg_offset")
         .select(F.col("msg_partition").alias("partition"), F.col("msg_key").alias("key"), "value",
                 F.array(source).alias("headers"))
         .write.format("kafka").option("kafka.bootstrap.servers", self.servers)
         .option("topic", self.topic).option("includeHeaders", "true").save())


def publish_rest(records: DataFrame, topic: KeyedTopic) -> None:
    """Appends the records after the last one that each partition of the topic has.

    Repeated with the same records, or after a failure, it publishes nothing
    twice and leaves nothing out.  One writer at a time.
    """
    last = topic.read(records.sparkSession).groupBy("msg_partition").agg(F.max("msg_offset").alias("_last"))
    rest = records.join(F.broadcast(last), "msg_partition", "left")  # one row a partition of the topic
    topic.append(rest.filter("_last IS NULL OR msg_offset > _last").drop("_last"))
