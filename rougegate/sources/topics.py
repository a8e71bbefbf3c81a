"""File-backed topics and the logs the continuous jobs write.

A *topic* is a set of records ``(msg_partition, msg_offset, msg_time, value)``
in Parquet.  It is either one file of a table folder (``TopicSource.table``)
or a folder written by a job (``TopicSource.folder``).  Jobs publish through
Structured Streaming's file sink, whose commit log (``_spark_metadata``)
makes every micro-batch land exactly once: a restarted or replayed batch adds
nothing, and readers of the folder (batch or streaming) see only committed
files.  Nothing is ever deleted or overwritten.

Kafka is the production transport: :class:`KafkaTopic` gives a Kafka topic the
same columns (it needs the Kafka connector on the classpath).  The continuous
jobs take any object with ``read`` and ``read_stream`` as a source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate.schemas import TOPIC

TOPIC_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "value"]
#: Bytes of files in a micro-batch for each core, unless a source says otherwise.
BATCH_BYTES_A_CORE = 128 << 20


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's records are.

    ``folder_path`` is a folder, optionally narrowed to one file name
    (``file_glob``) or, for a job log that holds several record kinds, to the
    rows matching ``where`` over the log's ``extra_schema`` columns.  A stream
    reads about ``batch_bytes`` at a time, however much the topic holds.
    """

    folder_path: str
    file_glob: str | None = None
    where: str | None = None
    extra_schema: str | None = None
    batch_bytes: int | None = None

    @staticmethod
    def table(base_dir: str, table_name: str) -> "TopicSource":
        return TopicSource(base_dir.rstrip("/"), f"{table_name}.parquet")

    @staticmethod
    def folder(path: str) -> "TopicSource":
        return TopicSource(path.rstrip("/"))

    @staticmethod
    def log(path: str, partition_col: str, value: str) -> "TopicSource":
        """The records of one kind in a job log partitioned by ``partition_col``."""
        return TopicSource(path.rstrip("/"), where=f"{partition_col} = '{value}'",
                           extra_schema=f"{partition_col} string")

    def _schema(self) -> str:
        base = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TOPIC.fields)
        return f"{base}, {self.extra_schema}" if self.extra_schema else base

    def _reader(self, reader):
        reader = reader.schema(self._schema())
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        return reader

    def _finish(self, df: DataFrame) -> DataFrame:
        if self.where:
            df = df.filter(self.where)
        return df.select(*TOPIC_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._finish(self._reader(spark.read).parquet(self.folder_path))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        size = self.batch_bytes or BATCH_BYTES_A_CORE * spark.sparkContext.defaultParallelism
        reader = self._reader(spark.readStream).option("maxBytesPerTrigger", size)
        return self._finish(reader.parquet(self.folder_path))


def table_topic(spark: SparkSession, base_dir: str, table_name: str) -> TopicSource:
    """The topic stored as ``<base_dir>/<table_name>.parquet``, a file or a folder."""
    name = f"{table_name}.parquet"
    path = f"{base_dir.rstrip('/')}/{name}"
    files = spark.read.schema(TOPIC).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return TopicSource.table(base_dir, table_name)
    return TopicSource.folder(path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the columns of all topics (values as UTF-8 text).

    ``batch_records`` bounds a micro-batch.  ``min_partitions`` splits large
    offset ranges of few Kafka partitions into more tasks, without a shuffle.
    """

    servers: str
    topic: str
    batch_records: int = 10_000_000
    min_partitions: int | None = None

    def _load(self, reader) -> DataFrame:
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
                  .option("subscribe", self.topic).option("startingOffsets", "earliest"))
        if self.min_partitions:
            reader = reader.option("minPartitions", self.min_partitions)
        return reader.load().select(
            F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"), F.col("value").cast("string").alias("value"))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream.option("maxOffsetsPerTrigger", self.batch_records))


def write_kafka_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream's ``value`` column to a Kafka topic (unkeyed, UTF-8).

    Spark's Kafka sink is at-least-once; consumers must tolerate redelivery.
    Needs the Kafka connector on the classpath.
    """
    return (stream.selectExpr("CAST(value AS STRING) AS value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


# -- start positions ----------------------------------------------------------

def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def resolve_start(spark: SparkSession, source: TopicSource, start, state_dir: str
                  ) -> dict[int, int] | None:
    """Turn a start setting into per-partition first offsets (None = earliest).

    ``start`` is ``'earliest'``, ``'latest'``, an offset for every partition,
    or a ``{partition: offset}`` map.  ``'latest'`` is fixed the first time a
    consumer starts (the next offset of each partition) and stored next to
    the consumer's checkpoint, so a restart resumes from the same position.
    """
    if start is None or start == "earliest":
        return None
    if isinstance(start, int):
        return {-1: start}
    if isinstance(start, dict):
        return {int(k): int(v) for k, v in start.items()}
    if start != "latest":
        raise ValueError(f"unknown start {start!r}")
    marker = f"{state_dir.rstrip('/')}/start_offsets"
    read = spark.read.schema("msg_partition int, next bigint")
    try:
        saved = read.json(marker).collect()  # no rows: the topic was empty at first start
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        starts = source.read(spark).groupBy("msg_partition").agg(
            (F.max("msg_offset") + 1).alias("next"))
        starts.write.mode("errorifexists").json(marker)
        saved = read.json(marker).collect()
    return {r["msg_partition"]: r["next"] for r in saved}


def start_filter(starts: dict[int, int] | None) -> Column:
    """Keep records at or after the start of their partition.

    Key ``-1`` applies to every partition; a partition missing from the map
    starts at its earliest record.
    """
    if not starts:
        return F.lit(True)
    if -1 in starts:
        return F.col("msg_offset") >= F.lit(starts[-1])
    m = F.create_map(*[x for p, o in starts.items() for x in (F.lit(p), F.lit(o))])
    first = m[F.col("msg_partition")]
    return first.isNull() | (F.col("msg_offset") >= first)


# -- writing ------------------------------------------------------------------

def write_log(stream: DataFrame, path: str, checkpoint: str,
              partition_by: list[str] | None = None, available_now: bool = True,
              query_name: str | None = None):
    """Start an exactly-once file-sink query appending ``stream`` to ``path``."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(path)


def make_folder(spark: SparkSession, path: str, schema: str) -> None:
    """Create a job log folder, holding no rows, so a stream can watch it before
    the job first writes.  The job's file sink later adds its commit log, and
    readers then see only committed files."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def publish_batch(records: DataFrame, path: str) -> None:
    """Append topic records written by a batch job; Spark's commit protocol
    makes the write all-or-nothing."""
    records.select(*TOPIC_COLUMNS).write.mode("append").parquet(path)


def publish_once(records: DataFrame, path: str) -> None:
    """Append those records whose partition and offset the topic folder lacks.

    A run that is repeated, or goes on after a failure, publishes nothing twice.
    One writer at a time.
    """
    spark = records.sparkSession
    try:
        there = spark.read.schema(TOPIC).parquet(path).select("msg_partition", "msg_offset")
    except AnalysisException as error:
        if not _is_missing(error):
            raise
    else:
        first, last = records.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        there = there.filter(F.col("msg_offset").between(first, last))  # passes over older files
        records = records.join(there, ["msg_partition", "msg_offset"], "left_anti")
    publish_batch(records, path)


def next_offset(spark: SparkSession, path: str) -> int:
    """The next free offset of a job-written topic folder (0 if it has no records)."""
    try:
        row = spark.read.schema(TOPIC).parquet(path).agg(F.max("msg_offset")).first()
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return 0
    return 0 if row[0] is None else int(row[0]) + 1
