"""Reading the stored tables and topic tables from a folder of parquet files.

A folder holds one ``<name>.parquet`` per table.  Callers pass the folder;
the library names no location of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Short topic names and the tables that hold them.
TOPIC_TABLES = {
    "pending": "pending_topic",
    "response": "response_topic",
    "accepted": "accepted_topic",
    "retry": "retry_topic",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_topics(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {short: read_table(spark, base_dir, table) for short, table in TOPIC_TABLES.items()}
