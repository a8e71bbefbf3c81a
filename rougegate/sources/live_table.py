"""Keyed tables that follow a stream of updates in small steps.

Rows are dealt out to parts by a hash of their key.  Each batch of updates
reads and writes only the parts that it touches::

    data/attempt=<name>/part=<n>/   rows, never changed once written
    changes/attempt=<name>/         what the attempt changed, for readers of changes
    versions/version=<n>/           one small file: which attempt holds each part

The file of a version is written last.  It appears all at once, so readers see
the table before or after a batch and nothing in between.  What a lost attempt
left behind belongs to no version and is never read.  A version also names the
batch that it holds, so a batch that is repeated changes nothing.

One writer at a time; any number of readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "part int, attempt string, source string, batch bigint, version bigint"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder, or no rows if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class LiveTable:
    """A table under ``path`` with one row for each ``key``.

    ``parts`` is fixed when the table is made; take as many as make a part's
    rows a good size for a task.
    """

    spark: SparkSession
    path: str
    key: str
    parts: int = 16
    _held: dict[int, str] = field(default_factory=dict)
    _batches: dict[str, int] = field(default_factory=dict)
    _version: int = -1

    def refresh(self) -> "LiveTable":
        """Looks up the newest version; a writer does so once, when it starts."""
        versions = read_if_there(self.spark, f"{self.path}/versions", VERSION)
        newest = versions.agg(F.max("version")).first()[0]
        if newest is not None and newest != self._version:
            rows = versions.filter(F.col("version") == newest).collect()  # one row a part or source
            self._held = {r.part: r.attempt for r in rows if r.part is not None}
            self._batches = {r.source: r.batch for r in rows if r.source is not None}
            self._version = newest
        return self

    def exists(self) -> bool:
        return self._version >= 0 or self.refresh()._version >= 0

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The rows of the version that this object knows, or of some of its parts."""
        folders = [f"{self.path}/data/attempt={attempt}/part={part}"
                   for part, attempt in self._held.items() if parts is None or part in parts]
        # an attempt that leaves a part without rows writes no folder for it
        return self.spark.read.parquet(*folders) if folders else self._empty()

    def _empty(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/schema")

    def create(self, rows: DataFrame) -> None:
        """Makes the table from its first rows, unless it is there."""
        if not self.exists():
            rows.limit(0).write.mode("append").parquet(f"{self.path}/schema")
            attempt = self._write(rows)
            written = self.spark.read.schema("part int").parquet(f"{self.path}/data/attempt={attempt}")
            self._commit(attempt, [r.part for r in written.distinct().collect()], "", 0)

    def _write(self, rows: DataFrame) -> str:
        attempt = uuid.uuid4().hex
        (rows.withColumn("part", self._part()).repartition("part").write.partitionBy("part")
         .parquet(f"{self.path}/data/attempt={attempt}"))
        return attempt

    def _commit(self, attempt: str, parts: list[int], source: str, batch: int) -> None:
        held = {**self._held, **dict.fromkeys(parts, attempt)}
        batches = {**self._batches, source: batch}
        rows = [(part, holder, None, None) for part, holder in held.items()]
        rows += [(None, attempt if s == source else None, s, b) for s, b in batches.items()]
        schema = VERSION.removesuffix(", version bigint")
        (self.spark.createDataFrame(rows, schema).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions/version={self._version + 1}"))
        self._held, self._batches, self._version = held, batches, self._version + 1

    def apply(self, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], source: str,
              batch: int, changes: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Merges a batch of updates into the parts of their keys.

        ``merge`` gets the rows of these parts and the updates, and returns the
        new rows, with every key of both.  ``batch`` numbers rise for each ``source``; one that was merged
        before is passed over.  ``changes`` gets the old and the new rows; what it
        returns can be read with :meth:`read_changes`.
        """
        if not self.exists():
            raise ValueError(f"no table at {self.path}")
        if batch <= self._batches.get(source, -1):
            return
        updates = updates.persist()
        try:
            touched = [r.part for r in updates.select(self._part().alias("part")).distinct().collect()]
            if not touched:
                return
            before = self.read(touched)
            attempt = self._write(merge(before, updates))
            if changes:
                after = self.spark.read.parquet(f"{self.path}/data/attempt={attempt}").drop("part")
                changes(before, after).write.parquet(f"{self.path}/changes/attempt={attempt}")
            self._commit(attempt, touched, source, batch)
        finally:
            updates.unpersist()

    def read_changes(self, schema: str) -> DataFrame:
        """What all batches changed, with the ``source`` and ``batch`` of each change."""
        versions = read_if_there(self.spark, f"{self.path}/versions", VERSION)
        done = versions.filter("part IS NULL AND attempt IS NOT NULL").select("attempt", "source", "batch")
        rows = read_if_there(self.spark, f"{self.path}/changes", f"{schema}, attempt string")
        return rows.join(done, "attempt").drop("attempt")

    def follow(self, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], source: str,
               checkpoint: str, available_now: bool = True):
        """Starts a query that merges each micro-batch of a stream into the table."""
        writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, number: self.apply(batch, merge, source, number))
        trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
        return writer.trigger(**trigger).start()
