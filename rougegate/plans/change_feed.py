"""Deliveries of accepted answers, and what each of them changes.

Messages arrive day by day.  Each delivery is merged into the answers table and
adds its changes to a feed, for consumers that follow the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rougegate.operators import tables as TB
from rougegate.sources.live_table import LiveTable

DAY_S = 86_400


def deliver_daily(updates: DataFrame, stored_answers: DataFrame, folder: str, parts: int = 16) -> DataFrame:
    """Merge accepted answers by UTC day, oldest first; returns the change feed.

    ``updates`` are valid accepted answers with ``msg_offset`` and ``msg_time``.
    The table is kept under ``<folder>/answers``.  A day that was delivered
    before adds nothing, so a run can be repeated after a failure, or with more
    days.  An answer with a higher offset stays, whichever day brought it.
    """
    spark = updates.sparkSession
    place = F.struct(F.lit(None).cast("timestamp").alias("msg_time"),
                     F.lit(None).cast("int").alias("msg_partition"), "msg_offset")
    day = F.floor(F.unix_seconds("msg_time") / DAY_S)
    inbox = f"{folder}/inbox"
    (updates.withColumn("last", place).withColumn("at", F.col("msg_time")).withColumn("day", day)
     .repartition("day").write.mode("append").partitionBy("day").parquet(inbox))
    inbox_rows = spark.read.parquet(inbox)
    table = LiveTable(spark, f"{folder}/answers", "question_id", parts)
    table.create(TB.keyed_rows(stored_answers))
    for row in inbox_rows.select("day").distinct().orderBy("day").collect():  # one row a day
        table.apply(inbox_rows.filter(F.col("day") == row.day), TB.merge_newer_answers, "daily", row.day,
                    TB.answer_changes)
    return table.read_changes(TB.CHANGES).select(
        F.date_from_unix_date(F.col("batch").cast("int")).alias("delivery_date"), "question_id", "change",
        "old_answer", "new_answer", "old_score", "new_score")
