"""Looking back within a key: what came before each row, even for a hot key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rougegate.session import ensure_checkpoint_dir


def greatest_earlier(rows: DataFrame, key: str, order: list[str], value: str,
                     parts: int | None = None) -> DataFrame:
    """Adds ``earlier``: the greatest ``value`` among the key's rows that come before.

    ``order`` must tell all rows of a key apart.  Null values are passed over.

    Rows are split into ranges of ``(key, order)``, so a key that holds a large
    share of them spans several tasks.  Each task looks back within its range.
    Only a range's first and last key can go on in another range; what they
    carry over is at most two rows a range, which is small enough to broadcast.
    ``parts`` sets the number of ranges.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    by = [key, *order]
    ranged = (rows.repartitionByRange(parts, *by) if parts else rows.repartitionByRange(*by))
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    within = W.partitionBy("_range", key).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    ends = (ranged.groupBy("_range").agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
            .select("_range", F.explode(F.array_distinct(F.array("_low", "_high"))).alias(key)))
    before = W.partitionBy(key).orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    carried = (ranged.join(F.broadcast(ends), ["_range", key])
               .groupBy("_range", key).agg(F.max(value).alias("_most"))
               .select("_range", key, F.max("_most").over(before).alias("_carried")))
    return (ranged.withColumn("_within", F.max(value).over(within))
            .join(F.broadcast(carried), ["_range", key], "left")
            .select(*rows.columns, F.greatest("_within", "_carried").alias("earlier")))
