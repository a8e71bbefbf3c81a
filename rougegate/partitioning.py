"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch over the cluster's cores before CPU-heavy row work.

    A few large files (or one small one) can arrive as fewer partitions than
    there are cores; JSON decoding and the LCS step are CPU-bound, so such an
    input is round-robin repartitioned.  An input that is already split at
    least as finely as the cluster has cores (every large input) passes
    through without a shuffle.  Streams are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
