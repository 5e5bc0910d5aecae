"""Partition counts derived from the data size, not from a fixed setting."""

from __future__ import annotations

from pyspark.sql import DataFrame

TARGET_FILE_BYTES = 256 * 1024 * 1024
_UNKNOWN = 2**62  # Catalyst reports an unknown size as Long.MaxValue


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (from file sizes and the plan); None if unknown."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    size = int(str(stats.sizeInBytes()))
    return None if size >= _UNKNOWN else size


def partitions_for(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES, minimum: int = 1) -> int:
    """Enough partitions that each holds about ``target_bytes`` of ``df``.

    Never fewer than the cluster's default parallelism, so every core takes
    part; falls back to ``spark.sql.shuffle.partitions`` when the size is
    unknown.
    """
    spark = df.sparkSession
    size = estimated_bytes(df)
    if size is None:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        n = -(-size // target_bytes)
    return max(minimum, spark.sparkContext.defaultParallelism, n)
