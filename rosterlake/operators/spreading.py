"""Repartitioning to parallelize expensive per-row work, such as parsing or tokenising."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def _has_enough_parallelism(df: DataFrame, min_cores: float) -> bool:
    """Check whether the partitions are balanced enough to keep more than ``min_cores`` busy."""
    partition_ids = df.select(spark_partition_id().alias("split"))
    if partition_ids.rdd.getNumPartitions() <= min_cores:
        return False
    total_rows, max_partition_rows = (
        partition_ids.groupBy("split")
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    return total_rows is None or total_rows > max_partition_rows * min_cores


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by its unique ``keys`` if it would leave at least half the cores idle.

    Text compresses so well that one input split can hold gigabytes of it, and rows that pass a
    filter are often clustered. The check reads no text columns, and a scan that already has enough
    parallelism, as any large one does, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _has_enough_parallelism(df, num_cores / 2)
        else df.repartition(num_cores, *keys)
    )
