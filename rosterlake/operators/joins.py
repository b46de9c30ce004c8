"""Broadcast and skew-aware joins for inputs of very different sizes or with hot keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
ALWAYS_BROADCAST_BYTES = 256 * 1024

_FILTERING_JOINS = ("left_semi", "left_anti")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    return max(threshold, ALWAYS_BROADCAST_BYTES)


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        element_size_sql = _value_size_sql("element", data_type.elementType)
        return f"coalesce(aggregate({value_sql}, 24L, (total, element) -> total + {element_size_sql}), 8L)"
    if isinstance(data_type, StructType):
        return _row_size_sql(data_type, f"{value_sql}.")
    return "8L"


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    return " + ".join(
        ["8L", *(_value_size_sql(f"{prefix}`{f.name}`", f.dataType) for f in schema)]
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold, using its measured size, not an estimate."""
    size_bytes = df.selectExpr(f"coalesce(sum({_row_size_sql(df.schema)}), 0)").first()[
        0
    ]
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def prefilter_by_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a subset of ``target_df`` that includes every row matching ``batch_df`` on ``keys``.

    The batch's range of the first key is pushed down to the Parquet scan, so recent keys read only
    recent files. If the batch's keys can be broadcast, a semi join keeps only the matching rows, so
    joining a small batch never shuffles a large table.
    """
    min_key, max_key = (
        batch_df.agg(agg_func(keys[0])).scalar() for agg_func in (F.min, F.max)
    )
    in_range_df = target_df.filter(col(keys[0]).between(min_key, max_key))
    batch_keys_df = batch_df.select(*keys)
    if not fits_broadcast(batch_keys_df):
        return in_range_df
    return in_range_df.join(broadcast(batch_keys_df), list(keys), "left_semi")


def _find_skewed_values(df: DataFrame, column: Column) -> list[int]:
    """Return the values whose row count exceeds half of an average shuffle partition.

    The result is bounded by twice the number of shuffle partitions, whatever the size of ``df``.
    """
    max_skewed_values = 2 * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = df.groupBy(column.alias("value")).count()
    skewed_df = counts_df.filter(
        col("count") * max_skewed_values > counts_df.agg(F.sum("count")).scalar()
    )
    return [row.value for row in skewed_df.take(max_skewed_values)]


class SkewAwareLookup:
    """A lookup table for joining to large, possibly skewed DataFrames on ``keys``.

    The constructor measures the table, and a small table is broadcast. Otherwise each join first
    counts the large side's keys. Rows with hot keys are joined to a broadcast of just the matching
    lookup rows, and only the remaining rows are shuffled. AQE skew join handling cannot do this
    when the lookup table comes directly from an aggregation.

    The lookup table is evaluated more than once, as is the other side when the table is too large
    to broadcast, so they should be cheap to compute, cached or materialized. Lookup keys must be
    unique, except in semi and anti joins.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self._table = lookup_df
        self._keys = list(keys)
        self._is_small = fits_broadcast(lookup_df)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, semi or anti join."""
        keys, lookup_df = self._keys, self._table
        if self._is_small:
            return df.join(broadcast(lookup_df), keys, how)

        if how in _FILTERING_JOINS:
            lookup_df = lookup_df.select(keys).distinct()
        key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
        hot_key_hashes = _find_skewed_values(df, key_hash)
        if not hot_key_hashes:
            return df.join(lookup_df, keys, how)
        is_hot_key = key_hash.isin(hot_key_hashes)
        hot_joined_df = df.filter(is_hot_key).join(
            broadcast(lookup_df.filter(is_hot_key)), keys, how
        )
        return hot_joined_df.unionByName(
            df.filter(~is_hot_key).join(lookup_df, keys, how)
        )
