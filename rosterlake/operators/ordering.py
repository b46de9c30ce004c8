"""Skew-resistant ordering and ranking operations that never move a whole group into one task.

A plain window or a collected list would send each group to a single partition. Here the rows are
range-partitioned in sort order instead, each partition is processed independently, and the results
are combined. Range partitions are roughly equal in size regardless of group skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, zeroifnull

from rosterlake.model import union_all
from rosterlake.sources.scratch import materialize


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_row = expr(
        f"{agg_func}(struct({', '.join([*order_by, *other_columns])})) AS winner"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "winner.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Partial aggregation runs before the shuffle, so hot keys are safe. Spark sorts the rows by
    ``keys``, so list the most selective key first for best performance.
    """
    return _select_row_per_key(df, keys, order_by, "min")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. See ``first_per_key``."""
    return _select_row_per_key(df, keys, order_by, "max")


def sum_preceding_rows(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, giving 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return zeroifnull(F.sum(column).over(preceding_window))


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add ``_slice`` (partition id) and ``_row`` (consecutive per partition).

    The result is materialized because recomputing it could produce different partition boundaries.
    """
    partitioned_df = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _row"
    )
    return materialize(partitioned_df, "slices")


def with_group_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, a zero-based row index within each ``keys`` group, ordered by ``order_by``.

    The index is the row's offset from its group's first row in the partition, plus the group's row
    count in earlier partitions. Each join key covers at most one partition, which avoids join skew.
    """
    partitioned_df = _range_partition_and_sort(df, [*keys, *order_by])
    preceding_count = sum_preceding_rows(
        "size", Window.partitionBy(*keys).orderBy("_slice")
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(*keys, "_slice", (preceding_count - col("first_row")).alias("_shift"))
    )
    joined_df = partitioned_df.join(offsets, [*keys, "_slice"])
    return joined_df.selectExpr(*df.columns, "_row + _shift AS place")


def _compute_partition_offsets(
    partitioned_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Count the preceding rows (``_before``) for each measure, value and partition.

    Each output row holds the value in its measure's column; the other measure columns are null.
    """
    measure_window = Window.partitionBy("measure").orderBy("value", "_slice")
    value_exprs = (
        f"if(measure = '{name}', value, NULL) AS {name}" for name in measures
    )
    return (
        partitioned_df.unpivot("_slice", list(measures), "measure", "value")
        .groupBy("measure", "value", "_slice")
        .count()
        .withColumn("_before", sum_preceding_rows("count", measure_window))
        .selectExpr("_slice", "_before", *value_exprs)
    )


def with_global_row_numbers(
    df: DataFrame, measures: Mapping[str, str], ties: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based global row number per measure, ordered by the measure and then by ``ties``.

    Each measure is a SQL expression for a non-null, low-cardinality integer such as a count; negate
    it for descending order. ``ties`` must define a total order. The rows are sorted by ``ties``
    only once, regardless of the number of measures. Each partition then gets an offset row per
    measure value, holding the number of preceding rows, and numbering continues from that offset.
    """
    value_columns = {name: f"_{name}" for name in measures}
    measure_exprs = (
        f"bigint({measure}) AS {value_columns[name]}"
        for name, measure in measures.items()
    )
    partitioned_df = _range_partition_and_sort(df, ties).selectExpr("*", *measure_exprs)

    def global_row_number(column: str) -> Column:
        offset_first_window = Window.partitionBy(column, "_slice").orderBy(
            asc_nulls_first("_row")
        )
        return F.sum(expr("coalesce(_before, 1)")).over(offset_first_window)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        union_all(
            [
                partitioned_df,
                _compute_partition_offsets(
                    partitioned_df, list(value_columns.values())
                ),
            ]
        )
        .repartitionById(num_partitions, "_slice")
        .withColumns(
            {name: global_row_number(column) for name, column in value_columns.items()}
        )
        .filter("_row IS NOT NULL")
        .select(*df.columns, *measures)
    )
