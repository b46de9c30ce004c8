"""Kit size aggregations by tier and category: heatmap, subtotals and outliers.

``kits_df`` is the output of ``views.compute_kit_sizes``. A *cell* is a (tier, category) pair.
``weight_sql`` is a SQL expression for the number of entities that a row of ``kits_df`` represents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    first,
    lit,
    row_number,
    sort_array,
    when,
)

from rosterlake.functions.aggregates import sums
from rosterlake.functions.collation import folded
from rosterlake.functions.numbers import exact_ratio_sql
from rosterlake.model import FULL_KIT_SIZE
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.labels import filter_fully_labelled, canonicalize_labels
from rosterlake.operators.ordering import sum_preceding_rows
from rosterlake.sources.scratch import materialize


def _aggregate_by_spelling(kits_df: DataFrame, weight_sql: str = "1") -> DataFrame:
    """Compute additive totals per raw (tier, category) pair, then canonicalize the labels."""
    is_full = f"power_count = {FULL_KIT_SIZE} AND gadget_count = {FULL_KIT_SIZE}"
    totals_df = kits_df.groupBy("tier", "category").agg(
        expr(f"sum({weight_sql}) AS entity_count"),
        expr(f"sum(if({is_full}, {weight_sql}, 0)) AS full_both"),
        expr(f"sum(if(total_abilities = 0, {weight_sql}, 0)) AS empty_kits"),
        expr(f"sum(power_count * {weight_sql}) AS powers"),
        expr(f"sum(gadget_count * {weight_sql}) AS gadgets"),
        expr(f"sum(total_abilities * {weight_sql}) AS abilities"),
    )
    return canonicalize_labels(totals_df, "tier", "category")


def compute_cell_totals(kits_df: DataFrame, weight_sql: str = "1") -> DataFrame:
    """Return the ``entity_count`` and total ``abilities`` of each non-empty cell."""
    return (
        filter_fully_labelled(_aggregate_by_spelling(kits_df, weight_sql))
        .groupBy("tier", "category")
        .agg(*sums(["entity_count", "abilities"]))
    )


def compute_average_abilities(kits_df: DataFrame, weight_sql: str = "1") -> DataFrame:
    """Return the mean kit size of each non-empty cell, rounded half up to four decimals."""
    mean_sql = exact_ratio_sql("abilities", "entity_count", places=4)
    return compute_cell_totals(kits_df, weight_sql).selectExpr(
        "tier", "category", f"{mean_sql} AS avg_abilities"
    )


def build_heatmap_cells(averages_df: DataFrame) -> DataFrame:
    """Densify the output of ``compute_average_abilities``: one row per cell, null for empty cells.

    ``row_no`` and ``column_no`` are the 1-based positions of tier and category in bytewise order.
    """
    categories = sort_array(collect_set("category").over(Window.partitionBy()))
    tiers_df = (
        averages_df.withColumn("header", categories)
        .groupBy("tier")
        .agg(
            first("header").alias("header"),
            expr(
                "map_from_entries(collect_list(struct(category, avg_abilities))) AS filled"
            ),
        )
        .withColumn("row_no", row_number().over(Window.orderBy("tier")))
    )
    return tiers_df.selectExpr(
        "*", "posexplode(header) AS (column_index, category)"
    ).selectExpr(
        "tier",
        "category",
        "bigint(row_no) AS row_no",
        "bigint(column_index + 1) AS column_no",
        "try_element_at(filled, category) AS avg_abilities",
    )


def heatmap(averages_df: DataFrame) -> DataFrame:
    """Pivot the averages to one row per tier and one ``category_<label>`` column per category.

    The prefix prevents an empty label, or the label ``tier``, from becoming an unusable column name.
    """
    cells_df = averages_df.withColumn("category", concat(lit("category_"), "category"))
    pivoted = materialize(cells_df, "heatmap").groupBy("tier").pivot("category")
    return pivoted.agg(first("avg_abilities")).orderBy("tier")


def build_completeness_cube(kits_df: DataFrame) -> DataFrame:
    """Compute full and empty kit counts and mean sizes per cell, tier, category and overall."""
    level_sql = "elt(int(grouping_id()) + 1, 'tier_category', 'tier', 'category', 'all') AS level"
    sum_exprs = sums(["entity_count", "full_both", "empty_kits", "powers", "gadgets"])
    cube_df = (
        _aggregate_by_spelling(kits_df)
        .cube("tier", "category")
        .agg(expr(level_sql), *sum_exprs)
    )
    return cube_df.selectExpr(
        "level",
        "tier",
        "category",
        "entity_count",
        "full_both",
        "empty_kits",
        "powers / entity_count AS avg_powers",
        "gadgets / entity_count AS avg_gadgets",
    )


def _compute_cell_medians(kits_df: DataFrame) -> DataFrame:
    """Return the cell's entity count and exact median kit size for each raw (tier, category) pair.

    The median is computed from a histogram, so no task has to hold all the entities of a cell.
    """
    cell_window = Window.partitionBy(folded("tier"), folded("category"))
    histogram_df = kits_df.groupBy("tier", "category", "total_abilities").count()
    cumulative_df = histogram_df.withColumns(
        {
            "peer_count": F.sum("count").over(cell_window),
            "smaller": sum_preceding_rows(
                "count", cell_window.orderBy("total_abilities")
            ),
        }
    )
    is_median_bin = expr(
        "smaller * 2 <= peer_count AND (smaller + count) * 2 >= peer_count"
    )
    middle_value = when(is_median_bin, col("total_abilities"))
    median = (
        F.min(middle_value).over(cell_window) + F.max(middle_value).over(cell_window)
    ) / 2
    return cumulative_df.select(
        "tier", "category", "peer_count", median.alias("peer_median")
    ).distinct()


def find_kit_outliers(kits_df: DataFrame, min_deviation: float = 2) -> DataFrame:
    """Return entities whose kit size differs from the cell median by at least ``min_deviation``."""
    sizes_df = materialize(
        filter_fully_labelled(kits_df).drop("power_count", "gadget_count"), "kits"
    )
    median_lookup = SkewAwareLookup(
        materialize(_compute_cell_medians(sizes_df), "peers"), ["tier", "category"]
    )
    return (
        median_lookup.join(sizes_df)
        .select(*sizes_df.columns, "peer_count", "peer_median")
        .withColumn("deviation", expr("total_abilities - peer_median"))
        .filter(F.abs("deviation") >= min_deviation)
    )
