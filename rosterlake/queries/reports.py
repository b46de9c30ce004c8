"""Report datasets and balance analyses built on the gold views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators import balance, effects, reports, views
from rosterlake.queries.workspace import RUN_TIME
from rosterlake.sources.tables import read_bronze, read_entities, read_silver


def _read_kit_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.compute_kit_sizes(read_silver(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data: the share of entities per category, including uncategorised ones.

    ``share`` is the slice label, a percentage formatted to one decimal place.
    """
    return reports.category_share(read_entities(spark, data_dir))


def tier_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: the entity count and colour for each tier, in tier order.

    ``tier_tag`` is looked up by exact match on the display label and defaults to grey.
    """
    return reports.count_tiers_with_tags(read_entities(spark, data_dir))


def dominant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent category and the most frequent tier, with their shares."""
    return reports.find_dominant_groups(read_entities(spark, data_dir))


def group_name_previews(
    spark: SparkSession, data_dir: str, names: int = 20
) -> DataFrame:
    """Return the entity count and up to ``names`` entity names for each category and tier.

    Use this instead of ``entities_by_category`` and ``entities_by_tier`` when the full name lists
    would be too long. ``omitted`` is the number of names left out.
    """
    return reports.build_group_name_previews(read_entities(spark, data_dir), names)


def tier_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entities with row numbers that match the name order in the tier view."""
    return reports.build_tier_listing(read_entities(spark, data_dir))


def summary_report(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return a single summary row with totals, freshness, abilities per entity and report time.

    The two averages are strings with two decimal places, or null if there are no entities.
    """
    summary = views.dashboard_summary(
        read_silver(spark, data_dir), read_bronze(spark, data_dir)
    )
    return reports.summary_report(summary, now)


def ability_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data: power count against gadget count, one labelled point per entity."""
    return reports.ability_points(_read_kit_sizes(spark, data_dir))


def ability_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of entities by power count and by gadget count."""
    return reports.ability_count_histograms(_read_kit_sizes(spark, data_dir))


def full_kit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities with exactly two powers, exactly two gadgets, and both."""
    return reports.full_kit_counts(_read_kit_sizes(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` entities by ability count.

    Ties are broken by name, then id, so the result has at most ``k`` rows.
    """
    return reports.top_entities(_read_kit_sizes(spark, data_dir), k)


def top_entities_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` entities by ability count within each category."""
    return reports.get_top_entities_per_category(_read_kit_sizes(spark, data_dir), k)


def entity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity by total ability count, power count and gadget count.

    The three ranks match the row numbers in the three sorted per-entity views.
    """
    return reports.rank_entities(_read_kit_sizes(spark, data_dir))


def avg_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ability count for each combination of tier and category.

    Entities with a null tier or category are excluded. Entities without abilities count as 0.
    """
    return balance.compute_average_abilities(_read_kit_sizes(spark, data_dir))


def abilities_pivot(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Return the full tier-by-category heatmap of mean ability counts, with null for empty cells.

    The default long format has one row per cell, indexed by ``row_no`` and ``column_no``. If
    ``wide`` is set, the result is pivoted to one row per tier and one column per category.
    """
    averages = avg_abilities(spark, data_dir)
    return balance.heatmap(averages) if wide else balance.build_heatmap_cells(averages)


def abilities_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap in wide format, with one row per tier and one column per category."""
    return abilities_pivot(spark, data_dir, wide=True)


def kit_completeness_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of kit completeness by tier and category, with subtotals and a grand total.

    ``level`` identifies the grouping set, which distinguishes subtotal nulls from missing labels.
    ``full_both`` counts complete kits, and ``empty_kits`` counts entities with no abilities.
    """
    return balance.build_completeness_cube(_read_kit_sizes(spark, data_dir))


def kit_balance_outliers(
    spark: SparkSession, data_dir: str, min_deviation: float = 2
) -> DataFrame:
    """Find entities whose kit size is an outlier for their tier and category.

    ``deviation`` is the difference from ``peer_median``, the exact median for entities with the
    same tier and category. Outliers have an absolute deviation of at least ``min_deviation``.
    """
    return balance.find_kit_outliers(_read_kit_sizes(spark, data_dir), min_deviation)


def kit_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and expected mean kit size for each combination of tier and category.

    ``expected`` comes from a least-squares fit of additive tier and category effects. A large
    residual between ``observed`` and ``expected`` indicates an unbalanced combination.
    """
    return effects.fit_kit_size_model(_read_kit_sizes(spark, data_dir))
