"""Datasets for the charts and the summary report.

``kits`` is the output of ``views.compute_kit_sizes``: one row per entity with its ability counts.
Functions with a ``weight`` parameter also accept the output of ``aggregate_kit_groups``; set
``weight`` to the column that holds the group sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    try_element_at,
)

from rosterlake.functions.aggregates import sorted_string_agg
from rosterlake.functions.collation import folded
from rosterlake.functions.numbers import percentage, format_ratio
from rosterlake.functions.times import to_naive_utc
from rosterlake.model import FULL_KIT_SIZE, ABILITY_KINDS, TIER_ORDER, UNKNOWN
from rosterlake.operators import labels
from rosterlake.operators.ordering import with_global_row_numbers
from rosterlake.operators.views import order_by_measure_desc, with_tier_position

# Bar colour per tier, with a default for unlisted tiers.
TIER_COLOURS = {
    "Common": "#A0A0A0",
    "Rare": "#00CC44",
    "Super Rare": "#0080FF",
    "Epic": "#800080",
    "Mythic": "#FF00FF",
    "Legendary": "#FFD700",
    "Ultra Legendary": "#FF4500",
}
DEFAULT_COLOUR = "#808080"


def aggregate_kit_groups(kits: DataFrame) -> DataFrame:
    """Compute the ``entity_count`` for each combination of label spellings and ability counts."""
    count_columns = "power_count", "gadget_count", "total_abilities"
    return labels.count_by_spelling(kits, "tier", "category", *count_columns)


def category_share(entities: DataFrame, weight: str = "1") -> DataFrame:
    """Build pie chart data: each category's share as a one-decimal string, including nulls."""
    share = format_ratio("100 * entity_count", labels.TOTAL_ENTITIES_SQL, places=1)
    return (
        labels.count_by_label(entities, "category", weight=weight)
        .withColumns(
            {"position": expr(labels.position_by_size_sql("category")), "share": share}
        )
        .withColumn("category", expr(labels.label_or_unknown_sql("category")))
        .select("position", "category", "entity_count", "share")
        .orderBy("position")
    )


def count_tiers_with_tags(
    entities: DataFrame,
    tags: Mapping[str, str] = TIER_COLOURS,
    default: str = DEFAULT_COLOUR,
    tier_order: Sequence[str] = TIER_ORDER,
    weight: str = "1",
) -> DataFrame:
    """Build bar chart data: entity counts in tier order, with tags looked up by exact spelling."""
    tag_map = map_from_arrays(lit(list(tags)), lit(list(tags.values())))
    return (
        labels.count_by_label(entities, "tier", weight=weight)
        .withColumn(
            "position",
            expr(labels.position_by_label_order_sql("tier", [*tier_order, UNKNOWN])),
        )
        .selectExpr(
            "position", f"{labels.label_or_unknown_sql('tier')} AS tier", "entity_count"
        )
        .withColumn("tier_tag", coalesce(try_element_at(tag_map, "tier"), lit(default)))
        .orderBy("position")
    )


def find_dominant_groups(entities: DataFrame) -> DataFrame:
    """Return the most frequent category and tier, each with its percentage of all entities."""
    counts = labels.count_by_label(
        labels.unpivot_dimensions(entities), "label", within=["dimension"]
    )
    dimension_window = Window.partitionBy("dimension")
    rank_window = dimension_window.orderBy(
        isnull("label"), desc("entity_count"), folded("label")
    )
    ranked_df = counts.withColumns(
        {
            "total": F.sum("entity_count").over(dimension_window),
            "rank": row_number().over(rank_window),
        }
    )
    return ranked_df.filter("rank = 1 AND label IS NOT NULL").selectExpr(
        "dimension",
        "label AS value",
        "entity_count AS count",
        f"{percentage('entity_count', 'total')} AS percentage",
    )


def summary_report(summary: DataFrame, generated_at: datetime) -> DataFrame:
    """Add per-entity ability averages and the report timestamp to the summary, as strings."""
    return summary.withColumns(
        {
            f"avg_{kind}s": format_ratio(f"total_{kind}s", "total_entities", places=2)
            for kind in ABILITY_KINDS
        }
        | {"generated": lit(to_naive_utc(generated_at).isoformat(" ", "seconds"))}
    )


def ability_points(kits: DataFrame) -> DataFrame:
    """Build scatter plot data: power count against gadget count, one labelled point per entity."""
    return kits.select("name", "power_count", "gadget_count", "total_abilities")


def ability_count_histograms(kits: DataFrame, weight: str = "1") -> DataFrame:
    """Count entities by number of powers and by number of gadgets, omitting empty bins."""
    stack_args = ", ".join(f"'{kind}', {kind}_count" for kind in ABILITY_KINDS)
    return (
        kits.selectExpr(
            "*", f"stack({len(ABILITY_KINDS)}, {stack_args}) AS (kind, ability_count)"
        )
        .groupBy("kind", "ability_count")
        .agg(expr(f"sum({weight}) AS entity_count"))
        .orderBy("kind", "ability_count")
    )


def full_kit_counts(kits: DataFrame, size: int = FULL_KIT_SIZE) -> DataFrame:
    """Count the entities with exactly ``size`` powers, exactly ``size`` gadgets, and both."""
    has_full_powers = col("power_count") == size
    has_full_gadgets = col("gadget_count") == size
    return kits.agg(
        count_if(has_full_powers).alias("full_powers"),
        count_if(has_full_gadgets).alias("full_gadgets"),
        count_if(has_full_powers & has_full_gadgets).alias("full_both"),
    )


def top_entities(kits: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` entities by ability count, ranked from 1."""
    order_by = order_by_measure_desc("total_abilities")
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    top_df = kits.select("id", "name", "total_abilities").orderBy(*order_by).limit(k)
    return top_df.select(rank.alias("rank"), "*")


def _top_k_per_group(df: DataFrame, window: WindowSpec, k: int) -> DataFrame:
    """Return the first ``k`` rows per group. Spark limits each partition before the shuffle."""
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def get_top_entities_per_category(kits: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` entities by ability count within each category."""
    order_by = order_by_measure_desc("total_abilities")
    category_window = Window.partitionBy("category").orderBy(*order_by)
    candidates = _top_k_per_group(
        kits.filter("category IS NOT NULL"), category_window, k
    )
    canonical_df = labels.canonicalize_labels(candidates, "category")
    return _top_k_per_group(canonical_df, category_window, k).selectExpr(
        "category", "bigint(rank) AS rank", "id", "name", "total_abilities"
    )


def build_group_name_previews(entities: DataFrame, k: int = 20) -> DataFrame:
    """Return the total entity count and the first ``k`` names for each category and tier."""
    members = labels.unpivot_dimensions(entities, "name")
    order_by = folded("name"), "name"
    spelling_window = Window.partitionBy("dimension", "label").orderBy(*order_by)
    group_window = Window.partitionBy("dimension", folded("label")).orderBy(*order_by)
    top_names = _top_k_per_group(
        _top_k_per_group(members, spelling_window, k), group_window, k
    )
    counts = members.groupBy("dimension", "label").count()
    return (
        top_names.unionByName(counts, allowMissingColumns=True)
        .groupBy("dimension", folded("label").alias("group"))
        .agg(
            F.min("label").alias("label"),
            F.sum("count").alias("entity_count"),
            sorted_string_agg("name", "rank").alias("first_names"),
            expr("sum(count) - count(rank) AS omitted"),
        )
        .drop("group")
    )


def rank_entities(kits: DataFrame) -> DataFrame:
    """Rank all entities by ability, power and gadget counts, breaking ties by name and then id."""
    return with_global_row_numbers(
        kits.select("id", "name", "power_count", "gadget_count"),
        measures={
            "total_position": "-(power_count + gadget_count)",
            "power_position": "-power_count",
            "gadget_position": "-gadget_count",
        },
        ties=[folded("name"), "id"],
    )


def build_tier_listing(
    entities: DataFrame, tier_order: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Expand the tier view to one row per entity, numbered by tier order and then by name.

    ``tier_position`` is the position of the entity's tier in the tier view.
    """
    return with_global_row_numbers(
        with_tier_position(entities, tier_order),
        measures={"position": "tier_position"},
        ties=[folded("name"), "name", "id"],
    )
