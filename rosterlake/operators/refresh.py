"""Incremental refresh of per-category counts, without a full recompute.

Counts are stored per exact spelling, so a group can always display its minimum spelling in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from rosterlake.functions.aggregates import sums
from rosterlake.functions.collation import folded
from rosterlake.functions.rules import IS_VALID_ENTITY
from rosterlake.model import STAGE_ORDER, union_all
from rosterlake.operators import labels, views
from rosterlake.operators.ordering import last_per_key

COUNT_COLUMNS = ("count_before", "inserted", "moved_in", "moved_out", "count_after")


def compute_initial_counts(entities: DataFrame) -> DataFrame:
    """Compute the category counts from scratch, with inserts and moves set to zero."""
    return labels.count_by_spelling(entities, "category").selectExpr(
        "category",
        "entity_count AS count_before",
        "0L AS inserted",
        "0L AS moved_in",
        "0L AS moved_out",
        "entity_count AS count_after",
    )


def get_latest_assignments(df: DataFrame) -> DataFrame:
    """Return the latest ``category`` for each ``id``, along with its ``STAGE_ORDER`` columns."""
    return last_per_key(df.select("id", "category", *STAGE_ORDER), ["id"], STAGE_ORDER)


def get_category_updates(assignments: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the latest valid staged row per id, if it is newer than any existing assignment.

    ``assignments`` logs every ``category`` assigned to an ``id``, with the ``extraction_date`` and
    ``stage_id`` of the source row; both are null for the initial state. The result has the same
    columns, plus ``is_new`` and the ``old_category`` being replaced.
    """
    arrival_order = struct(*STAGE_ORDER)
    latest_df = get_latest_assignments(staged_df.filter(IS_VALID_ENTITY))
    existing_df = get_latest_assignments(assignments.join(latest_df, "id", "left_semi"))
    previous_df = existing_df.select(
        "id", col("category").alias("old_category"), arrival_order.alias("since")
    )
    return (
        latest_df.join(previous_df, "id", "left")
        .withColumn("is_new", isnull("since"))
        .filter(col("is_new") | (arrival_order > col("since")))
        .select(*latest_df.columns, "is_new", "old_category")
    )


def apply_count_updates(counts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to the counts, recording inserts and moves in and out of each category.

    A spelling change within one group updates the per-spelling counts but is not counted as a move.
    """
    is_new_or_same_group = col("is_new") | folded("category").eqNullSafe(
        folded("old_category")
    )
    transitions = (
        updates.groupBy("is_new", "old_category", "category")
        .count()
        .withColumn("moved", when(is_new_or_same_group, 0).otherwise(col("count")))
    )
    previous_counts = counts.filter("count_after > 0").selectExpr(
        "category", "count_after AS count_before", "count_after"
    )
    increments = transitions.selectExpr(
        "category",
        "if(is_new, count, 0) AS inserted",
        "moved AS moved_in",
        "count AS count_after",
    )
    decrements = transitions.filter("NOT is_new").selectExpr(
        "old_category AS category", "moved AS moved_out", "-count AS count_after"
    )
    combined_df = union_all([previous_counts, increments, decrements]).fillna(
        0, COUNT_COLUMNS
    )
    return combined_df.groupBy("category").agg(*sums(COUNT_COLUMNS))


def aggregate_group_movements(counts: DataFrame) -> DataFrame:
    """Sum the counts per category group. Groups emptied by the last load are kept with count 0."""
    agg_exprs = F.min("category").alias("category"), *sums(COUNT_COLUMNS)
    return counts.groupBy(folded("category")).agg(*agg_exprs).select(counts.columns)


def compute_group_distribution(counts: DataFrame) -> DataFrame:
    """Compute the ``count`` and ``percentage`` of each non-null, non-empty category group."""
    nonzero_counts = counts.filter("count_after > 0").selectExpr(
        "category", "count_after AS entity_count"
    )
    return views.distribution(
        labels.merge_label_variants(nonzero_counts, "category"), "category"
    )
