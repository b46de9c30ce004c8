"""Group by tier and category labels, whose spellings vary in case, accents and trailing spaces.

Large tables are first aggregated by exact spelling, which lets Spark use partial hash aggregation
before the shuffle. The functions here then work on that result, which has one row per spelling.

A ``weight`` is a SQL expression for the number of entities that a row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterlake.functions.aggregates import sums
from rosterlake.functions.collation import COLLATION, folded, label_rank_sql
from rosterlake.model import DIMENSIONS, UNKNOWN

# Total number of entities across all groups, evaluated over a DataFrame of label counts.
TOTAL_ENTITIES_SQL = "sum(entity_count) OVER ()"


def canonicalize_labels(aggregated_df: DataFrame, *label_columns: str) -> DataFrame:
    """Replace each label with the bytewise smallest spelling of its group in ``aggregated_df``."""
    return aggregated_df.withColumns(
        {
            column: F.min(column).over(Window.partitionBy(folded(column)))
            for column in label_columns
        }
    )


def merge_label_variants(
    counts_df: DataFrame, label_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``entity_count`` per label group, using the smallest spelling as the canonical label."""
    agg_exprs = F.min(label_column).alias(label_column), *sums(["entity_count"])
    return (
        counts_df.groupBy(*within, folded(label_column))
        .agg(*agg_exprs)
        .select(*counts_df.columns)
    )


def count_by_spelling(
    entities_df: DataFrame, *keys: str, weight: str = "1"
) -> DataFrame:
    """Compute ``entity_count`` for each exact spelling of the keys."""
    return entities_df.groupBy(*keys).agg(expr(f"sum({weight}) AS entity_count"))


def count_by_label(
    entities_df: DataFrame,
    label_column: str,
    within: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute ``entity_count`` per label group. Null labels form their own group and stay null."""
    return merge_label_variants(
        count_by_spelling(entities_df, *within, label_column, weight=weight),
        label_column,
        within,
    )


def unpivot_dimensions(entities_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot ``category`` and ``tier`` into ``dimension`` and ``label``, two rows per entity."""
    return entities_df.unpivot(list(id_columns), list(DIMENSIONS), "dimension", "label")


def filter_fully_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows that have both a tier and a category."""
    return df.filter("tier IS NOT NULL AND category IS NOT NULL")


def label_or_unknown_sql(label_column: str) -> str:
    """Return SQL for the display label, replacing null with ``Unknown``."""
    return f"coalesce({label_column}, '{UNKNOWN}')"


def _position_sql(label_column: str, primary_sort_sql: str) -> str:
    order_by_sql = f"{primary_sort_sql}, {label_or_unknown_sql(label_column)} COLLATE {COLLATION}, {label_column}"
    return f"bigint(dense_rank() OVER (ORDER BY {order_by_sql}))"


def position_by_size_sql(label_column: str, size: str = "entity_count") -> str:
    """Return SQL ranking label counts from 1 by descending size, display label, then nulls first."""
    return _position_sql(label_column, f"{size} DESC")


def position_by_label_order_sql(label_column: str, label_order: Sequence[str]) -> str:
    """Return SQL ranking label counts from 1 by ``label_order``, with unlisted labels first."""
    return _position_sql(
        label_column, label_rank_sql(label_or_unknown_sql(label_column), label_order)
    )
