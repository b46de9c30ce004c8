"""Aggregate expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rosterlake.model import ABILITY_KINDS


def alias_aggregates(aggregates: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of alias to SQL aggregate expression into aliased columns."""
    return [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def sums(columns: Iterable[str]) -> list[Column]:
    """Return the sum of each column, aliased to the original column name."""
    return alias_aggregates({name: f"sum({name})" for name in columns})


def conditional_counts(conditions: Mapping[str, str]) -> list[Column]:
    """Return a ``count_if`` aggregate for each SQL condition, aliased to its key."""
    return alias_aggregates(
        {name: f"count_if({condition})" for name, condition in conditions.items()}
    )


def ability_counts_by_kind() -> list[Column]:
    """Return ``power_count`` and ``gadget_count`` aggregates based on the ``kind`` column."""
    return conditional_counts(
        {f"{kind}_count": f"kind = '{kind}'" for kind in ABILITY_KINDS}
    )


def sorted_string_agg(value_expr: str, *order_by: str) -> Column:
    """Aggregate ``value_expr`` into a comma-separated string, without truncation.

    Values are sorted by the SQL expressions in ``order_by``.
    """
    return expr(
        f"listagg({value_expr}, ', ') WITHIN GROUP (ORDER BY {', '.join(order_by)})"
    )
