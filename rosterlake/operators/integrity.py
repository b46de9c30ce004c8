"""Audit the stored layers against column, primary key and foreign key constraints.

The jobs maintain these constraints, but adopted tables have not been validated, and the merges and
views rely on unique ids. Rows are pre-aggregated per key before any shuffle, so hot keys do not
cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.functions.rules import (
    ABILITY_RULES,
    ENTITY_RULES,
    PAGE_RULES,
    ValidationRule,
)
from rosterlake.model import Catalogue, union_all, union_tagged


def _check_column_rules(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    # If all rules are null checks, predicate pushdown skips valid row groups and their payloads.
    invalid_df = df.filter(" OR ".join(rule.broken for rule in rules))
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.name}', count_if({rule.broken})" for rule in rules
    )
    return invalid_df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule, violations)"
    )


def _summarize_violations(
    counts_df: DataFrame, columns: Sequence[str], rule_name: str, violations_sql: str
) -> DataFrame:
    return counts_df.selectExpr(
        f"'{','.join(columns)}' AS column_name",
        f"'{rule_name}' AS rule",
        f"coalesce(sum({violations_sql}), 0) AS violations",
    )


def _check_table_constraints(
    df: DataFrame, rules: Sequence[ValidationRule], primary_key: Sequence[str]
) -> DataFrame:
    key_counts_df = df.select(*primary_key).dropna().groupBy(*primary_key).count()
    return union_all(
        [
            _check_column_rules(df, rules),
            _summarize_violations(
                key_counts_df, primary_key, "primary_key", "count - 1"
            ),
        ]
    )


def _check_foreign_key(abilities_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    key_counts_df = (
        abilities_df.selectExpr("entity_id AS id").dropna().groupBy("id").count()
    )
    return _summarize_violations(
        key_counts_df.join(entities_df, "id", "left_anti"),
        ["entity_id"],
        "foreign_key",
        "count",
    )


def audit_layers(archive_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the number of ``violations`` for each ``table_name``, ``column_name`` and ``rule``.

    Every duplicate after the first row of a key is a primary key violation. A null primary or
    foreign key counts only as a ``not_null`` violation.
    """
    results_by_table = {
        "bronze": _check_table_constraints(
            archive_df, PAGE_RULES, ["snapshot_id", "page_no"]
        ),
        "entity": _check_table_constraints(catalogue.entity, ENTITY_RULES, ["id"]),
    }
    for kind, abilities_df in catalogue.ability_tables().items():
        table_checks_df = _check_table_constraints(abilities_df, ABILITY_RULES, ["id"])
        results_by_table[kind] = union_all(
            [table_checks_df, _check_foreign_key(abilities_df, catalogue.entity)]
        )
    return union_tagged("table_name", results_by_table)
