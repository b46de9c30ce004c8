"""Integrity checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, greatest, isnull, struct, when

from rosterlake.functions.rules import ValidationRule, normalize_ability_name
from rosterlake.model import FULL_KIT_SIZE, Catalogue
from rosterlake.operators.documents import (
    RECORD_VALUES,
    explode_entries,
    get_deduplicated_records,
)
from rosterlake.operators.joins import SkewAwareLookup


def find_column_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return each row once per rule it violates, with ``column_name`` and ``rule`` added."""
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.name}', {rule.broken}" for rule in rules
    )
    return (
        df.selectExpr(
            "*", f"stack({len(rules)}, {stack_args}) AS (column_name, rule, broken)"
        )
        .filter("broken")
        .drop("broken")
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate non-null keys with ``row_count`` and ``version_count`` (distinct values)."""
    versions_df = (
        df.dropna(subset=list(key_cols)).groupBy(*key_cols, *value_cols).count()
    )
    return (
        versions_df.groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def orphans(abilities_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Return abilities whose ``entity_id`` is null or not in ``entities_df``, with a ``reason``."""
    entity_lookup = SkewAwareLookup(
        entities_df.selectExpr("id AS entity_id"), ["entity_id"]
    )
    return entity_lookup.join(abilities_df, "left_anti").selectExpr(
        *abilities_df.columns,
        "if(entity_id IS NULL, 'null_owner', 'unknown_owner') AS reason",
    )


def find_oversized_kits(stats_df: DataFrame, limit: int = FULL_KIT_SIZE) -> DataFrame:
    """Return entities with more than ``limit`` abilities of either kind."""
    oversized_df = stats_df.filter(greatest("power_count", "gadget_count") > limit)
    return oversized_df.select("id", "name", "power_count", "gadget_count")


def reconcile(silver: Catalogue, pages_df: DataFrame) -> DataFrame:
    """Return mismatches between the silver tables and the valid page records, by kind and id.

    ``finding`` is ``not_stored``, ``stale`` or ``differs``. For ``differs``, the mismatched column
    names are listed in ``differing_columns``.
    """
    parent_id = expr("if(kind = 'entity', NULL, entity_id)")
    records_df = get_deduplicated_records(explode_entries(pages_df)).withColumns(
        {"entity_id": parent_id, "name": normalize_ability_name()}
    )
    values = struct(*RECORD_VALUES)
    source_df = records_df.select("kind", "id", values.alias("listed"))
    target_df = silver.stacked().select("kind", "id", values.alias("kept"))
    mismatched_df = source_df.join(target_df, ["id", "kind"], "full").filter(
        "NOT listed <=> kept"
    )

    finding = when(isnull("kept"), "not_stored").when(isnull("listed"), "stale")
    diff_cols = (
        when(expr(f"NOT listed.{name} <=> kept.{name}"), name) for name in RECORD_VALUES
    )
    return mismatched_df.select(
        "kind",
        "id",
        finding.otherwise("differs").alias("finding"),
        when(finding.isNull(), concat_ws(",", *diff_cols)).alias("differing_columns"),
    )
