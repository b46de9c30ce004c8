"""Queries that merge the staged feeds into silver, and the related integrity checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.rules import ABILITY_RULES, ENTITY_RULES
from rosterlake.model import (
    ABILITY_VALUE_COLUMNS,
    ENTITY_VALUE_COLUMNS,
    FULL_KIT_SIZE,
    ABILITY_KINDS,
    union_tagged,
)
from rosterlake.operators import checks, merge
from rosterlake.operators.integrity import audit_layers
from rosterlake.operators.refresh import aggregate_group_movements
from rosterlake.operators.snapshots import get_latest_pages_or_empty
from rosterlake.operators.views import compute_kit_sizes
from rosterlake.plans import staging
from rosterlake.plans.category_counts import apply_load, open_counts_store
from rosterlake.queries.workspace import RUN_TIME, create_lakehouse_in_place
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.tables import (
    read_abilities,
    read_bronze,
    read_entities,
    read_silver,
    read_staged,
    read_table,
)


def entity_upsert(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert all staged entities in one load and return the table with each row's ``action``.

    Invalid rows are quarantined in the ``set_aside`` table and their count is logged. The latest
    valid row per id is used, even if it contains nulls. ``action`` is ``inserted``, ``updated`` or
    ``unchanged``.
    """
    staged_df = read_table(spark, data_dir, "staged_entity")
    result = staging.upsert_staged_entities(
        create_lakehouse_in_place(spark, data_dir), staged_df, now
    )
    return result.entities.drop("change_count")


def entity_audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged entities batch by batch and return the table with per-row change counts.

    Each batch is loaded as of its extraction date, so the audit columns record when a change
    happened. ``change_count`` is the number of batches that updated the row after its insert.
    """
    staged_df = read_table(spark, data_dir, "staged_entity")
    result = staging.upsert_staged_entities(
        create_lakehouse_in_place(spark, data_dir), staged_df
    )
    return result.entities.drop("action")


def ability_insert_ignore(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Insert new staged powers and gadgets and return both tables with the inserts flagged.

    Rows with a null id or no known parent entity are skipped. The earliest remaining row per new
    id is inserted, and existing rows are never updated.
    """
    lake = create_lakehouse_in_place(spark, data_dir)
    return staging.insert_staged_abilities(lake, read_staged(spark, data_dir), now)


def ability_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce distinct staged ability rows to the silver constraints and report each outcome.

    ``outcome`` is ``dropped`` (null id or entity id), ``name_filled``, ``name_cut`` or ``kept``.
    """
    staged_df = read_abilities(spark, data_dir, "staged").drop("extraction_date")
    return merge.coerce_abilities(staged_df.distinct())


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested entities and their abilities, and return the remaining rows.

    Requests for unknown entities are ignored, and duplicate requests are applied once.
    """
    removals_df = read_table(spark, data_dir, "entity_removals")
    return staging.delete_entities(
        create_lakehouse_in_place(spark, data_dir), removals_df
    ).stacked()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise per-category counts, refresh them from the staged rows and return the deltas.

    Returns one row per category, where ``count_before + inserted + moved_in - moved_out`` equals
    ``count_after``, which matches a full recomputation.
    """
    entities_df = read_entities(spark, data_dir)
    counts_store = open_counts_store(
        entities_df, create_scratch_folder(spark, "counts")
    )
    refreshed = apply_load(
        counts_store.current(), read_table(spark, data_dir, "staged_entity")
    )
    return aggregate_group_movements(refreshed.read("counts"))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that violate a not-null or maximum-length constraint.

    Returns one row per table, staged row and column. ``rule`` is ``not_null`` or ``max_length``.
    """
    violations = {
        f"staged_{name}": checks.find_column_violations(
            df, ABILITY_RULES if name in ABILITY_KINDS else ENTITY_RULES
        ).select("stage_id", "column_name", "rule", "id")
        for name, df in read_staged(spark, data_dir).tables().items()
    }
    return union_tagged("table_name", violations).distinct()


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each staged batch and count their distinct versions.

    A ``version_count`` of 1 means harmless identical duplicates; anything higher is a conflict.
    """
    violations = {
        f"staged_{name}": checks.find_duplicate_keys(
            df,
            ["extraction_date", "id"],
            ABILITY_VALUE_COLUMNS if name in ABILITY_KINDS else ENTITY_VALUE_COLUMNS,
        )
        for name, df in read_staged(spark, data_dir).tables().items()
    }
    return union_tagged("table_name", violations)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged powers and gadgets whose parent entity is in neither silver nor staging.

    ``reason`` is ``null_owner`` or ``unknown_owner``. A staged parent counts as a match even if it
    is invalid.
    """
    staged = read_staged(spark, data_dir)
    entity_ids_df = (
        read_entities(spark, data_dir).select("id").union(staged.entity.select("id"))
    )
    abilities_df = staged.abilities().select("kind", "stage_id", "id", "entity_id")
    return checks.orphans(abilities_df, entity_ids_df).distinct()


def check_cardinality(
    spark: SparkSession, data_dir: str, limit: int = FULL_KIT_SIZE
) -> DataFrame:
    """Find entities whose power or gadget count exceeds ``limit`` (two by default).

    Loads do not enforce this limit, so the check is informational.
    """
    return checks.find_oversized_kits(
        compute_kit_sizes(read_silver(spark, data_dir)), limit
    )


def layer_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint on the bronze and silver tables.

    ``rule`` is ``not_null``, ``max_length``, ``primary_key`` or ``foreign_key``. All counts are
    zero for valid tables. Run this check before adopting externally written tables.
    """
    return audit_layers(read_bronze(spark, data_dir), read_silver(spark, data_dir))


def silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against the latest snapshot to find missing, stale or mismatched rows.

    Returns one row per mismatched ``kind`` and ``id``. ``finding`` is ``not_stored``, ``stale`` or
    ``differs``, the last with details in ``differing_columns``. No data is modified.
    """
    latest_pages_df = get_latest_pages_or_empty(read_bronze(spark, data_dir))
    return checks.reconcile(read_silver(spark, data_dir), latest_pages_df)
