"""Keyed writes: upsert, insert-if-absent, full sync and cascading delete.

Value comparisons are bytewise and null-safe. Incoming rows are always deduplicated by id before
they are joined to the target table, so no join here is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lag,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from rosterlake.functions.rules import normalize_ability_name
from rosterlake.model import (
    ABILITY_SCHEMA,
    ABILITY_VALUE_COLUMNS,
    ENTITY_SCHEMA,
    ENTITY_VALUE_COLUMNS,
    MAX_NAME_LENGTH,
    Catalogue,
)
from rosterlake.operators.bitmaps import HashBitmap
from rosterlake.operators.joins import (
    SkewAwareLookup,
    get_broadcast_threshold,
    fits_broadcast,
)
from rosterlake.operators.ordering import first_per_key, last_per_key
from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.scratch import materialize


def _get_added_columns(target_df: DataFrame) -> list[str]:
    """Return the columns added to a table by a backfill. Merges preserve them unchanged."""
    return [
        name
        for name in target_df.columns
        if name not in (*ENTITY_SCHEMA.names, *ABILITY_SCHEMA.names)
    ]


def _before(target_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Pack the ``value_columns`` to compare into ``kept``, and backfilled columns into ``added``."""
    value_struct = struct(*value_columns)
    added_struct = struct("id", *_get_added_columns(target_df))
    return target_df.select(
        "id",
        value_struct.alias("kept"),
        added_struct.alias("added"),
        "created_at",
        "updated_at",
    )


def _added_column_exprs(target_df: DataFrame) -> list[str]:
    return [f"added.`{name}`" for name in _get_added_columns(target_df)]


def _merge_entity_updates(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge one or more loads, summarized in ``updates_df`` as one row per id, into the entity table.

    Each row has the ``first`` and ``last`` incoming values, the times ``first_at`` and ``last_at``
    at which they took effect, and the number of ``later_changes`` between them.
    """
    existing_df = _before(target_df, ENTITY_VALUE_COLUMNS)
    compared_df = existing_df.join(updates_df, "id", "full").selectExpr(
        "*",
        "coalesce(last, kept) AS merged",
        "if(first != kept, 1, 0) + coalesce(later_changes, 0L) AS change_count",
    )
    return compared_df.selectExpr(
        "id",
        "merged.*",
        "if(kept IS NULL, first_at, created_at) AS created_at",
        "if(kept IS NULL OR change_count > 0, last_at, updated_at) AS updated_at",
        *_added_column_exprs(target_df),
        """CASE
            WHEN kept IS NULL THEN 'inserted'
            WHEN change_count > 0 THEN 'updated'
            ELSE 'unchanged'
        END AS action""",
        "change_count",
    )


def upsert_entities(
    target_df: DataFrame,
    incoming_df: DataFrame,
    *,
    order: Sequence[str],
    load_time: Column,
) -> DataFrame:
    """Upsert one load of valid entity rows, keeping the last row per id by ``order``.

    Name, tier and category are overwritten, even with null. ``created_at`` is set on insert and
    ``updated_at`` advances only when a value changes. Returns the merged table with each row's
    ``action`` (``inserted``, ``updated`` or ``unchanged``) and its ``change_count``, here 0 or 1.
    """
    packed_df = incoming_df.select(
        "id", *order, struct(*ENTITY_VALUE_COLUMNS).alias("last")
    )
    updates_df = last_per_key(packed_df, ["id"], order).withColumns(
        {
            "first": col("last"),
            "first_at": load_time,
            "last_at": load_time,
            "later_changes": lit(0),
        }
    )
    return _merge_entity_updates(target_df, updates_df)


def upsert_entity_backlog(
    target_df: DataFrame,
    incoming_df: DataFrame,
    *,
    loads: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert any number of loads in one pass, as if ``upsert_entities`` had run for each in turn.

    The ``loads`` columns identify and order the loads. The first of them, ``extraction_date``, is
    the load time. ``change_count`` is the number of loads that changed a row, excluding its insert.
    Each window partition holds at most one row per load, however many duplicates an id has.
    """
    packed_df = incoming_df.select(
        "id", *loads, *order, struct(*ENTITY_VALUE_COLUMNS).alias("offer")
    )
    previous_values = lag("offer").over(Window.partitionBy("id").orderBy(*loads))
    load_key = struct(*loads)
    updates_df = (
        last_per_key(packed_df, ["id", *loads], order)
        .withColumn("previous", previous_values)
        .filter("NOT offer <=> previous")
        .groupBy("id")
        .agg(
            min_by("offer", load_key).alias("first"),
            max_by("offer", load_key).alias("last"),
            F.min("extraction_date").alias("first_at"),
            F.max("extraction_date").alias("last_at"),
            expr("count(*) - 1 AS later_changes"),
        )
    )
    return _merge_entity_updates(target_df, updates_df)


def deduplicate_abilities(incoming_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first row per non-null id for one ability kind, with its name normalized."""
    normalized_df = incoming_df.filter("id IS NOT NULL").withColumn(
        "name", normalize_ability_name()
    )
    return first_per_key(
        normalized_df.select("id", *order, *ABILITY_VALUE_COLUMNS), ["id"], order
    )


def _deduplicate_new_abilities(
    target_df: DataFrame, incoming_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the ``deduplicate_abilities`` rows whose ids are not in the target table.

    Most incoming rows already exist, so the new ids are found first, without the text columns.
    Rows are then filtered before the shuffle: by the ids if they can be broadcast, else by a bitmap.
    """
    if target_df.isEmpty():
        return deduplicate_abilities(incoming_df, order)
    new_ids_df = materialize(
        incoming_df.select("id").distinct().join(target_df, "id", "left_anti"), "ids"
    )
    if fits_broadcast(new_ids_df):
        return deduplicate_abilities(
            incoming_df.join(broadcast(new_ids_df), "id", "left_semi"), order
        )
    spark = incoming_df.sparkSession
    id_hash = xxhash64("id")
    bitmap = HashBitmap.of(new_ids_df, id_hash, get_broadcast_threshold(spark))
    candidates_df = incoming_df.filter(bitmap.may_hold_column(spark, id_hash))
    return deduplicate_abilities(candidates_df, order).join(
        new_ids_df, "id", "left_semi"
    )


def get_new_abilities(
    catalogue: Catalogue,
    incoming_by_kind: Mapping[str, DataFrame],
    *,
    order: Sequence[str],
    load_time: Column,
) -> dict[str, DataFrame]:
    """Return the rows to append to each ability table. First write wins; rows are never updated."""

    def get_new_rows(kind: str) -> DataFrame:
        new_df = _deduplicate_new_abilities(
            catalogue.ability_tables()[kind], incoming_by_kind[kind], order
        )
        audit_columns = load_time.alias("created_at"), load_time.alias("updated_at")
        return new_df.select("id", *ABILITY_VALUE_COLUMNS, *audit_columns)

    new_dfs = map_concurrently(
        catalogue.entity.sparkSession, get_new_rows, incoming_by_kind
    )
    return dict(zip(incoming_by_kind, new_dfs, strict=True))


def coerce_abilities(staged_df: DataFrame) -> DataFrame:
    """Normalize the names of staged abilities and record each row's handling in ``outcome``."""
    outcome = (
        when(expr("id IS NULL OR entity_id IS NULL"), "dropped")
        .when(isnull("name"), "name_filled")
        .when(length("name") > MAX_NAME_LENGTH, "name_cut")
        .otherwise("kept")
    )
    return staged_df.withColumns({"name": normalize_ability_name(), "outcome": outcome})


def sync_table(
    target_df: DataFrame,
    source_df: DataFrame,
    value_columns: Sequence[str],
    load_time: Column,
) -> DataFrame:
    """Return exactly the rows of ``source_df``, carrying over audit timestamps from the target.

    ``updated_at`` is set to ``load_time`` for new and changed rows.
    """
    is_unchanged = col("kept") == struct(*value_columns)
    return source_df.join(_before(target_df, value_columns), "id", "left").select(
        "id",
        *value_columns,
        when(isnull("kept"), load_time)
        .otherwise(col("created_at"))
        .alias("created_at"),
        when(is_unchanged, col("updated_at")).otherwise(load_time).alias("updated_at"),
        *_added_column_exprs(target_df),
    )


def remove_entities(catalogue: Catalogue, requests_df: DataFrame) -> Catalogue:
    """Remove the existing entities listed in ``entity_id``, cascading to their abilities."""
    requested_ids_df = requests_df.selectExpr("entity_id AS id").distinct()
    deleted_ids_df = requested_ids_df.join(catalogue.entity, "id", "left_semi").toDF(
        "entity_id"
    )
    deleted_lookup = SkewAwareLookup(
        materialize(deleted_ids_df, "deleted"), ["entity_id"]
    )
    return Catalogue(
        catalogue.entity.join(requested_ids_df, "id", "left_anti"),
        *(
            deleted_lookup.join(abilities_df, "left_anti").select(*abilities_df.columns)
            for abilities_df in catalogue.ability_tables().values()
        ),
    )
