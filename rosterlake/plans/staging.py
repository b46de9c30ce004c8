"""Jobs that apply flat feeds to silver: staged entities, staged abilities and delete requests."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rosterlake.functions.rules import ENTITY_VIOLATION_SQL, IS_VALID_ENTITY
from rosterlake.functions.times import timestamp_literal
from rosterlake.model import (
    ABILITY_KINDS,
    STAGE_ORDER,
    Catalogue,
    union_all,
    union_tagged,
)
from rosterlake.operators import merge
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.plans.notices import log_row_warnings
from rosterlake.sources.formats import Table
from rosterlake.sources.lakehouse import Lakehouse, read_catalogue


class UpsertResult(NamedTuple):
    """The entity table with each row's ``action`` and ``change_count``, and the rejected rows."""

    entities: DataFrame
    set_aside: DataFrame


def upsert_staged_entities(
    lake: Lakehouse, staged_df: DataFrame, load_time: datetime | None = None
) -> UpsertResult:
    """Upsert the valid staged rows into the entity table, keeping the latest row per id.

    With ``load_time``, all rows form a single load. Otherwise each batch is loaded as of its own
    extraction date, so the audit columns record event time rather than processing time. The same
    commit appends invalid rows and their ``fault`` to the ``set_aside`` table, without duplicates.
    """
    base = lake.silver.current()
    invalid_df = staged_df.withColumn("fault", expr(ENTITY_VIOLATION_SQL)).filter(
        "fault IS NOT NULL"
    )
    log_row_warnings(
        "Staged entity rows set aside", invalid_df.groupBy("fault").count()
    )
    existing_invalid_df = base.read("set_aside")
    new_invalid_df = invalid_df.select(*existing_invalid_df.columns).subtract(
        existing_invalid_df
    )

    target_df = base.read("entity")
    valid_df = staged_df.filter(IS_VALID_ENTITY)
    if load_time is None:
        merged_df = merge.upsert_entity_backlog(
            target_df, valid_df, loads=["extraction_date"], order=["stage_id"]
        )
    else:
        merged_df = merge.upsert_entities(
            target_df,
            valid_df,
            order=STAGE_ORDER,
            load_time=timestamp_literal(load_time),
        )
    # `action` and `change_count` are written to the data files but are not in the table schema.
    committed = lake.silver.commit(
        base, replace={"entity": merged_df}, append={"set_aside": new_invalid_df}
    )
    return UpsertResult(
        Table(merged_df.schema).scan(lake.spark, committed.paths("entity")), invalid_df
    )


def insert_staged_abilities(
    lake: Lakehouse, staged: Catalogue, load_time: datetime
) -> DataFrame:
    """Append new staged powers and gadgets that have a parent entity, keeping the earliest duplicate.

    The parent may be an existing entity or a valid staged one. Returns the union of both ability
    tables, with ``inserted`` set to true for the new rows.
    """
    base = lake.silver.current()
    entities_df = union_all(
        [base.read("entity"), staged.entity.filter(IS_VALID_ENTITY)]
    )
    entity_lookup = SkewAwareLookup(
        entities_df.selectExpr("id AS entity_id"), ["entity_id"]
    )
    matched_abilities = {
        kind: entity_lookup.join(df, "left_semi")
        for kind, df in staged.ability_tables().items()
    }
    new_abilities = merge.get_new_abilities(
        read_catalogue(base),
        matched_abilities,
        order=STAGE_ORDER,
        load_time=timestamp_literal(load_time),
    )
    committed = lake.silver.commit(base, append=new_abilities)

    def read_with_inserted_flag(kind: str) -> DataFrame:
        inserted_df = committed.written_since(base, kind).withColumn(
            "inserted", lit(True)
        )
        return (
            base.read(kind).withColumn("inserted", lit(False)).unionByName(inserted_df)
        )

    return union_tagged(
        "kind", {kind: read_with_inserted_flag(kind) for kind in ABILITY_KINDS}
    )


def delete_entities(lake: Lakehouse, requests_df: DataFrame) -> Catalogue:
    """Delete entities by ``entity_id`` and cascade to their abilities, in a single commit."""
    base = lake.silver.current()
    remaining = merge.remove_entities(read_catalogue(base), requests_df)
    return read_catalogue(lake.silver.commit(base, replace=remaining.tables()))
