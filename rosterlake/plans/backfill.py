"""Backfill job: handle source schema changes from the bronze archive, without re-extracting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from rosterlake.functions.times import timestamp_literal
from rosterlake.model import Catalogue
from rosterlake.operators.new_fields import (
    NewField,
    get_latest_field_values,
    apply_field_values,
)
from rosterlake.session import session_settings
from rosterlake.sources.lakehouse import Lakehouse, read_catalogue
from rosterlake.sources.scratch import working_tables

# Without this, a duplicate key inside a new field's value would mark its page as corrupt.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def backfill_fields(
    lake: Lakehouse, fields: Sequence[NewField], now: datetime
) -> Catalogue:
    """Add ``fields`` to silver as columns and backfill them from the archive in a single commit.

    Each row gets the latest value of each field, and ``updated_at`` is set to ``now`` if the row
    changes. Later loads preserve the columns and their values but do not parse the new keys, so rerun
    this job to fill the rows they add, or after a replay. It is idempotent for an unchanged archive.
    """
    base = lake.silver.current()
    for field in fields:
        base = base.with_column(field.table, field.column, field.data_type)
    with (
        session_settings(lake.spark, _ALLOW_DUPLICATE_KEYS_CONF),
        working_tables(lake.spark, "backfill") as materialize,
    ):
        values_df = materialize(get_latest_field_values(lake.bronze.read(), fields))
        backfilled_tables = {}
        for table in {field.table for field in fields}:
            table_fields = [field for field in fields if field.table == table]
            backfilled_tables[table] = apply_field_values(
                base.read(table), values_df, table_fields, timestamp_literal(now)
            )
        return read_catalogue(lake.silver.commit(base, replace=backfilled_tables))
