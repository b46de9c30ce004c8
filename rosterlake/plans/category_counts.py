"""Materialised per-category counts, updated incrementally from each load's changes.

``assignments`` logs the category assigned to each entity, ``counts`` holds the counts and the last
load's deltas, and ``distribution`` holds the most recently published percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterlake.model import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    schema,
    union_all,
)
from rosterlake.operators import refresh
from rosterlake.sources.formats import Table
from rosterlake.sources.store import Properties, TableStore, Version

_ASSIGNMENT_SCHEMA = schema(
    id=BIGINT,
    category=STRING,
    extraction_date=TIMESTAMP,
    stage_id=BIGINT,
    is_new=BOOLEAN,
    old_category=STRING,
)

TABLES = {
    "assignments": Table(_ASSIGNMENT_SCHEMA),
    "counts": Table(
        schema(category=STRING, **dict.fromkeys(refresh.COUNT_COLUMNS, BIGINT))
    ),
    "distribution": Table(schema(category=STRING, count=BIGINT, percentage=DOUBLE)),
}

# Compact the log to one row per entity once it reaches this many folders, so that the cost of a load
# scales with the size of the catalogue rather than the number of previous loads.
MAX_LOG_FOLDERS = 8


def open_counts_store(entities_df: DataFrame, folder: str) -> TableStore:
    """Open the counts store in ``folder``, initialising it from ``entities_df`` on first use."""
    store = TableStore(entities_df.sparkSession, folder, TABLES)
    base = store.current()
    if not base.number:
        assignments_df = union_all(
            [base.read("assignments"), entities_df.select("id", "category")]
        )
        counts_df = refresh.compute_initial_counts(entities_df)
        store.commit(base, replace={"assignments": assignments_df, "counts": counts_df})
    return store


def apply_load(base: Version, staged_df: DataFrame) -> Version:
    """Update the counts incrementally from the staged entity rows.

    A row is applied only if it is newer than the latest assignment for its id, so duplicate rows,
    late-arriving rows and repeated loads have no effect.
    """
    if len(base.paths("assignments")) >= MAX_LOG_FOLDERS:
        compacted_df = refresh.get_latest_assignments(base.read("assignments"))
        base = base.store.prepare(base, replace={"assignments": compacted_df})
    updates_df = refresh.get_category_updates(base.read("assignments"), staged_df)
    pending = base.store.prepare(base, append={"assignments": updates_df})
    counts_df = refresh.apply_count_updates(
        base.read("counts"), pending.written_since(base, "assignments")
    )
    return base.store.commit(pending, replace={"counts": counts_df})


def publish_distribution(base: Version, properties: Properties) -> Version:
    """Commit each category's count and percentage, computed from the stored counts."""
    distribution_df = refresh.compute_group_distribution(base.read("counts"))
    return base.store.commit(
        base, replace={"distribution": distribution_df}, properties=properties
    )
