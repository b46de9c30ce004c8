"""Point-in-time gold metrics, reconstructed from the archive alone.

A snapshot is only known to be loadable once all its pages are parsed. Entries are therefore parsed
once, without ability text fields, into a scratch table used for both validation and the metrics.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when, zeroifnull

from rosterlake.functions.aggregates import ability_counts_by_kind
from rosterlake.functions.collation import folded
from rosterlake.functions.times import timestamp_literal
from rosterlake.model import (
    DIMENSIONS,
    ENTITY_VALUE_COLUMNS,
    SNAPSHOT_POSITION_COLUMNS,
    SNAPSHOT_KEY,
    union_all,
)
from rosterlake.operators.documents import (
    explode_entries,
    get_valid_records,
    filter_valid_entries,
    get_deduplicated_records,
)
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.ordering import last_per_key
from rosterlake.operators.snapshots import (
    filter_entries_by_snapshots,
    flag_loadable_snapshots,
    with_steps,
)
from rosterlake.sources.scratch import materialize

# Maps each counted record kind or dimension to its dashboard column.
_TOTAL_COLUMNS = {
    "entity": "total_entities",
    "power": "total_powers",
    "gadget": "total_gadgets",
    "category": "total_categories",
    "tier": "total_tiers",
}


def compute_kit_sizes_from_entries(entries: DataFrame) -> DataFrame:
    """Compute per-entity statistics as if the valid ``entries`` were loaded into empty tables."""
    entity_values = struct(
        *ENTITY_VALUE_COLUMNS, col("extraction_date").alias("last_seen")
    )
    entity_record = F.max(when(col("kind") == "entity", entity_values)).alias("own")
    kits = (
        get_deduplicated_records(entries)
        .groupBy("entity_id")
        .agg(entity_record, *ability_counts_by_kind())
    )
    return kits.selectExpr(
        "entity_id AS id",
        "own.*",
        "power_count",
        "gadget_count",
        "power_count + gadget_count AS total_abilities",
    )


def compute_statistics_as_of(archive: DataFrame, as_of: datetime) -> DataFrame:
    """Compute per-entity statistics from all loadable snapshots up to and including ``as_of``."""
    pages = archive.filter(col("extraction_date") <= timestamp_literal(as_of))
    entries = materialize(explode_entries(pages, ability_fields=["id"]), "entries")
    return compute_kit_sizes_from_entries(
        filter_entries_by_snapshots(
            entries, flag_loadable_snapshots(entries).filter("loadable")
        )
    )


def _get_first_occurrences(records: DataFrame) -> DataFrame:
    """Emit a ``change`` of 1 for each entity, power and gadget at the first ``step`` it appears."""
    first_steps = records.groupBy("id", "kind").agg(F.min("step").alias("step"))
    return first_steps.selectExpr("step", "kind AS counted", "1L AS change")


def _compute_label_count_deltas(entries: DataFrame) -> DataFrame:
    """Compute the net change in entity count per ``step`` and label ``group``."""
    entity_labels = entries.select(
        "id", "step", *SNAPSHOT_POSITION_COLUMNS, *DIMENSIONS
    )
    entity_window = Window.partitionBy("id").orderBy("step")
    label_history = last_per_key(
        entity_labels, ["id", "step"], SNAPSHOT_POSITION_COLUMNS
    ).withColumns(
        {
            f"old_{dimension}": lag(dimension).over(entity_window)
            for dimension in DIMENSIONS
        }
    )
    deltas = label_history.filter(
        "NOT (category <=> old_category AND tier <=> old_tier)"
    ).selectExpr(
        "step",
        """stack(4,
            'category', category, 1,
            'category', old_category, -1,
            'tier', tier, 1,
            'tier', old_tier, -1
        ) AS (counted, label, gain)""",
    )
    return (
        deltas.filter("label IS NOT NULL")
        .groupBy("step", "counted", "label")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("step", "counted", folded("label").alias("group"))
        .agg(F.sum("gain").alias("gain"))
    )


def _compute_distinct_label_deltas(entries: DataFrame) -> DataFrame:
    """Emit a ``change`` per ``step``: 1 when a label becomes used, -1 when it becomes unused."""
    running_count = F.sum("gain").over(
        Window.partitionBy("counted", "group").orderBy("step")
    )
    group_sizes = _compute_label_count_deltas(entries).withColumn(
        "members", running_count
    )
    return group_sizes.selectExpr(
        "step", "counted", "bigint(members > 0) - bigint(members - gain > 0) AS change"
    )


def compute_dashboard_history(archive: DataFrame) -> DataFrame:
    """Compute the dashboard totals as of each snapshot.

    Each total is a running sum of deltas, which avoids rebuilding the state for every snapshot.
    """
    entries = materialize(explode_entries(archive, ability_fields=["id"]), "entries")
    snapshots = materialize(with_steps(flag_loadable_snapshots(entries)), "snapshots")
    loadable_lookup = SkewAwareLookup(snapshots.filter("loadable"), SNAPSHOT_KEY)

    deltas = union_all(
        [
            _get_first_occurrences(loadable_lookup.join(get_valid_records(entries))),
            _compute_distinct_label_deltas(
                loadable_lookup.join(filter_valid_entries(entries))
            ),
        ]
    )
    step_deltas = (
        deltas.groupBy("step").pivot("counted", list(_TOTAL_COLUMNS)).sum("change")
    )
    cumulative_window = Window.orderBy("step")
    return snapshots.join(step_deltas, "step", "left").select(
        "snapshot_id",
        "extraction_date",
        col("loadable").alias("loaded"),
        *(
            zeroifnull(F.sum(name).over(cumulative_window)).alias(total)
            for name, total in _TOTAL_COLUMNS.items()
        ),
    )
