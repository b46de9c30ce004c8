"""Entity change history across snapshots, which the archive retains and the silver layer does not.

Corrupt pages and invalid entries are excluded. A *sighting* is an entity's last valid entry in one
snapshot of one source, so a window partitioned by entity holds at most one row per snapshot. Every
function parses the archive once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from rosterlake.functions.collation import folded, label_rank_sql
from rosterlake.functions.numbers import percentage
from rosterlake.model import (
    ENTITY_VALUE_COLUMNS,
    SNAPSHOT_POSITION_COLUMNS,
    SNAPSHOT_KEY,
    TIER_ORDER,
)
from rosterlake.operators.documents import explode_entries, filter_valid_entries
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.labels import canonicalize_labels
from rosterlake.operators.ordering import last_per_key
from rosterlake.sources.scratch import materialize

# Each sighting yields two candidate events: an add or change in its own snapshot, and a removal
# in the next snapshot.
_CHANGE_CANDIDATES_SQL = """inline(array(
    struct(
        step > 1 AND NOT before <=> now AS happened,
        snapshot_id, extraction_date, before AS old, now AS new
    ),
    struct(
        next_snapshot_id IS NOT NULL AND NOT stays AS happened,
        next_snapshot_id AS snapshot_id, next_date AS extraction_date, now AS old, NULL AS new
    )
))"""


def sightings(
    archive_df: DataFrame, value_columns: Sequence[str] = ENTITY_VALUE_COLUMNS
) -> DataFrame:
    """Return the ``value_columns`` of the last valid entry for each source, snapshot and id."""
    keys = ["id", "source", *SNAPSHOT_KEY]
    entries_df = filter_valid_entries(explode_entries(archive_df, ability_fields=()))
    latest_df = last_per_key(
        entries_df.select(*keys, *SNAPSHOT_POSITION_COLUMNS, *value_columns),
        keys,
        SNAPSHOT_POSITION_COLUMNS,
    )
    return latest_df.select(*keys, *value_columns)


def _entity_history_window() -> WindowSpec:
    return Window.partitionBy("id", "source").orderBy(*SNAPSHOT_KEY)


def _sequence_snapshots(archive_df: DataFrame) -> DataFrame:
    """Number each source's snapshots as ``step`` and add the next snapshot's id and date."""
    source_window = Window.partitionBy("source").orderBy(*SNAPSHOT_KEY)
    snapshots_df = archive_df.select("source", *SNAPSHOT_KEY).distinct()
    return snapshots_df.withColumns(
        {
            "step": row_number().over(source_window),
            "next_snapshot_id": lead("snapshot_id").over(source_window),
            "next_date": lead("extraction_date").over(source_window),
        }
    )


def detect_snapshot_changes(archive_df: DataFrame) -> DataFrame:
    """Return the entities added, removed or changed between consecutive snapshots of a source.

    Uses lag and lead over each entity's history instead of joining every snapshot to the previous
    one. A previous or next row counts only if it comes from the adjacent snapshot.
    """
    sightings_df = SkewAwareLookup(
        _sequence_snapshots(archive_df), ["source", *SNAPSHOT_KEY]
    ).join(sightings(archive_df))

    history_window = _entity_history_window()
    value_struct = struct(*ENTITY_VALUE_COLUMNS)
    is_consecutive = lag("step").over(history_window) == col("step") - 1
    compared_df = sightings_df.withColumns(
        {
            "now": value_struct,
            "before": when(is_consecutive, lag(value_struct).over(history_window)),
            "stays": lead("step").over(history_window).eqNullSafe(col("step") + 1),
        }
    )
    changes_df = compared_df.selectExpr("source", "id", _CHANGE_CANDIDATES_SQL).filter(
        "happened"
    )
    return changes_df.selectExpr(
        "source",
        "snapshot_id",
        "extraction_date",
        "id",
        """CASE
            WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed'
        END AS change_type""",
        *(f"old.{name} AS old_{name}" for name in ENTITY_VALUE_COLUMNS),
        *(f"new.{name} AS new_{name}" for name in ENTITY_VALUE_COLUMNS),
    )


def build_entity_versions(archive_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 entity versions per source, with validity ranges and sighting counts.

    Only the sightings that start a version are kept. The sighting count is the difference between
    the row numbers of consecutive version starts, which avoids another aggregation.
    """
    history_window = _entity_history_window()
    value_struct = struct(*ENTITY_VALUE_COLUMNS)
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = sightings(archive_df).withColumns(
        {
            "starts": ~value_struct.eqNullSafe(lag(value_struct).over(history_window)),
            "sighting_no": row_number().over(history_window),
            "end_no": count("*").over(unbounded_window) + 1,
        }
    )
    next_version_start = coalesce(lead("sighting_no").over(history_window), "end_no")
    return numbered_df.filter("starts").select(
        "source",
        "id",
        row_number().over(history_window).cast("bigint").alias("version_no"),
        *ENTITY_VALUE_COLUMNS,
        col("extraction_date").alias("valid_from"),
        lead("extraction_date").over(history_window).alias("valid_to"),
        (next_version_start - col("sighting_no")).alias("sightings"),
    )


def compute_tier_distribution(archive_df: DataFrame) -> DataFrame:
    """Compute the tier distribution for each snapshot of each source."""
    snapshot_columns = ("source", "snapshot_id", "extraction_date")
    variant_counts_df = (
        sightings(archive_df, ["tier"]).groupBy(*snapshot_columns, "tier").count()
    )
    return (
        canonicalize_labels(variant_counts_df, "tier")
        .groupBy(*snapshot_columns, "tier")
        .agg(F.sum("count").alias("entity_count"))
        .withColumn(
            "total", F.sum("entity_count").over(Window.partitionBy(*snapshot_columns))
        )
        .withColumn("percentage", expr(percentage("entity_count", "total")))
        .filter("tier IS NOT NULL")
        .drop("total")
    )


def _count_tier_observations(archive_df: DataFrame) -> DataFrame:
    """Count sightings per source and ``tier``, and for transitions also per previous tier and id.

    Sightings without a transition have a null ``from_tier`` and ``mover``, so they aggregate to a
    few rows. They are kept because their spelling variants are needed to pick canonical labels.
    """
    previous_tier = lag("tier").over(_entity_history_window())
    # The bytewise comparison short-circuits nearly every row and is far cheaper than collation.
    tier_changed = (previous_tier != col("tier")) & (
        folded(previous_tier) != folded("tier")
    )
    return (
        sightings(archive_df, ["tier"])
        .filter("tier IS NOT NULL")
        .withColumn("from_tier", when(tier_changed, previous_tier))
        .groupBy(
            "source",
            "from_tier",
            "tier",
            expr("if(from_tier IS NULL, NULL, id) AS mover"),
        )
        .count()
    )


def compute_tier_transitions(
    archive_df: DataFrame, tier_order: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Count transitions and distinct entities per source and tier pair, and add the direction."""
    tier_counts_df = materialize(_count_tier_observations(archive_df), "tier-steps")
    transitions_df = (
        tier_counts_df.filter("from_tier IS NOT NULL")
        .groupBy(
            "source",
            folded("from_tier").alias("from_key"),
            folded("tier").alias("to_key"),
        )
        .agg(
            F.sum("count").alias("move_count"),
            count_distinct("mover").alias("entity_count"),
        )
    )
    canonical_tiers_df = (
        tier_counts_df.select("tier")
        .distinct()
        .groupBy(folded("tier"))
        .agg(F.min("tier"))
    )
    for prefix in ("from", "to"):
        transitions_df = transitions_df.join(
            canonical_tiers_df.toDF(f"{prefix}_key", f"{prefix}_tier"), f"{prefix}_key"
        )

    from_rank, to_rank = (
        expr(label_rank_sql(tier, tier_order)) for tier in ("from_tier", "to_tier")
    )
    is_unranked = (from_rank == 0) | (to_rank == 0)
    direction = (
        when(is_unranked, "unranked").when(from_rank < to_rank, "up").otherwise("down")
    )
    return transitions_df.select(
        "source",
        "from_tier",
        "to_tier",
        "move_count",
        "entity_count",
        direction.alias("direction"),
    )
