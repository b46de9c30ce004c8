"""Queries that track entity and ability history across bronze snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators import enrichment, history, past_states, revisions
from rosterlake.operators.documents import explode_entries
from rosterlake.operators.lineage import compute_lineage_groups
from rosterlake.operators.snapshots import get_latest_pages_or_empty
from rosterlake.sources.tables import read_bronze

DEFAULT_MOMENT = datetime(2024, 4, 15)


def latest_snapshot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-entity statistics from the latest bronze snapshot without reading silver.

    Corrupt pages and invalid entries are skipped. Deduplication matches the silver load: each
    entity uses its last entry, and each ability is assigned to the first entity that lists it.
    """
    pages = get_latest_pages_or_empty(read_bronze(spark, data_dir))
    entries = explode_entries(pages, ability_fields=["id"])
    return past_states.compute_kit_sizes_from_entries(entries).drop("last_seen")


def catalogue_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return point-in-time entity statistics by replaying bronze up to ``moment``.

    Only loadable snapshots extracted at or before ``moment`` are used. Entities missing from later
    snapshots are retained; ``last_seen`` is the extraction date of their last entry.
    """
    return past_states.compute_statistics_as_of(read_bronze(spark, data_dir), moment)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities added, removed or changed between consecutive snapshots of a source.

    There is one row per change, attributed to the later snapshot, with the old and new name, tier
    and category. A source's first snapshot has no baseline and produces no rows.
    """
    return history.detect_snapshot_changes(read_bronze(spark, data_dir))


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each entity, with a validity interval per version.

    History is tracked per source. A new version starts whenever name, tier or category changes,
    even if it reverts to an earlier value. A version stays open when the entity is missing from a
    snapshot. ``valid_to`` is null for the current version.
    """
    return history.build_entity_versions(read_bronze(spark, data_dir))


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the dashboard totals as of each bronze snapshot.

    The replay starts from empty tables. An unloadable snapshot has ``loaded`` set to false and
    carries the previous totals forward. Only the category and tier counts can decrease.
    """
    return past_states.compute_dashboard_history(read_bronze(spark, data_dir))


def tier_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier distribution of each snapshot.

    Each snapshot of each source is aggregated independently. Entities with a null tier have no row
    but count towards the denominator of ``percentage``.
    """
    return history.compute_tier_distribution(read_bronze(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity transitions between tiers caused by rebalancing.

    Returns one row per source and tier pair. Changes between collation-equivalent spellings and
    observations with a null tier are ignored. ``direction`` is ``up``, ``down``, or ``unranked`` if
    either tier is not in the tier order.
    """
    return history.compute_tier_transitions(read_bronze(spark, data_dir))


def ability_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abilities whose name, description or owner changed, which insert-only silver misses.

    Returns one row per changed ability, with distinct counts of names, descriptions, owners and
    snapshots, and its first and last seen dates. A null name or description is not a revision.
    """
    return revisions.find_ability_revisions(read_bronze(spark, data_dir))


def source_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot of each source into one entity list, coalescing by priority.

    Name, tier and category each come from the highest-priority source with a non-null value, which
    is recorded in the ``*_source`` columns. Older snapshots are never used to fill nulls.
    """
    return enrichment.merge_sources(read_bronze(spark, data_dir))


def entity_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of entities linked by shared abilities.

    Loads permanently assign an ability to its first owner, so silver does not show these links.
    Returns one row per entity. ``group_id`` is the smallest entity id in the component, and an
    unlinked entity forms its own component.
    """
    return compute_lineage_groups(read_bronze(spark, data_dir))
