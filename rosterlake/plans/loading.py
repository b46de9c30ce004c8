"""Jobs that load archived snapshots into silver: load, mirror and replay.

Each job parses its pages once, validates them before changing anything, and commits the three
tables atomically with one ``load_log`` row per processed snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, when

from rosterlake.functions.times import timestamp_literal
from rosterlake.model import (
    ABILITY_ORDER,
    ABILITY_VALUE_COLUMNS,
    ENTITY_VALUE_COLUMNS,
    ABILITY_KINDS,
    SNAPSHOT_POSITION_COLUMNS,
    SNAPSHOT_KEY,
    Catalogue,
)
from rosterlake.operators import merge, snapshots
from rosterlake.operators.documents import explode_abilities, filter_valid_entries
from rosterlake.operators.ordering import last_per_key
from rosterlake.operators.snapshots import (
    Snapshot,
    parse_entries_with_checks,
    get_invalid_records,
)
from rosterlake.plans.notices import logger, log_row_warnings
from rosterlake.sources.lakehouse import Lakehouse, read_catalogue
from rosterlake.sources.scratch import cached, working_tables
from rosterlake.sources.store import Properties, Version

_ABILITY_POSITION_COLUMNS = (*SNAPSHOT_POSITION_COLUMNS, "ability_pos")

# Cap the number of snapshots in a scan filter so the predicate stays small for any backlog size.
_MAX_SNAPSHOTS_IN_FILTER = 32


@dataclass(frozen=True)
class LoadResult:
    """The silver versions before and after a job."""

    before: Version
    after: Version

    def report(self) -> DataFrame:
        """Return the job's load log rows, with each snapshot's ``outcome`` and validation metrics."""
        return self.after.written_since(self.before, "load_log")


def build_load_log(entries_df: DataFrame, if_faulty: str = "refused") -> DataFrame:
    """Build a log row per snapshot from ``parse_entries_with_checks``; valid ones are ``loaded``."""
    outcome = when(expr(snapshots.LOADABLE_CONDITION), "loaded").otherwise(if_faulty)
    return (
        snapshots.aggregate_validation_metrics(entries_df)
        .withColumn("outcome", outcome)
        .coalesce(1)
    )


def _prune_skipped_snapshots(entries_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Filter the largest skipped snapshots out of ``entries_df`` using predicate pushdown.

    A snapshot's rows are stored contiguously, so Parquet can skip most of them, unlike with a join.
    Date predicates are not pushed down, so only ids with no loaded snapshot are excluded.
    """
    skipped_df = (
        log_df.groupBy("snapshot_id")
        .agg(
            expr("any(outcome = 'loaded') AS loaded"), expr("sum(entry_count) AS size")
        )
        .filter("NOT loaded AND snapshot_id IS NOT NULL")
    )
    for row in skipped_df.orderBy(desc("size")).take(_MAX_SNAPSHOTS_IN_FILTER):
        entries_df = entries_df.filter(col("snapshot_id") != row.snapshot_id)
    return entries_df


def filter_accepted_entries(entries_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Keep the entries of snapshots marked as loaded in ``log_df``, and warn about the others."""
    if log_row_warnings("Snapshot skipped", log_df.filter("outcome != 'loaded'")):
        entries_df = _prune_skipped_snapshots(entries_df, log_df)
    return snapshots.filter_entries_by_snapshots(
        entries_df, log_df.filter("outcome = 'loaded'")
    )


def _is_accepted(log_df: DataFrame) -> bool:
    """Return whether the single logged snapshot is loadable; warn on rejection or dropped abilities."""
    row = log_df.first()
    if row.outcome != "loaded":
        logger.warning(
            "Snapshot %d refused: %d corrupt pages, %d invalid entries",
            row.snapshot_id,
            row.corrupt_pages,
            row.invalid_entries,
        )
    elif row.idless_abilities:
        logger.warning(
            "Snapshot %d: dropped %d abilities without id",
            row.snapshot_id,
            row.idless_abilities,
        )
    return row.outcome == "loaded"


def _extract_new_abilities(
    target: Catalogue, entries_df: DataFrame, order_by: Sequence[str], load_time: Column
) -> dict[str, DataFrame]:
    incoming_abilities = {
        kind: explode_abilities(entries_df, [kind]) for kind in ABILITY_KINDS
    }
    return merge.get_new_abilities(
        target, incoming_abilities, order=order_by, load_time=load_time
    )


def merge_snapshot(
    target: Catalogue, entries_df: DataFrame, load_time: Column
) -> Catalogue:
    """Upsert one snapshot's valid entries; return the full entity table and only the new abilities."""
    entity_df = merge.upsert_entities(
        target.entity, entries_df, order=SNAPSHOT_POSITION_COLUMNS, load_time=load_time
    )
    new_abilities = _extract_new_abilities(
        target, entries_df, _ABILITY_POSITION_COLUMNS, load_time
    )
    return Catalogue(entity_df.select(*target.entity.columns), **new_abilities)


def merge_backlog(target: Catalogue, entries_df: DataFrame) -> Catalogue:
    """Merge any number of snapshots in one pass, as if applying ``merge_snapshot`` to each in order."""
    entity_df = merge.upsert_entity_backlog(
        target.entity, entries_df, loads=SNAPSHOT_KEY, order=SNAPSHOT_POSITION_COLUMNS
    )
    new_abilities = _extract_new_abilities(
        target, entries_df, ABILITY_ORDER, col("extraction_date")
    )
    return Catalogue(entity_df.select(*target.entity.columns), **new_abilities)


def commit_merge(
    base: Version, merged: Catalogue, log_df: DataFrame, properties: Properties
) -> Version:
    """Commit a merge result. Abilities are immutable, so only the new ones are appended."""
    return base.store.commit(
        base,
        replace={"entity": merged.entity},
        append={**merged.ability_tables(), "load_log": log_df},
        properties=properties,
    )


def _read_latest_snapshot(
    lake: Lakehouse, source: str | None
) -> tuple[Snapshot, DataFrame]:
    """Return the latest snapshot and its pages, reading only the index and that snapshot's folders."""
    index_df = snapshots.filter_by_source(lake.bronze.index(), source)
    snapshot = snapshots.get_latest_snapshot(index_df)
    candidate_pages_df = lake.bronze.read(
        lake.bronze.paths_of(snapshot.pages(index_df))
    )
    return snapshot, snapshot.pages(
        snapshots.filter_by_source(candidate_pages_df, source)
    )


def load_latest(lake: Lakehouse, source: str | None = None) -> LoadResult:
    """Merge the latest snapshot into silver atomically, using its extraction date as the load time.

    Entities are upserted and new abilities inserted; nothing is deleted. The load is idempotent,
    and is skipped entirely if the same load was silver's most recent commit. Raises
    ``EmptyArchiveError`` if there is no snapshot.
    """
    base = lake.silver.current()
    snapshot, pages_df = _read_latest_snapshot(lake, source)
    load_metadata = {
        "snapshot_id": snapshot.snapshot_id,
        "extraction_date": snapshot.extraction_date.isoformat(),
        "source": source,
    }
    if base.properties.get("last_load") == load_metadata | {"commit": base.number}:
        logger.info("Snapshot %d is loaded already", snapshot.snapshot_id)
        return LoadResult(base, base)

    load_time = timestamp_literal(snapshot.extraction_date)
    with cached(parse_entries_with_checks(pages_df)) as entries_df, cached(
        build_load_log(entries_df)
    ) as log_df:
        if not _is_accepted(log_df):
            return _commit_overwrite(base, {}, log_df)
        merged = merge_snapshot(
            read_catalogue(base), filter_valid_entries(entries_df), load_time
        )
        properties = {"last_load": load_metadata | {"commit": base.number + 1}}
        return LoadResult(base, commit_merge(base, merged, log_df, properties))


def _commit_overwrite(
    base: Version, tables: dict[str, DataFrame | None], log_df: DataFrame
) -> LoadResult:
    return LoadResult(
        base, base.store.commit(base, replace=tables, append={"load_log": log_df})
    )


def _build_synced_tables(
    target: Catalogue, entries_df: DataFrame, load_time: Column
) -> dict[str, DataFrame]:
    incoming_df = entries_df.select(
        "id", *SNAPSHOT_POSITION_COLUMNS, *ENTITY_VALUE_COLUMNS
    )
    deduped_df = last_per_key(incoming_df, ["id"], SNAPSHOT_POSITION_COLUMNS)
    tables = {
        "entity": merge.sync_table(
            target.entity, deduped_df, ENTITY_VALUE_COLUMNS, load_time
        )
    }
    for kind, target_df in target.ability_tables().items():
        deduped_df = merge.deduplicate_abilities(
            explode_abilities(entries_df, [kind]), _ABILITY_POSITION_COLUMNS
        )
        tables[kind] = merge.sync_table(
            target_df, deduped_df, ABILITY_VALUE_COLUMNS, load_time
        )
    return tables


def mirror_latest(lake: Lakehouse, source: str | None = None) -> LoadResult:
    """Sync silver to exactly match the latest snapshot, applying inserts, updates and deletes."""
    base = lake.silver.current()
    snapshot, pages_df = _read_latest_snapshot(lake, source)
    load_time = timestamp_literal(snapshot.extraction_date)
    with cached(parse_entries_with_checks(pages_df)) as entries_df, cached(
        build_load_log(entries_df)
    ) as log_df:
        if not _is_accepted(log_df):
            return _commit_overwrite(base, {}, log_df)
        return _commit_overwrite(
            base,
            _build_synced_tables(
                read_catalogue(base), filter_valid_entries(entries_df), load_time
            ),
            log_df,
        )


def _rebuild_tables(lake: Lakehouse, entries_df: DataFrame) -> dict[str, DataFrame]:
    return merge_backlog(read_catalogue(lake.silver.empty()), entries_df).tables()


def replay(lake: Lakehouse) -> LoadResult:
    """Rebuild silver from the whole archive, skipping snapshots that fail validation.

    The result matches loading the snapshots sequentially, but takes a single pass. The parsed
    archive is materialised in shared scratch storage rather than cached on the executors.
    """
    base = lake.silver.current()
    with working_tables(lake.spark, "replay") as materialize:
        entries_df = materialize(parse_entries_with_checks(lake.bronze.read()))
        log_df = materialize(build_load_log(entries_df))
        tables = _rebuild_tables(lake, filter_accepted_entries(entries_df, log_df))
        return _commit_overwrite(base, {**tables, "quarantine": None}, log_df)


def replay_with_quarantine(lake: Lakehouse) -> LoadResult:
    """Rebuild silver from the whole archive, excluding invalid records rather than whole snapshots.

    Invalid records go to the ``quarantine`` table, which is overwritten in the same commit.
    """
    base = lake.silver.current()
    with working_tables(lake.spark, "replay") as materialize:
        entries_df = materialize(parse_entries_with_checks(lake.bronze.read()))
        tables = _rebuild_tables(lake, filter_valid_entries(entries_df))
        log_df = build_load_log(entries_df, if_faulty="partly_loaded")
        return _commit_overwrite(
            base, {**tables, "quarantine": get_invalid_records(entries_df)}, log_df
        )
