"""Streaming jobs on the staged feeds: live category counts, new abilities and orphan records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterlake.functions.rules import normalize_ability_name
from rosterlake.model import BIGINT, STRING, TIMESTAMP, schema
from rosterlake.operators.joins import SkewAwareLookup, prefilter_by_keys
from rosterlake.operators.ordering import first_per_key
from rosterlake.plans.category_counts import (
    apply_load,
    open_counts_store,
    publish_distribution,
)
from rosterlake.sources.formats import Table
from rosterlake.sources.scratch import cached
from rosterlake.sources.store import Properties, TableStore, Version
from rosterlake.streaming.incremental import RunningJob, start_job

_ANNOUNCEMENT_SCHEMA = schema(
    kind=STRING,
    id=BIGINT,
    stage_id=BIGINT,
    extraction_date=TIMESTAMP,
    entity_id=BIGINT,
    name=STRING,
)
_OWNER_SCHEMA = schema(extraction_date=TIMESTAMP, entity_id=BIGINT)
_ORPHAN_SCHEMA = schema(
    kind=STRING, stage_id=BIGINT, extraction_date=TIMESTAMP, id=BIGINT, entity_id=BIGINT
)

ANNOUNCEMENT_TABLES = {"announcements": Table(_ANNOUNCEMENT_SCHEMA)}
ORPHAN_TABLES = {"owners": Table(_OWNER_SCHEMA), "unmatched": Table(_ORPHAN_SCHEMA)}


def _update_distribution(base: Version, batch: DataFrame, progress: Properties) -> None:
    # A crash between the two commits is safe because applying a load is idempotent.
    publish_distribution(apply_load(base, batch), progress)


def track_categories(
    stored_df: DataFrame, staged_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Start a job that updates ``distribution`` as staged rows change the stored entities."""
    store = open_counts_store(stored_df, folder)
    initial_version = store.current()
    if not initial_version.paths("distribution"):
        publish_distribution(initial_version, properties={})
    return start_job("track_categories", staged_df, store, _update_distribution, every)


def announce_new_abilities(
    stored_df: DataFrame, staged_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Append the first occurrence of each ability not in ``stored_df`` to ``announcements``.

    Both DataFrames need a ``kind`` column. Rows arrive in ``stage_id`` order, so deduplication
    within a batch keeps the lowest ``stage_id``.
    """
    key_cols = ["id", "kind"]

    def append_new_abilities(
        base: Version, batch: DataFrame, progress: Properties
    ) -> None:
        existing_keys_df = stored_df.select(*key_cols).union(
            base.read("announcements").select(*key_cols)
        )
        new_abilities_df = first_per_key(batch, key_cols, ["stage_id"]).join(
            prefilter_by_keys(existing_keys_df, batch, key_cols), key_cols, "left_anti"
        )
        base.store.commit(
            base, append={"announcements": new_abilities_df}, properties=progress
        )

    candidates_df = (
        staged_df.filter("id IS NOT NULL AND entity_id IS NOT NULL")
        .withColumn("name", normalize_ability_name())
        .select(*_ANNOUNCEMENT_SCHEMA.names)
    )
    store = TableStore(staged_df.sparkSession, folder, ANNOUNCEMENT_TABLES)
    return start_job(
        "announce_new_abilities", candidates_df, store, append_new_abilities, every
    )


def _match_owners(base: Version, batch: DataFrame, progress: Properties) -> None:
    with cached(batch) as cached_df:
        new_owners_df = cached_df.filter(
            "kind = 'entity' AND id IS NOT NULL"
        ).selectExpr("extraction_date", "id AS entity_id")
        abilities_df = cached_df.filter("kind != 'entity'")
        # Existing orphans matched none of the stored owners, so look up only the new rows' keys.
        existing_owners_df = prefilter_by_keys(
            base.read("owners"), abilities_df, _OWNER_SCHEMA.names
        )
        unmatched_df = SkewAwareLookup(
            new_owners_df.unionByName(existing_owners_df), _OWNER_SCHEMA.names
        ).join(base.read("unmatched").unionByName(abilities_df), "left_anti")
        base.store.commit(
            base,
            replace={"unmatched": unmatched_df.distinct()},
            append={"owners": new_owners_df.distinct()},
            properties=progress,
        )


def watch_orphans(
    staged_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Track ability rows with no owner row for the same extraction date in ``unmatched``.

    ``staged_df`` is the union of all three feeds, tagged by ``kind``. A row is removed from the
    table as soon as its owner arrives, no matter how late.
    """
    store = TableStore(staged_df.sparkSession, folder, ORPHAN_TABLES)
    return start_job(
        "watch_orphans",
        staged_df.select(*_ORPHAN_SCHEMA.names),
        store,
        _match_owners,
        every,
    )
