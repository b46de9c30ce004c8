"""Snapshot selection and validation.

A *snapshot* is the set of pages that share a ``snapshot_id`` and an ``extraction_date``. Snapshots
are ordered by date, then by id. A snapshot with a corrupt page or an invalid entry is not loadable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, expr, row_number, zeroifnull

from rosterlake.functions.aggregates import alias_aggregates, sums
from rosterlake.functions.json_text import parse_integer_id
from rosterlake.functions.times import timestamp_literal
from rosterlake.model import ABILITY_KINDS, SNAPSHOT_KEY
from rosterlake.operators.documents import (
    ABILITY_FIELDS,
    flatten_to_records,
    explode_entries,
    filter_valid_entries,
)
from rosterlake.operators.joins import SkewAwareLookup

# SQL predicate on a snapshot's validation metrics; true if the snapshot can be loaded.
LOADABLE_CONDITION = "corrupt_pages = 0 AND invalid_entries = 0"

# Aggregate expression for each metric, over the output of ``parse_entries_with_checks``.
_VALIDATION_METRICS = {
    "corrupt_pages": "count_if(corrupt)",
    "entry_count": "count(pos)",
    "invalid_entries": "count(fault)",
    "idless_abilities": "sum(idless_abilities)",
}


class EmptyArchiveError(LookupError):
    """Raised when a snapshot is requested but the archive contains none."""


class Snapshot(NamedTuple):
    """The key that identifies a snapshot."""

    extraction_date: datetime
    snapshot_id: int

    def pages(self, archive: DataFrame) -> DataFrame:
        """Return this snapshot's pages. Predicate pushdown skips other snapshots' payloads."""
        matches_date = col("extraction_date") == timestamp_literal(self.extraction_date)
        return archive.filter(matches_date & (col("snapshot_id") == self.snapshot_id))


def get_latest_snapshot(archive: DataFrame) -> Snapshot:
    """Return the latest snapshot, or raise ``EmptyArchiveError`` if there is none."""
    latest_row = archive.select(*SNAPSHOT_KEY).orderBy(*map(desc, SNAPSHOT_KEY)).first()
    if latest_row is None:
        raise EmptyArchiveError(
            "The archive has no matching snapshot; run an extraction first"
        )
    return Snapshot(*latest_row)


def filter_by_source(archive: DataFrame, source: str | None) -> DataFrame:
    """Return the pages from ``source``, or all pages if it is ``None``."""
    return archive if source is None else archive.filter(col("source") == source)


def get_latest_pages(archive: DataFrame, source: str | None = None) -> DataFrame:
    """Return the pages of the latest snapshot, optionally restricted to one ``source``."""
    pages = filter_by_source(archive, source)
    return get_latest_snapshot(pages).pages(pages)


def get_latest_pages_or_empty(archive: DataFrame) -> DataFrame:
    """Return the pages of the latest snapshot, or an empty DataFrame if the archive is empty."""
    try:
        return get_latest_pages(archive)
    except EmptyArchiveError:
        return archive


def with_steps(snapshots: DataFrame) -> DataFrame:
    """Add ``step``, a one-based row number in snapshot order. Expects one row per snapshot."""
    return snapshots.withColumn(
        "step", row_number().over(Window.orderBy(*SNAPSHOT_KEY))
    )


def flag_loadable_snapshots(entries: DataFrame) -> DataFrame:
    """Compute ``loadable`` per snapshot of ``explode_entries`` output without reading abilities."""
    is_loadable = expr("every(NOT corrupt AND fault IS NULL) AS loadable")
    return entries.groupBy(*SNAPSHOT_KEY).agg(is_loadable)


def parse_entries_with_checks(
    pages: DataFrame, ability_fields: Sequence[str] = ABILITY_FIELDS
) -> DataFrame:
    """Run ``explode_entries`` and add ``idless_abilities``, the count of abilities without an id.

    The count is computed during parsing, so a load can validate its cached entries by reading four
    small columns and no ability data.
    """

    def count_missing_ids(kind: str) -> Column:
        missing_ids = F.filter(
            f"{kind}.id", lambda raw_id: parse_integer_id(raw_id).isNull()
        )
        return zeroifnull(array_size(missing_ids))

    entries = explode_entries(pages, ability_fields)
    return entries.withColumn(
        "idless_abilities", sum(map(count_missing_ids, ABILITY_KINDS))
    )


def aggregate_validation_metrics(entries: DataFrame) -> DataFrame:
    """Count entries and validation failures per snapshot of ``parse_entries_with_checks`` rows."""
    return entries.groupBy(*SNAPSHOT_KEY).agg(*alias_aggregates(_VALIDATION_METRICS))


def get_invalid_records(entries: DataFrame) -> DataFrame:
    """Return the location, ``kind`` and ``reason`` of every invalid page, entry and ability.

    Expects ``parse_entries_with_checks`` output. Only the few entries with errors are flattened.
    """
    entries_with_errors = entries.filter(
        "corrupt OR fault IS NOT NULL OR idless_abilities > 0"
    )
    invalid_records = flatten_to_records(entries_with_errors).filter(
        "fault IS NOT NULL"
    )
    return invalid_records.selectExpr(
        "snapshot_id",
        "extraction_date",
        "page_no",
        "pos",
        "kind",
        "ability_pos",
        "fault AS reason",
    )


def filter_entries_by_snapshots(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the valid entries that belong to one of ``snapshots``."""
    snapshot_lookup = SkewAwareLookup(snapshots.select(*SNAPSHOT_KEY), SNAPSHOT_KEY)
    return snapshot_lookup.join(filter_valid_entries(entries), "left_semi")


def validate_snapshots(archive: DataFrame) -> DataFrame:
    """Dry-run the load validation and return one row of metrics per snapshot.

    Metrics are first aggregated per entity id, so the same pass also detects duplicate ids.
    """
    metrics = {"page_count": "count_if(coalesce(pos, 0) = 0)", **_VALIDATION_METRICS}
    entries = parse_entries_with_checks(archive, ability_fields=["id"])
    entity_metrics = entries.groupBy(*SNAPSHOT_KEY, "id").agg(
        *alias_aggregates(metrics)
    )
    snapshot_metrics = entity_metrics.groupBy(*SNAPSHOT_KEY).agg(
        *sums(metrics),
        expr("count_if(id IS NOT NULL AND entry_count > 1) AS repeated_ids"),
    )
    return snapshot_metrics.selectExpr(
        "snapshot_id",
        "extraction_date",
        "page_count",
        "corrupt_pages",
        "entry_count",
        "invalid_entries",
        "repeated_ids",
        "idless_abilities",
        f"{LOADABLE_CONDITION} AS loadable",
    )
