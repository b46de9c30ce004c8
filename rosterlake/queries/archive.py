"""Queries over API responses and the bronze archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import ABILITY_VALUE_COLUMNS, ENTITY_VALUE_COLUMNS
from rosterlake.operators import documents, drift, profiling, snapshots
from rosterlake.operators.responses import validate_responses
from rosterlake.sources.landing import read_landing, write_landing
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.tables import read_bronze, read_table

_PLACE = ("snapshot_id", "page_no", "pos")


def landing_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each response to a landing file, read it back, and return its size and checksum.

    Responses without a body are skipped regardless of status. The ids are parsed from the file
    path. ``payload_bytes`` and ``payload_md5`` can be used to verify a byte-exact round trip.
    """
    landing_dir = create_scratch_folder(spark, "landing")
    write_landing(read_table(spark, data_dir, "api_responses"), landing_dir)
    return read_landing(spark, landing_dir).selectExpr(
        "response_id",
        "run_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "md5(payload) AS payload_md5",
    )


def response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each API response and its run for ingestion into bronze.

    Returns one row per distinct response. ``reject_reason`` is ``no_response`` for a timeout,
    ``http_error`` for a status of 400 to 599, and ``invalid_json`` if the body is not a single JSON
    value. Any failure sets ``run_accepted`` to false for the whole run, because entities missing
    from an incomplete snapshot would appear to be deleted.
    """
    return validate_responses(read_table(spark, data_dir, "api_responses"))


def bronze_latest(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return all pages of the latest snapshot, optionally restricted to one ``source``.

    Snapshots are ordered by extraction date, with ties going to the higher id, so a late-arriving
    snapshot does not supersede newer data. Raises ``EmptyArchiveError`` if there is no snapshot.
    """
    pages = snapshots.get_latest_pages(read_bronze(spark, data_dir), source)
    return pages.select(
        "page_no", "snapshot_id", "source", "extraction_date", "payload"
    )


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrupt flag and the entry and ability counts for each bronze page.

    Counts include invalid and duplicate elements, and are zero for corrupt pages.
    """
    return documents.summarize_pages(read_bronze(spark, data_dir))


def entity_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all bronze entries, including invalid ones, into rows with their source position.

    ``pos`` is the zero-based index within the page. Strings are decoded but not trimmed or
    truncated, and missing fields are null. Corrupt pages produce no rows.
    """
    entries = documents.explode_entries(read_bronze(spark, data_dir), ability_fields=())
    return entries.filter("pos IS NOT NULL").select(
        *_PLACE, "id", *ENTITY_VALUE_COLUMNS
    )


def ability_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all bronze powers and gadgets into rows with their source position and owner id.

    Rows are not filtered or deduplicated, so the result includes abilities with a null id and
    abilities of invalid entries.
    """
    abilities = documents.explode_abilities(
        documents.explode_entries(read_bronze(spark, data_dir))
    )
    return abilities.select(
        *_PLACE, "kind", "ability_pos", "id", *ABILITY_VALUE_COLUMNS
    )


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot and report whether it is loadable, with error and warning counts.

    Returns one row per snapshot. Corrupt pages and invalid entries block the load; ``repeated_ids``
    and ``idless_abilities`` are only warnings.
    """
    return snapshots.validate_snapshots(read_bronze(spark, data_dir))


def archive_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source position and rejection reason of each invalid page, entry and ability.

    This is a dry run showing the rows that a lenient rebuild would quarantine. ``reason`` is
    ``corrupt_page``, ``invalid_owner``, or a column name followed by the violated constraint, such
    as ``name_max_length``.
    """
    entries = snapshots.parse_entries_with_checks(
        read_bronze(spark, data_dir), ability_fields=["id"]
    )
    return snapshots.get_invalid_records(entries)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling where and when each source sends each JSON key.

    Returns one row per source, document ``level`` and key with at least one non-null value.
    ``known`` is false for keys that loads ignore, such as new or renamed keys.
    """
    return drift.profile_key_usage(read_bronze(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freshness and extraction cadence metrics for each source.

    ``behind_seconds`` is the lag behind the freshest source, and ``longest_gap_seconds`` is the
    longest interval between consecutive snapshots. A snapshot is late if one with a later
    extraction date was ingested before it.
    """
    return profiling.compute_source_freshness(read_bronze(spark, data_dir))


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate pages and bytes in each snapshot.

    Returns one row per snapshot. A page is a duplicate if an earlier page from any source has an
    identical payload. The sum over all snapshots is the space that deduplicating bronze would save.
    """
    return profiling.count_duplicate_payloads(read_bronze(spark, data_dir))
