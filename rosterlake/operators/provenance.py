"""Row-level lineage from stored rows to the archived pages that contain their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex

from rosterlake.functions.aggregates import alias_aggregates
from rosterlake.functions.rules import normalize_ability_name
from rosterlake.model import ENTRY_ORDER, Catalogue, union_all
from rosterlake.operators.documents import (
    RECORD_VALUES,
    explode_entries,
    get_valid_records,
)

# Digests are incompressible and dominate the shuffle size. They are only compared within the same
# kind and id, where SHA-256 truncated to 128 bits has a collision probability of 2^-128.
_DIGEST_BYTES = 16


def _with_digest(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Hash the values that a load would store for each record into a single ``digest`` column."""
    normalized_df = records.withColumns(
        {
            "name": normalize_ability_name(),
            "entity_id": expr("if(kind = 'entity', NULL, entity_id)"),
        }
    )
    digest = unhex(sha2(to_json(struct(*RECORD_VALUES)), 256)).substr(1, _DIGEST_BYTES)
    return normalized_df.withColumn("digest", digest).selectExpr(
        "id", "kind", "digest", *extra_columns
    )


def trace_provenance(catalogue: Catalogue, archive: DataFrame) -> DataFrame:
    """Count each stored row's id matches and value matches in the archive, and locate the first.

    Archived records and stored rows are matched by a union and aggregation instead of a join, so
    pages are parsed once, no text is shuffled, and hot ids are pre-aggregated before the shuffle.
    Grouping by ``kind`` first produces long runs in the shuffle data, which compress well.
    """
    location_expr = f"struct({', '.join(ENTRY_ORDER)}, source) AS place"
    occurrences = _with_digest(
        get_valid_records(explode_entries(archive)), location_expr
    )
    digest_aggs = {
        "is_stored": "count(is_stored) > 0",
        "sightings": "count(place)",
        "first_place": "min(place)",
        "last_date": "max(place.extraction_date)",
    }
    id_aggs = {
        "sighting_count": "sum(sightings)",
        "matches": "max(if(is_stored, struct(sightings, first_place, last_date), NULL))",
    }
    return (
        union_all([occurrences, _with_digest(catalogue.stacked(), "true AS is_stored")])
        .groupBy("kind", "id", "digest")
        .agg(*alias_aggregates(digest_aggs))
        .groupBy("kind", "id")
        .agg(*alias_aggregates(id_aggs))
        .filter("matches IS NOT NULL")
        .selectExpr(
            "kind",
            "id",
            """CASE
                WHEN matches.sightings > 0 THEN 'traced'
                WHEN sighting_count > 0 THEN 'other_values'
                ELSE 'not_archived'
            END AS status""",
            "sighting_count",
            "matches.sightings AS match_count",
            *(
                f"matches.first_place.{field}"
                for field in ("source", "snapshot_id", "page_no", "pos")
            ),
            "matches.last_date AS last_confirmed",
        )
    )
