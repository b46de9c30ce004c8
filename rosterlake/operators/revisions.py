"""Detection of ability name, description and owner changes, which insert-only silver omits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr

from rosterlake.model import SNAPSHOT_KEY
from rosterlake.operators.documents import (
    explode_abilities,
    explode_entries,
    filter_valid_entries,
)
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.snapshots import with_steps


def _extract_ability_listings(archive: DataFrame) -> DataFrame:
    """Extract every ability listing that has an id, with its snapshot and date in mergeable form.

    The snapshot is encoded as one bit in ``snapshots``, a bitmask for a 64-snapshot ``period``.
    """
    step_lookup = SkewAwareLookup(
        with_steps(archive.select(*SNAPSHOT_KEY).distinct()), SNAPSHOT_KEY
    )
    entries = step_lookup.join(filter_valid_entries(explode_entries(archive)))
    abilities = explode_abilities(entries, keep=["step", "extraction_date"]).filter(
        "id IS NOT NULL"
    )
    return abilities.selectExpr(
        "*",
        "step div 64 AS period",
        "shiftleft(1L, step % 64) AS snapshots",
        "extraction_date AS first_seen",
        "extraction_date AS last_seen",
    )


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _aggregate_listings(listings: DataFrame, *keys: str) -> DataFrame:
    """Group listings by ability and ``keys``, merging their snapshot bitmasks and date ranges."""
    snapshot_mask = bit_or("snapshots").alias("snapshots")
    return listings.groupBy("id", "kind", *keys).agg(
        snapshot_mask, *_first_last_seen_aggs()
    )


def find_ability_revisions(archive: DataFrame) -> DataFrame:
    """Find abilities that were listed with more than one name, description or owner.

    Four distinct counts would make Spark shuffle every listing five times. Most listings are
    duplicates, so they are first aggregated into variants, and only the variants are unpivoted
    into the four counted attributes.
    """
    variants = _aggregate_listings(
        _extract_ability_listings(archive), "name", "description", "entity_id", "period"
    )
    unpivoted_df = variants.selectExpr(
        "*",
        """stack(4,
            'name', name,
            'description', description,
            'owner', string(entity_id),
            'period', string(period)
        ) AS (facet, value)""",
    )
    return (
        _aggregate_listings(unpivoted_df.filter("value IS NOT NULL"), "facet", "value")
        .groupBy("kind", "id")
        .agg(
            expr("count_if(facet = 'name') AS name_count"),
            expr("count_if(facet = 'description') AS description_count"),
            expr("count_if(facet = 'owner') AS owner_count"),
            expr(
                "sum(if(facet = 'period', bit_count(snapshots), 0)) AS snapshot_count"
            ),
            *_first_last_seen_aggs(),
        )
        .filter("greatest(name_count, description_count, owner_count) > 1")
    )
