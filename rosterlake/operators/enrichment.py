"""Enrich entities by filling one source's missing values from the other sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullifzero,
    struct,
    when,
)

from rosterlake.model import ENTITY_VALUE_COLUMNS, SNAPSHOT_KEY
from rosterlake.operators.history import sightings
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.ordering import last_per_key
from rosterlake.sources.scratch import materialize

# Sources ordered from most to least trusted.
SOURCE_PRIORITY = ("catalog", "publisher", "preview")


def _get_latest_pages_per_source(archive_df: DataFrame) -> DataFrame:
    join_keys = ["source", *SNAPSHOT_KEY]
    snapshots_df = archive_df.select(*join_keys).distinct()
    latest_df = materialize(
        last_per_key(snapshots_df, ["source"], SNAPSHOT_KEY), "latest"
    )
    # Unlike the join, this filter is pushed down to the scan, which can then skip older payloads.
    min_extraction_date = latest_df.agg(F.min("extraction_date")).scalar()
    recent_df = archive_df.filter(col("extraction_date") >= min_extraction_date)
    return SkewAwareLookup(latest_df, join_keys).join(recent_df, "left_semi")


def merge_sources(
    archive_df: DataFrame, source_priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Merge the latest snapshot of every source into one row per entity.

    Each column takes its value from the highest-priority source where it is not null. Sources not
    in ``source_priority`` rank last, in bytewise order.
    """
    explicit_rank = nullifzero(
        array_position(lit(list(source_priority)), col("source"))
    )
    rank = coalesce(explicit_rank, lit(len(source_priority) + 1))

    def select_by_priority(col_name: str) -> Column:
        return F.min(
            when(isnotnull(col_name), struct("rank", "source", col_name))
        ).alias(col_name)

    merged_df = (
        sightings(_get_latest_pages_per_source(archive_df))
        .withColumn("rank", rank)
        .groupBy("id")
        .agg(
            *map(select_by_priority, ENTITY_VALUE_COLUMNS),
            count("*").alias("source_count"),
        )
    )
    return merged_df.selectExpr(
        "id",
        *(f"{name}.{name}" for name in ENTITY_VALUE_COLUMNS),
        *(f"{name}.source AS {name}_source" for name in ENTITY_VALUE_COLUMNS),
        "source_count",
    )
