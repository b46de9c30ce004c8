"""Approximate distinct counts, text length quantiles and heavy hitters from fixed-size sketches.

Each function makes a single pass over its input and shuffles only the sketches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from rosterlake.model import union_tagged
from rosterlake.operators.documents import flatten_to_records, explode_entries

# 2^15 registers give a standard error of about 0.6% on distinct counts.
_HLL_LG_CONFIG_K = 15

# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Each task builds a sketch and one task merges them all, so cap their number for large inputs.
_MAX_SKETCHES = 10_000

# HyperLogLog sketches use a two-level merge instead, so page parsing parallelism is not capped.
_MERGE_GROUPS = 256


def estimate_distinct_ids(archive: DataFrame) -> DataFrame:
    """Count entries and estimate distinct entities, powers and gadgets, per source and overall.

    HyperLogLog sketches are built per source and unioned for the overall row, avoiding a rescan.
    """
    records = flatten_to_records(explode_entries(archive, ability_fields=["id"]))
    records = records.select("source", "kind", "id").withColumn(
        "task", spark_partition_id()
    )
    sketches = records.groupBy("source", "kind", col("task") % _MERGE_GROUPS).agg(
        count("*").alias("rows"), hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch")
    )
    # Add a placeholder so that the overall row exists even when the archive is empty.
    placeholder_df = archive.sparkSession.sql("SELECT 'all' AS level")
    sketches_by_level = sketches.selectExpr(
        "stack(2, 'source', source, 'all', NULL) AS (level, source)",
        "kind",
        "rows",
        "sketch",
    ).unionByName(placeholder_df, allowMissingColumns=True)

    def estimate_distinct(kind: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(expr(f"if(kind = '{kind}', sketch, NULL)"))
        )

    return sketches_by_level.groupBy("level", "source").agg(
        expr("sum(if(kind = 'entity', rows, 0)) AS entry_count"),
        estimate_distinct("entity").alias("approx_entities"),
        estimate_distinct("power").alias("approx_powers"),
        estimate_distinct("gadget").alias("approx_gadgets"),
    )


def estimate_length_quantiles(
    text_dfs: Mapping[str, DataFrame], percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute count, max length and approximate length percentiles per single-column DataFrame."""
    lengths = union_tagged(
        "field",
        {
            name: df.select(length(df[0]).alias("length"))
            for name, df in text_dfs.items()
        },
    )
    percentiles = percentile_approx(
        "length", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    length_stats = (
        lengths.filter("length IS NOT NULL")
        .coalesce(_MAX_SKETCHES)
        .groupBy("field")
        .agg(
            count("*").alias("value_count"),
            F.max("length").cast("bigint").alias("max_length"),
            percentiles.cast("array<bigint>").alias("lengths"),
        )
    )
    exploded_percentiles = explode(map_from_arrays(lit(list(percents)), "lengths"))
    return length_stats.select(
        "*", exploded_percentiles.alias("percent", "approx_length")
    ).select("field", "percent", "value_count", "max_length", "approx_length")


def find_frequent_owners(abilities: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find owners with at least ``min_share`` of a kind's rows; none with under half that share.

    A single pass builds a fixed-size frequent-items sketch. It tracks enough owners to keep the
    count error below 10% of ``min_share``, so a threshold at 75% of it separates the two cases.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    top_k_df = (
        abilities.filter("entity_id IS NOT NULL")
        .coalesce(_MAX_SKETCHES)
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k(entity_id, {top_k}, {max_items_tracked}) AS top"),
            count("*").alias("total_rows"),
        )
    )
    owners = top_k_df.selectExpr(
        "kind", "inline(top) AS (entity_id, approx_rows)", "total_rows"
    )
    return owners.filter(col("approx_rows") >= col("total_rows") * (0.75 * min_share))
