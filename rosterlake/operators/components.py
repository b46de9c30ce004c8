"""Connected components using randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration
merges every node into the neighbour with the smallest hash. This removes a constant fraction of the
nodes regardless of topology, so a chain of n nodes takes O(log n) iterations rather than n.

Every join has a materialized table on one side and a fresh shuffle on the other, so adaptive query
execution can split the skewed partition of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from rosterlake.sources.scratch import materialize, working_tables


def _find_merge_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest sort key among itself and its neighbours.

    The first iteration orders by id instead of hash: most inputs are star graphs centred on their
    smallest id, and this collapses them in one step.
    """
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, target)"
    )
    sort_key = xxhash64(lit(iteration), "target") if iteration else col("target")
    return candidates_df.groupBy("node").agg(min_by("target", sort_key).alias("target"))


def _contract_edges(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint, other in ("ab", "ba"):
        edges_df = edges_df.join(
            targets_df.toDF(endpoint, "target"), endpoint
        ).selectExpr(f"target AS {endpoint}", other)
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of edges ``(a, b)`` with its component's ``least`` node and ``size``."""
    with working_tables(edges_df.sparkSession, "contraction") as checkpoint:
        edges_df = checkpoint(edges_df)
        merge_maps = [checkpoint(_find_merge_targets(edges_df, 0))]
        while not (
            edges_df := checkpoint(_contract_edges(edges_df, merge_maps[-1]))
        ).isEmpty():
            merge_maps.append(
                checkpoint(_find_merge_targets(edges_df, len(merge_maps)))
            )

        roots_df = merge_maps.pop()
        for targets_df in reversed(merge_maps):
            joined_df = targets_df.join(
                roots_df.toDF("target", "root"), "target", "left"
            )
            roots_df = joined_df.selectExpr("node", "coalesce(root, target) AS target")
        roots_df = checkpoint(roots_df)
        agg_exprs = F.min("node").alias("least"), count("*").alias("size")
        components_df = checkpoint(roots_df.groupBy("target").agg(*agg_exprs))
        return materialize(
            roots_df.join(components_df, "target").drop("target"), "components"
        )
