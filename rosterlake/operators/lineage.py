"""Group entities that are connected by shared or transferred abilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rosterlake.operators.components import connected_components
from rosterlake.operators.documents import explode_entries, get_valid_records
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.sources.scratch import materialize


def _build_edges(ownership_df: DataFrame) -> DataFrame:
    """Link each owner of a shared ability to its lowest-id owner: a star graph, not all pairs."""
    shared_abilities_df = (
        ownership_df.groupBy("id", "kind")
        .agg(F.min("entity_id").alias("hub"), count("*").alias("owners"))
        .filter("owners > 1")
        .drop("owners")
    )
    owners_with_hub_df = SkewAwareLookup(shared_abilities_df, ["id", "kind"]).join(
        ownership_df
    )
    return (
        owners_with_hub_df.filter("entity_id != hub")
        .selectExpr("hub AS a", "entity_id AS b")
        .distinct()
    )


def compute_lineage_groups(archive_df: DataFrame) -> DataFrame:
    """Return every entity with the minimum id and the size of its lineage group.

    Two entities are linked if both ever listed the same ability. Each connected component is a group.
    """
    records_df = get_valid_records(explode_entries(archive_df, ability_fields=["id"]))
    record_keys_df = materialize(
        records_df.select("kind", "id", "entity_id").distinct(), "listings"
    )
    components_df = connected_components(
        _build_edges(record_keys_df.filter("kind != 'entity'"))
    )
    return (
        record_keys_df.filter("kind = 'entity'")
        .join(components_df, expr("id = node"), "left")
        .selectExpr(
            "id", "coalesce(least, id) AS group_id", "coalesce(size, 1) AS group_size"
        )
    )
