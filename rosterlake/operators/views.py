"""Gold views: counts, name lists and distributions over the silver tables.

Each view is defined once, as Spark SQL over the tables ``entity``, ``power``, ``gadget`` and
``snapshots``. The functions here apply a definition to DataFrames, and the publishing job stores the
same SQL alongside the layers. Both only build a query plan, so no view is computed until it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from rosterlake.functions.collation import COLLATION, folded
from rosterlake.functions.numbers import percentage
from rosterlake.model import TIER_ORDER, UNKNOWN, Catalogue
from rosterlake.operators import labels

# Aggregate abilities before the join so it stays one-to-one, however many an entity has.
_KIT_SIZES_SQL = """
    SELECT id, name, tier, category,
           coalesce(power_count, 0) AS power_count,
           coalesce(gadget_count, 0) AS gadget_count,
           coalesce(power_count + gadget_count, 0) AS total_abilities
    FROM entity LEFT JOIN (
        SELECT entity_id, count_if(is_power) AS power_count, count_if(NOT is_power) AS gadget_count
        FROM (
            SELECT entity_id, true AS is_power FROM power
            UNION ALL SELECT entity_id, false FROM gadget
        )
        GROUP BY entity_id
    ) ON id = entity_id"""

_DASHBOARD_SUMMARY_SQL = f"""
    SELECT coalesce(sum(entities), 0) AS total_entities,
           sum(powers) AS total_powers,
           sum(gadgets) AS total_gadgets,
           count(DISTINCT category COLLATE {COLLATION}) AS total_categories,
           count(DISTINCT tier COLLATE {COLLATION}) AS total_tiers,
           max(extracted) AS last_update
    FROM (
        SELECT category, tier, count(*), 0, 0, NULL FROM entity GROUP BY category, tier
        UNION ALL SELECT NULL, NULL, 0, count(*), 0, NULL FROM power
        UNION ALL SELECT NULL, NULL, 0, 0, count(*), NULL FROM gadget
        UNION ALL SELECT NULL, NULL, 0, 0, 0, max(extraction_date) FROM snapshots
    ) AS parts(category, tier, entities, powers, gadgets, extracted)"""


def order_by_measure_desc(measure: str) -> list[Column]:
    """Return the sort order of the per-entity views: ``measure`` descending, then name, then id."""
    return [desc(measure), folded("name"), col("id")]


def _order_by_measure_sql(per_entity_sql: str, measure: str) -> str:
    return (
        f"{per_entity_sql}\n    ORDER BY {measure} DESC, name COLLATE {COLLATION}, id"
    )


def name_chunks_sql(rows_sql: str, group_keys: str, order_by: str) -> str:
    """Build SQL that aggregates each group's names into chunks (``piece``) ordered by ``slice_no``.

    ``order_by`` must start with the group and have no ties. Each chunk holds a group's rows from one
    range partition, so the sort is balanced across tasks even when the groups are skewed.
    """
    return f"""
        SELECT {group_keys}, slice_no, count(*) AS size,
               listagg(name, ', ') WITHIN GROUP (ORDER BY {order_by}) AS piece
        FROM (
            SELECT *, spark_partition_id() AS slice_no
            FROM (SELECT /*+ REPARTITION_BY_RANGE({order_by}) */ * FROM ({rows_sql}))
        )
        GROUP BY {group_keys}, slice_no"""


_CONCAT_CHUNKS_SQL = "listagg(piece, ', ') WITHIN GROUP (ORDER BY slice_no)"


def _group_members_sql(label: str, position_sql: str) -> str:
    """Build SQL that adds each entity's group ``position`` and display label (``shown``)."""
    return f"""
        SELECT id, name, entity.{label}, position, coalesce(places.{label}, '{UNKNOWN}') AS shown
        FROM entity JOIN (
            SELECT spelling, {label}, {position_sql} AS position
            FROM (
                SELECT spelling, min(spelling) OVER alike AS {label},
                       sum(size) OVER alike AS entity_count
                FROM (SELECT {label} AS spelling, count(*) AS size FROM entity GROUP BY {label})
                WINDOW alike AS (PARTITION BY spelling COLLATE {COLLATION})
            )
        ) AS places ON entity.{label} <=> spelling"""


def _group_name_lists_sql(label: str, position_sql: str) -> str:
    """Build SQL for each group's name list; range-partitioning the chunks avoids a final shuffle."""
    members_sql = f"""
        SELECT position, shown, name COLLATE {COLLATION} AS folded_name, name, id
        FROM ({_group_members_sql(label, position_sql)})"""
    chunks_sql = name_chunks_sql(
        members_sql, "position, shown", "position, folded_name, name, id"
    )
    return f"""
    SELECT position, shown AS {label}, sum(size) AS entity_count, {_CONCAT_CHUNKS_SQL} AS entities
    FROM (SELECT /*+ REPARTITION_BY_RANGE(position) */ * FROM ({chunks_sql}))
    GROUP BY position, shown
    ORDER BY position"""


def _abilities_per_entity_sql(kind: str) -> str:
    chunks_sql = name_chunks_sql(
        f"SELECT entity_id, id, name FROM {kind}", "entity_id", "entity_id, id"
    )
    per_entity_sql = f"""
    SELECT /*+ MERGE(kits) */ id, name, tier, category,
           coalesce(kits.size, 0) AS {kind}_count, kits.names AS {kind}s
    FROM entity LEFT JOIN (
        SELECT entity_id, sum(size) AS size, {_CONCAT_CHUNKS_SQL} AS names
        FROM ({chunks_sql})
        GROUP BY entity_id
    ) AS kits ON id = entity_id"""
    return _order_by_measure_sql(per_entity_sql, f"{kind}_count")


def _shares_sql(counts_sql: str, label: str) -> str:
    percentage_sql = percentage("entity_count", labels.TOTAL_ENTITIES_SQL)
    return f"""
        SELECT * FROM (SELECT {label}, entity_count AS count, {percentage_sql} AS percentage FROM {counts_sql})
        WHERE {label} IS NOT NULL"""


def _distribution_sql(label: str, position_sql: str) -> str:
    counts_sql = f"""(
            SELECT min({label}) AS {label}, sum(size) AS entity_count
            FROM (SELECT {label}, count(*) AS size FROM entity GROUP BY {label})
            GROUP BY {label} COLLATE {COLLATION})"""
    return f"""
    SELECT *, {position_sql} AS position FROM ({_shares_sql(counts_sql, label)})
    ORDER BY position"""


def _tier_position_sql(ladder: Sequence[str]) -> str:
    return labels.position_by_label_order_sql("tier", [*ladder, UNKNOWN])


def build_view_definitions(ladder: Sequence[str] = TIER_ORDER) -> dict[str, str]:
    """Return the SQL definitions of the eight gold views, keyed by view name."""
    position_by_count = labels.position_by_size_sql("category", size="count")
    return {
        "entities_by_category": _group_name_lists_sql(
            "category", labels.position_by_size_sql("category")
        ),
        "entities_by_tier": _group_name_lists_sql("tier", _tier_position_sql(ladder)),
        "gadgets_per_entity": _abilities_per_entity_sql("gadget"),
        "powers_per_entity": _abilities_per_entity_sql("power"),
        "entity_statistics": _order_by_measure_sql(_KIT_SIZES_SQL, "total_abilities"),
        "dashboard_summary": _DASHBOARD_SUMMARY_SQL,
        "category_distribution": _distribution_sql("category", position_by_count),
        "tier_distribution": _distribution_sql(
            "tier", labels.position_by_label_order_sql("tier", ladder)
        ),
    }


def _evaluate_view(definition: str, **tables: DataFrame) -> DataFrame:
    """Apply a view definition to the given DataFrames, shadowing session tables of the same name."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    template = definition.replace("{", "{{").replace("}", "}}")
    return next(iter(tables.values())).sparkSession.sql(
        f"WITH {ctes} {template}", **tables
    )


def entities_by_category(entities_df: DataFrame) -> DataFrame:
    """Return the entity count and sorted names per category, largest category first."""
    return _evaluate_view(
        build_view_definitions()["entities_by_category"], entity=entities_df
    )


def entities_by_tier(
    entities_df: DataFrame, ladder: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Return the entity count and sorted names per tier, in tier order with Unknown last."""
    return _evaluate_view(
        build_view_definitions(ladder)["entities_by_tier"], entity=entities_df
    )


def with_tier_position(
    entities_df: DataFrame, ladder: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Return each entity with ``tier_position``, its tier's position in ``entities_by_tier``."""
    members_df = _evaluate_view(
        _group_members_sql("tier", _tier_position_sql(ladder)), entity=entities_df
    )
    return members_df.selectExpr("id", "name", "tier", "position AS tier_position")


def aggregate_abilities_per_entity(
    entities_df: DataFrame, abilities_df: DataFrame, kind: str
) -> DataFrame:
    """Return each entity with the count and names (in id order) of its abilities of one kind."""
    return _evaluate_view(
        _abilities_per_entity_sql(kind), entity=entities_df, **{kind: abilities_df}
    )


def compute_kit_sizes(catalogue: Catalogue) -> DataFrame:
    """Return each entity with ``power_count``, ``gadget_count`` and ``total_abilities``, unsorted."""
    return _evaluate_view(_KIT_SIZES_SQL, **catalogue.tables())


def entity_statistics(catalogue: Catalogue) -> DataFrame:
    """Return the power, gadget and total ability counts per entity, highest total first."""
    return _evaluate_view(
        build_view_definitions()["entity_statistics"], **catalogue.tables()
    )


def dashboard_summary(catalogue: Catalogue, snapshots_df: DataFrame) -> DataFrame:
    """Return the catalogue totals and the latest ``extraction_date`` of the given snapshots or pages.

    The result always has exactly one row.
    """
    return _evaluate_view(
        _DASHBOARD_SUMMARY_SQL, snapshots=snapshots_df, **catalogue.tables()
    )


def distribution(counts_df: DataFrame, label: str) -> DataFrame:
    """Convert label counts to a percentage per non-null label; the total includes null labels."""
    return _evaluate_view(_shares_sql("counts", label), counts=counts_df)


def category_distribution(entities_df: DataFrame) -> DataFrame:
    """Return each category's percentage of all entities, largest first."""
    return _evaluate_view(
        build_view_definitions()["category_distribution"], entity=entities_df
    )


def tier_distribution(
    entities_df: DataFrame, ladder: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Return each tier's percentage of all entities, in tier order."""
    return _evaluate_view(
        build_view_definitions(ladder)["tier_distribution"], entity=entities_df
    )
