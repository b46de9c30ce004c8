"""Gold view queries and ad hoc SQL over the views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.collation import COLLATION
from rosterlake.model import FULL_KIT_SIZE
from rosterlake.operators import views
from rosterlake.plans.publishing import register_views
from rosterlake.sources.tables import (
    read_bronze,
    read_entities,
    read_silver,
    read_table,
)

_SALTS = 1000

# Count powers, owners and full-kit owners per power name. The join is salted to avoid skew: an
# owner with many powers would otherwise send all its names to a single task. Each owner row is
# replicated only for the salt values that its power names hash to.
POWER_NAME_USAGE = f"""
WITH uses AS (
    SELECT entity_id, min(name) AS spelling, count(*) AS powers
    FROM power
    GROUP BY entity_id, name COLLATE {COLLATION}
),
owners AS (
    SELECT id, salt, power_count = {FULL_KIT_SIZE} AND gadget_count = {FULL_KIT_SIZE} AS full_kit
    FROM (SELECT DISTINCT entity_id, pmod(hash(name), {_SALTS}) AS salt FROM power)
    JOIN entity_statistics ON id = entity_id
),
spellings AS (
    SELECT spelling, sum(powers) AS powers, count(*) AS owners, count_if(full_kit) AS full_kits
    FROM uses JOIN owners ON id = entity_id AND salt = pmod(hash(spelling), {_SALTS})
    GROUP BY spelling
)
SELECT min(spelling) AS power_name,
       sum(powers) AS power_count,
       sum(owners) AS owner_count,
       sum(full_kits) AS full_kit_owners
FROM spellings
GROUP BY spelling COLLATE {COLLATION}
"""


def entities_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity count and sorted names per category, largest category first.

    Null categories form a group labelled ``Unknown``, separate from any category literally named
    ``Unknown``; ``position`` distinguishes the two. ``entities`` lists all names, comma-separated.
    """
    return views.entities_by_category(read_entities(spark, data_dir))


def entities_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity count and sorted names per tier, in tier order.

    Unranked tiers sort first. The null tier, labelled ``Unknown``, sorts after the ranked tiers,
    followed by any tier literally named ``Unknown``.
    """
    return views.entities_by_tier(read_entities(spark, data_dir))


def gadgets_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gadget count and gadget names per entity, by descending count.

    Names are comma-separated in id order. Entities without gadgets have count 0 and null names.
    """
    gadgets = read_table(spark, data_dir, "silver_gadget")
    return views.aggregate_abilities_per_entity(
        read_entities(spark, data_dir), gadgets, "gadget"
    )


def powers_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power count and power names per entity, by descending count.

    Names are comma-separated in id order. Entities without powers have count 0 and null names.
    """
    powers = read_table(spark, data_dir, "silver_power")
    return views.aggregate_abilities_per_entity(
        read_entities(spark, data_dir), powers, "power"
    )


def entity_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power, gadget and total ability counts per entity, by descending total.

    There is one row per silver entity, with zero counts if it has no abilities. Orphaned abilities
    are excluded. Most report datasets are built on this view.
    """
    return views.entity_statistics(read_silver(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the catalogue totals and the latest extraction time.

    ``last_update`` comes from bronze, so it is newer than the totals while a snapshot load is
    pending. Empty tables produce zero counts and a null timestamp.
    """
    return views.dashboard_summary(
        read_silver(spark, data_dir), read_bronze(spark, data_dir)
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of entities in each category, largest first.

    Entities with a null category have no row but count towards the denominator, so the percentages
    may sum to less than 100.
    """
    return views.category_distribution(read_entities(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of entities in each tier, in tier order.

    Unranked tiers sort first. Entities with a null tier have no row but count towards the
    denominator.
    """
    return views.tier_distribution(read_entities(spark, data_dir))


def gold_adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = POWER_NAME_USAGE
) -> DataFrame:
    """Run ``sql`` against the tables and views. The default query reports usage per power name.

    The query can reference ``bronze``, ``entity``, ``power``, ``gadget`` and the eight gold views.
    """
    register_views(read_bronze(spark, data_dir), read_silver(spark, data_dir))
    return spark.sql(sql)
