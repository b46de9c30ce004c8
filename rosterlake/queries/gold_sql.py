"""DuckDB reference SQL for the ``gold`` queries."""

from rosterlake.queries.shared_sql import (
    KIT_CTE,
    STORED_CTES,
    TIERS,
    dashboard_sql,
    collation_key_sql,
    round_half_up_sql,
    label_position_sql,
)

_NAME_LIST_AGG = f"string_agg(name, ', ' ORDER BY {collation_key_sql('name')}, name)"
_CATEGORY_LABEL = "coalesce(shown_category, 'Unknown')"
_TIER_LABEL = "coalesce(shown_tier, 'Unknown')"
_PERCENTAGE_EXPR = round_half_up_sql("100 * count(*)", "SELECT count(*) FROM kit", 2)

ENTITIES_BY_CATEGORY = f"""
WITH {KIT_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, {collation_key_sql(_CATEGORY_LABEL)}, shown_category NULLS FIRST)
           AS position,
       {_CATEGORY_LABEL} AS category, count(*) AS entity_count, {_NAME_LIST_AGG} AS entities
FROM kit GROUP BY shown_category
"""

ENTITIES_BY_TIER = f"""
WITH {KIT_CTE}
SELECT row_number() OVER (
           ORDER BY {label_position_sql(_TIER_LABEL, TIERS + ", 'Unknown'")}, {collation_key_sql(_TIER_LABEL)},
                    shown_tier NULLS FIRST
       ) AS position,
       {_TIER_LABEL} AS tier, count(*) AS entity_count, {_NAME_LIST_AGG} AS entities
FROM kit GROUP BY shown_tier
"""

_PER_ENTITY_TEMPLATE = """
SELECT id, name, tier, category,
       (SELECT count(*) FROM silver_{kind} a WHERE a.entity_id = e.id) AS {kind}_count,
       (SELECT string_agg(a.name, ', ' ORDER BY a.id) FROM silver_{kind} a WHERE a.entity_id = e.id)
           AS {kind}s
FROM silver_entity e
"""
GADGETS_PER_ENTITY = _PER_ENTITY_TEMPLATE.format(kind="gadget")
POWERS_PER_ENTITY = _PER_ENTITY_TEMPLATE.format(kind="power")

ENTITY_STATISTICS = f"""
WITH {KIT_CTE}
SELECT id, name, tier, category, power_count, gadget_count, total_abilities FROM kit
"""

DASHBOARD_SUMMARY = f"WITH {STORED_CTES} {dashboard_sql('stored')}"

CATEGORY_DISTRIBUTION = f"""
WITH {KIT_CTE}
SELECT shown_category AS category, count(*) AS count, {_PERCENTAGE_EXPR} AS percentage,
       row_number() OVER (ORDER BY count(*) DESC, {collation_key_sql("shown_category")}) AS position
FROM kit WHERE shown_category IS NOT NULL GROUP BY shown_category
"""

TIER_DISTRIBUTION = f"""
WITH {KIT_CTE}
SELECT shown_tier AS tier, count(*) AS count, {_PERCENTAGE_EXPR} AS percentage,
       row_number() OVER (ORDER BY {label_position_sql("shown_tier")}, {collation_key_sql("shown_tier")}) AS position
FROM kit WHERE shown_tier IS NOT NULL GROUP BY shown_tier
"""

GOLD_ADHOC_SQL = f"""
WITH {KIT_CTE}
SELECT min(p.name) AS power_name, count(*) AS power_count, count(DISTINCT kit.id) AS owner_count,
       count(DISTINCT kit.id) FILTER (kit.power_count = 2 AND gadget_count = 2) AS full_kit_owners
FROM silver_power p JOIN kit ON kit.id = p.entity_id GROUP BY {collation_key_sql("p.name")}
"""
