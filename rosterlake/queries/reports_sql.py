"""DuckDB reference SQL for the ``reports`` queries."""

from rosterlake.queries.gold_sql import (
    CATEGORY_DISTRIBUTION,
    ENTITIES_BY_CATEGORY,
    ENTITIES_BY_TIER,
    TIER_DISTRIBUTION,
)
from rosterlake.queries.shared_sql import (
    KIT_CTE,
    STORED_CTES,
    TIERS,
    collation_key_sql,
    round_half_up_sql,
    label_position_sql,
    summary_sql,
)

_TIE_BREAKERS = f"{collation_key_sql('name')}, id"

CATEGORY_SHARE = f"""
SELECT position, category, entity_count,
       printf('%.1f', 100 * entity_count / (SELECT count(*) FROM silver_entity)) AS share
FROM ({ENTITIES_BY_CATEGORY})
"""

TIER_COLOURS = f"""
SELECT position, tier, entity_count,
       CASE tier WHEN 'Common' THEN '#A0A0A0' WHEN 'Rare' THEN '#00CC44'
            WHEN 'Super Rare' THEN '#0080FF' WHEN 'Epic' THEN '#800080' WHEN 'Mythic' THEN '#FF00FF'
            WHEN 'Legendary' THEN '#FFD700' WHEN 'Ultra Legendary' THEN '#FF4500'
            ELSE '#808080' END AS tier_tag
FROM ({ENTITIES_BY_TIER})
"""

DOMINANT_GROUPS = f"""
SELECT * FROM (
    SELECT 'category' AS dimension, category AS value, count, percentage
    FROM ({CATEGORY_DISTRIBUTION})
    UNION ALL
    SELECT 'tier', tier, count, percentage FROM ({TIER_DISTRIBUTION})
)
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY count DESC, {collation_key_sql("value")}) = 1
"""

GROUP_NAME_PREVIEWS = f"""
WITH {KIT_CTE}
SELECT dimension, label, count(*) AS entity_count,
       list_aggregate(list(name ORDER BY {collation_key_sql("name")}, name)[:20], 'string_agg', ', ')
           AS first_names,
       greatest(count(*) - 20, 0) AS omitted
FROM (
    SELECT 'category' AS dimension, shown_category AS label, name FROM kit
    UNION ALL SELECT 'tier', shown_tier, name FROM kit
)
GROUP BY dimension, label
"""

TIER_LISTING = f"""
SELECT *, row_number() OVER (ORDER BY tier_position, {collation_key_sql("name")}, name, id) AS position
FROM (
    SELECT id, name, tier,
           dense_rank() OVER (
               ORDER BY {label_position_sql("shown", TIERS + ", 'Unknown'")}, {collation_key_sql("shown")},
                        tier IS NOT NULL
           ) AS tier_position
    FROM (SELECT *, coalesce(tier, 'Unknown') AS shown FROM silver_entity)
)
"""

SUMMARY_REPORT = f"WITH {STORED_CTES} {summary_sql('stored')}"

ABILITY_POINTS = (
    f"WITH {KIT_CTE} SELECT name, power_count, gadget_count, total_abilities FROM kit"
)

ABILITY_COUNT_HISTOGRAMS = f"""
WITH {KIT_CTE}
SELECT 'power' AS kind, power_count AS ability_count, count(*) AS entity_count FROM kit GROUP BY 2
UNION ALL SELECT 'gadget', gadget_count, count(*) FROM kit GROUP BY 2
"""

FULL_KIT_COUNTS = f"""
WITH {KIT_CTE}
SELECT count(*) FILTER (power_count = 2) AS full_powers,
       count(*) FILTER (gadget_count = 2) AS full_gadgets,
       count(*) FILTER (power_count = 2 AND gadget_count = 2) AS full_both
FROM kit
"""

TOP_ENTITIES = f"""
WITH {KIT_CTE}
SELECT row_number() OVER (ORDER BY total_abilities DESC, {_TIE_BREAKERS}) AS rank, id, name, total_abilities
FROM kit QUALIFY rank <= 15
"""

TOP_ENTITIES_PER_CATEGORY = f"""
WITH {KIT_CTE}
SELECT shown_category AS category,
       row_number() OVER (PARTITION BY shown_category ORDER BY total_abilities DESC, {_TIE_BREAKERS})
           AS rank,
       id, name, total_abilities
FROM kit WHERE shown_category IS NOT NULL QUALIFY rank <= 10
"""

ENTITY_RANKING = f"""
WITH {KIT_CTE}
SELECT id, name, power_count, gadget_count,
       row_number() OVER (ORDER BY total_abilities DESC, {_TIE_BREAKERS}) AS total_position,
       row_number() OVER (ORDER BY power_count DESC, {_TIE_BREAKERS}) AS power_position,
       row_number() OVER (ORDER BY gadget_count DESC, {_TIE_BREAKERS}) AS gadget_position
FROM kit
"""

AVG_ABILITIES = f"""
WITH {KIT_CTE}
SELECT shown_tier AS tier, shown_category AS category,
       {round_half_up_sql("sum(total_abilities)", "count(*)", 4)} AS avg_abilities
FROM kit WHERE shown_tier IS NOT NULL AND shown_category IS NOT NULL GROUP BY 1, 2
"""

ABILITIES_PIVOT = f"""
WITH average AS ({AVG_ABILITIES}),
cell AS (
    SELECT tier, unnest((SELECT list(DISTINCT category) FROM average)) AS category
    FROM (SELECT DISTINCT tier FROM average)
)
SELECT tier, category, dense_rank() OVER (ORDER BY tier) AS row_no,
       dense_rank() OVER (ORDER BY category) AS column_no, avg_abilities
FROM cell LEFT JOIN average USING (tier, category)
"""

KIT_COMPLETENESS_CUBE = f"""
WITH {KIT_CTE}
SELECT ['tier_category', 'tier', 'category', 'all'][grouping(shown_tier, shown_category) + 1]
           AS level,
       shown_tier AS tier, shown_category AS category, count(*) AS entity_count,
       count(*) FILTER (power_count = 2 AND gadget_count = 2) AS full_both,
       count(*) FILTER (total_abilities = 0) AS empty_kits,
       avg(power_count) AS avg_powers, avg(gadget_count) AS avg_gadgets
FROM kit GROUP BY CUBE (shown_tier, shown_category) HAVING count(*) > 0
"""

KIT_BALANCE_OUTLIERS = f"""
WITH {KIT_CTE}
SELECT id, name, tier, category, total_abilities, count(*) OVER peers AS peer_count,
       median(total_abilities) OVER peers AS peer_median, total_abilities - peer_median AS deviation
FROM kit WHERE tier IS NOT NULL AND category IS NOT NULL
WINDOW peers AS (PARTITION BY shown_tier, shown_category)
QUALIFY abs(deviation) >= 2
"""
