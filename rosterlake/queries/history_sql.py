"""DuckDB reference SQL for the ``history`` queries."""

from rosterlake.queries.shared_sql import (
    ARCHIVE_CTES,
    collation_key_sql,
    round_half_up_sql,
    label_position_sql,
    dedup_ctes,
)

_KIT_COUNTS = """
(SELECT count(*) FROM first_ability WHERE entity_id = e.id AND kind = 'power') AS power_count,
(SELECT count(*) FROM first_ability WHERE entity_id = e.id AND kind = 'gadget') AS gadget_count,
(SELECT count(*) FROM first_ability WHERE entity_id = e.id) AS total_abilities"""

_TIERED_CTE = f"""
tiered AS (
    SELECT * REPLACE (min(tier) OVER (PARTITION BY {collation_key_sql("tier")}) AS tier)
    FROM sighting WHERE tier IS NOT NULL
)"""

LATEST_SNAPSHOT_STATISTICS = f"""
WITH {ARCHIVE_CTES}, {dedup_ctes("latest")}
SELECT id, name, tier, category, {_KIT_COUNTS} FROM last_entry e
"""

CATALOGUE_AS_OF = f"""
WITH {ARCHIVE_CTES}, {dedup_ctes("loadable AND extraction_date <= TIMESTAMP '2024-04-15 00:00:00'")}
SELECT id, name, tier, category, extraction_date AS last_seen, {_KIT_COUNTS} FROM last_entry e
"""

SNAPSHOT_DIFF = f"""
WITH {ARCHIVE_CTES},
pair AS (
    SELECT *, lag(step) OVER (PARTITION BY source ORDER BY step) AS old_step
    FROM (SELECT DISTINCT source, snapshot_id, extraction_date, step FROM page)
    QUALIFY old_step IS NOT NULL
),
earlier AS (
    SELECT p.source, p.snapshot_id, p.extraction_date, id,
           name AS old_name, tier AS old_tier, category AS old_category
    FROM pair p JOIN sighting s ON s.source = p.source AND s.step = p.old_step
),
later AS (
    SELECT source, snapshot_id, extraction_date, id,
           name AS new_name, tier AS new_tier, category AS new_category
    FROM sighting SEMI JOIN pair USING (source, step)
)
SELECT source, snapshot_id, extraction_date, id,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_name, old_tier, old_category, new_name, new_tier, new_category
FROM earlier FULL JOIN later USING (source, snapshot_id, extraction_date, id)
WHERE [old_name, old_tier, old_category] IS DISTINCT FROM [new_name, new_tier, new_category]
"""

ENTITY_HISTORY = f"""
WITH {ARCHIVE_CTES},
flagged AS (
    SELECT *, [name, tier, category] IS DISTINCT FROM
              lag([name, tier, category]) OVER (PARTITION BY source, id ORDER BY step) AS starts
    FROM sighting
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source, id ORDER BY step) AS version_no
    FROM flagged
)
SELECT source, id, version_no, name, tier, category, min(extraction_date) AS valid_from,
       lead(min(extraction_date)) OVER (PARTITION BY source, id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY source, id, version_no, name, tier, category
"""

DASHBOARD_HISTORY = f"""
WITH {ARCHIVE_CTES},
so_far AS (
    SELECT s.step AS upto, earlier.step
    FROM snapshot s JOIN snapshot earlier ON earlier.step <= s.step AND earlier.loadable
),
entity_then AS (
    SELECT upto, tier, category FROM so_far JOIN entry USING (step)
    QUALIFY row_number() OVER (PARTITION BY upto, id ORDER BY step DESC, page_no DESC, pos DESC) = 1
),
ability_then AS (SELECT DISTINCT upto, kind, id FROM so_far JOIN ability USING (step))
SELECT snapshot_id, extraction_date, loadable AS loaded,
       (SELECT count(*) FROM entity_then WHERE upto = step) AS total_entities,
       (SELECT count(id) FROM ability_then WHERE upto = step AND kind = 'power') AS total_powers,
       (SELECT count(id) FROM ability_then WHERE upto = step AND kind = 'gadget') AS total_gadgets,
       (SELECT count(DISTINCT {collation_key_sql("category")}) FROM entity_then WHERE upto = step)
           AS total_categories,
       (SELECT count(DISTINCT {collation_key_sql("tier")}) FROM entity_then WHERE upto = step) AS total_tiers
FROM snapshot
"""

TIER_MIX_TREND = f"""
WITH {ARCHIVE_CTES}, {_TIERED_CTE},
size AS (SELECT source, step, count(*) AS total FROM sighting GROUP BY ALL)
SELECT source, snapshot_id, extraction_date, tier, count(*) AS entity_count,
       {round_half_up_sql("100 * count(*)", "min(total)", 2)} AS percentage
FROM tiered JOIN size USING (source, step) GROUP BY 1, 2, 3, 4
"""

TIER_TRANSITIONS = f"""
WITH {ARCHIVE_CTES}, {_TIERED_CTE},
move AS (
    SELECT source, id, lag(tier) OVER (PARTITION BY source, id ORDER BY step) AS from_tier,
           tier AS to_tier
    FROM tiered QUALIFY from_tier != to_tier
)
SELECT source, from_tier, to_tier, count(*) AS move_count, count(DISTINCT id) AS entity_count,
       CASE WHEN 0 IN (origin, target) THEN 'unranked' WHEN origin < target THEN 'up'
            ELSE 'down' END AS direction
FROM (
    SELECT *, {label_position_sql("from_tier")} AS origin, {label_position_sql("to_tier")} AS target FROM move
)
GROUP BY ALL
"""

ABILITY_REVISIONS = f"""
WITH {ARCHIVE_CTES}
SELECT kind, id, count(DISTINCT name) AS name_count,
       count(DISTINCT description) AS description_count,
       count(DISTINCT entity_id) AS owner_count, count(DISTINCT step) AS snapshot_count,
       min(extraction_date) AS first_seen, max(extraction_date) AS last_seen
FROM ability WHERE valid AND id IS NOT NULL GROUP BY kind, id
HAVING name_count > 1 OR description_count > 1 OR owner_count > 1
"""

SOURCE_ENRICHMENT = f"""
WITH {ARCHIVE_CTES},
listed AS (
    SELECT *, coalesce(list_position(['catalog', 'publisher', 'preview'], source), 4) AS trust
    FROM sighting s WHERE step = (SELECT max(step) FROM page WHERE source = s.source)
)
SELECT id,
       first(name ORDER BY trust, source) AS name,
       first(tier ORDER BY trust, source) FILTER (tier IS NOT NULL) AS tier,
       first(category ORDER BY trust, source) FILTER (category IS NOT NULL) AS category,
       first(source ORDER BY trust, source) AS name_source,
       first(source ORDER BY trust, source) FILTER (tier IS NOT NULL) AS tier_source,
       first(source ORDER BY trust, source) FILTER (category IS NOT NULL) AS category_source,
       count(*) AS source_count
FROM listed GROUP BY id
"""
