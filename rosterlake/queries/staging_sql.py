"""DuckDB reference SQL for the ``staging`` queries."""

from rosterlake.queries.shared_sql import (
    ARCHIVE_CTES,
    KIT_CTE,
    RUN_TIME,
    STAGED_ABILITY_CTE,
    LATEST_STAGED_CTE,
    STORED_CTES,
    STORED_ABILITY_CTE,
    VALID_ENTITY_CONDITION,
    collation_key_sql,
    dedup_ctes,
)

ENTITY_UPSERT = f"""
WITH {LATEST_STAGED_CTE},
changed AS (
    SELECT w.id, w.name, w.tier, w.category,
           if(s.id IS NULL, {RUN_TIME}, s.created_at) AS created_at,
           {RUN_TIME} AS updated_at, if(s.id IS NULL, 'inserted', 'updated') AS action
    FROM staged_winner w LEFT JOIN silver_entity s ON s.id = w.id
    WHERE [w.name, w.tier, w.category] IS DISTINCT FROM [s.name, s.tier, s.category]
)
SELECT * FROM changed
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM silver_entity ANTI JOIN changed USING (id)
"""

ENTITY_AUDIT_TIMESTAMPS = f"""
WITH state AS (
    SELECT id, NULL AS batch, name, tier, category, created_at, updated_at FROM silver_entity
    UNION ALL
    SELECT id, extraction_date, name, tier, category, extraction_date, extraction_date
    FROM staged_entity WHERE {VALID_ENTITY_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY id, extraction_date ORDER BY stage_id DESC) = 1
),
new_state AS (
    SELECT * FROM state
    QUALIFY [name, tier, category] IS DISTINCT FROM
        lag([name, tier, category]) OVER (PARTITION BY id ORDER BY batch NULLS FIRST)
)
SELECT id, name, tier, category,
       first_value(created_at) OVER (PARTITION BY id ORDER BY batch NULLS FIRST) AS created_at,
       updated_at, count(*) OVER (PARTITION BY id) - 1 AS change_count
FROM new_state QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch DESC NULLS LAST) = 1
"""

ABILITY_INSERT_IGNORE = f"""
WITH {STORED_ABILITY_CTE}, {STAGED_ABILITY_CTE}
SELECT kind, id, entity_id, name, description, created_at, updated_at, false AS inserted
FROM stored_ability
UNION ALL
SELECT kind, id, entity_id, substr(coalesce(name, ''), 1, 100), description,
       {RUN_TIME}, {RUN_TIME}, true
FROM staged_ability ANTI JOIN stored_ability USING (kind, id)
WHERE id IS NOT NULL
  AND entity_id IN (SELECT id FROM silver_entity UNION SELECT id FROM staged_entity WHERE {VALID_ENTITY_CONDITION})
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY extraction_date, stage_id) = 1
"""

ABILITY_COERCE = f"""
WITH {STAGED_ABILITY_CTE}
SELECT DISTINCT kind, stage_id, id, entity_id, substr(coalesce(a.name, ''), 1, 100) AS name,
       description,
       CASE WHEN id IS NULL OR entity_id IS NULL THEN 'dropped'
            WHEN a.name IS NULL THEN 'name_filled'
            WHEN length(a.name) > 100 THEN 'name_cut' ELSE 'kept' END AS outcome
FROM staged_ability a
"""

CASCADE_DELETE = f"""
WITH {STORED_CTES}
SELECT * FROM stored
WHERE coalesce(entity_id, id) NOT IN (
    SELECT id FROM silver_entity WHERE id IN (SELECT entity_id FROM entity_removals)
)
"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {LATEST_STAGED_CTE},
fate AS (
    SELECT s.id IS NOT NULL AS was_stored, {collation_key_sql("s.category")} AS old_key,
           {collation_key_sql("if(w.id IS NULL, s.category, w.category)")} AS new_key
    FROM silver_entity s FULL JOIN staged_winner w ON w.id = s.id
),
shown AS (
    SELECT {collation_key_sql("category")} AS key, min(category) AS category
    FROM (SELECT category FROM silver_entity UNION SELECT category FROM staged_winner) GROUP BY 1
)
SELECT category,
       count(*) FILTER (was_in) AS count_before,
       count(*) FILTER (is_in AND NOT was_stored) AS inserted,
       count(*) FILTER (is_in AND was_stored AND NOT was_in) AS moved_in,
       count(*) FILTER (was_in AND NOT is_in) AS moved_out,
       count(*) FILTER (is_in) AS count_after
FROM (
    SELECT *, was_stored AND old_key IS NOT DISTINCT FROM key AS was_in,
           new_key IS NOT DISTINCT FROM key AS is_in
    FROM shown JOIN fate ON key IS NOT DISTINCT FROM old_key OR key IS NOT DISTINCT FROM new_key
)
GROUP BY category
"""

CHECK_COLUMNS = f"""
WITH {STAGED_ABILITY_CTE},
staged AS (
    SELECT 'staged_' || kind AS table_name, *
    FROM (SELECT 'entity' AS kind, * FROM staged_entity UNION ALL BY NAME FROM staged_ability)
)
SELECT table_name, stage_id, 'id' AS column_name, 'not_null' AS rule, id
FROM staged WHERE id IS NULL
UNION SELECT table_name, stage_id, 'name', 'not_null', id FROM staged WHERE name IS NULL
UNION SELECT table_name, stage_id, 'entity_id', 'not_null', id FROM staged
      WHERE entity_id IS NULL AND kind != 'entity'
UNION SELECT table_name, stage_id, 'name', 'max_length', id FROM staged WHERE length(name) > 100
UNION SELECT table_name, stage_id, 'tier', 'max_length', id FROM staged WHERE length(tier) > 50
UNION SELECT table_name, stage_id, 'category', 'max_length', id FROM staged
      WHERE length(category) > 50
"""

CHECK_PRIMARY_KEY = f"""
WITH {STAGED_ABILITY_CTE}
SELECT table_name, extraction_date, id, count(*) AS row_count,
       count(DISTINCT content) AS version_count
FROM (
    SELECT 'staged_entity' AS table_name, extraction_date, id, [name, tier, category] AS content
    FROM staged_entity
    UNION ALL
    SELECT 'staged_' || kind, extraction_date, id, [entity_id::VARCHAR, name, description]
    FROM staged_ability
)
WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY = f"""
WITH {STAGED_ABILITY_CTE},
owner AS (SELECT id AS entity_id FROM silver_entity UNION SELECT id FROM staged_entity)
SELECT DISTINCT kind, stage_id, id, entity_id,
       if(entity_id IS NULL, 'null_owner', 'unknown_owner') AS reason
FROM staged_ability ANTI JOIN owner USING (entity_id)
"""

CHECK_CARDINALITY = f"""
WITH {KIT_CTE}
SELECT id, name, power_count, gadget_count FROM kit WHERE power_count > 2 OR gadget_count > 2
"""

LAYER_INTEGRITY = f"""
WITH {STORED_CTES},
kinds(kind) AS (VALUES ('entity'), ('power'), ('gadget')),
silver AS (
    SELECT kind, count(present) AS rows, count(id) AS ids, count(DISTINCT id) AS keys,
           count(entity_id) AS owned, count(name) AS named,
           count(*) FILTER (length(name) > 100) AS long_names,
           count(*) FILTER (length(tier) > 50) AS long_tiers,
           count(*) FILTER (length(category) > 50) AS long_categories,
           count(*) FILTER (entity_id IN (SELECT id FROM silver_entity)) AS matched
    FROM kinds LEFT JOIN (SELECT *, true AS present FROM stored) USING (kind) GROUP BY kind
),
pages AS (
    SELECT count(*) - count(COLUMNS('^(snapshot_id|page_no|source|extraction_date|payload)$'))
    FROM bronze_pages
)
SELECT 'bronze' AS table_name, column_name, 'not_null' AS rule, violations
FROM (UNPIVOT pages ON COLUMNS(*) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'bronze', 'snapshot_id,page_no', 'primary_key',
       count(*) - count(DISTINCT (snapshot_id, page_no))
FROM bronze_pages WHERE snapshot_id IS NOT NULL AND page_no IS NOT NULL
UNION ALL SELECT kind, 'id', 'not_null', rows - ids FROM silver
UNION ALL SELECT kind, 'id', 'primary_key', ids - keys FROM silver
UNION ALL SELECT kind, 'name', 'not_null', rows - named FROM silver
UNION ALL SELECT kind, 'name', 'max_length', long_names FROM silver
UNION ALL SELECT kind, 'tier', 'max_length', long_tiers FROM silver WHERE kind = 'entity'
UNION ALL SELECT kind, 'category', 'max_length', long_categories FROM silver WHERE kind = 'entity'
UNION ALL SELECT kind, 'entity_id', 'not_null', rows - owned FROM silver WHERE kind != 'entity'
UNION ALL SELECT kind, 'entity_id', 'foreign_key', owned - matched FROM silver
          WHERE kind != 'entity'
"""

SILVER_RECONCILE = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {dedup_ctes("latest")},
listed AS (
    SELECT 'entity' AS kind, id, name, tier, category FROM last_entry
    UNION ALL BY NAME
    SELECT kind, id, entity_id, name, description FROM first_ability
)
SELECT kind, id, 'differs' AS finding,
       concat_ws(',',
           if(l.entity_id IS DISTINCT FROM s.entity_id, 'entity_id', NULL),
           if(l.name IS DISTINCT FROM s.name, 'name', NULL),
           if(l.tier IS DISTINCT FROM s.tier, 'tier', NULL),
           if(l.category IS DISTINCT FROM s.category, 'category', NULL),
           if(l.description IS DISTINCT FROM s.description, 'description', NULL)
       ) AS differing_columns
FROM listed l JOIN stored s USING (kind, id) WHERE differing_columns != ''
UNION ALL SELECT kind, id, 'not_stored', NULL FROM listed ANTI JOIN stored USING (kind, id)
UNION ALL SELECT kind, id, 'stale', NULL FROM stored ANTI JOIN listed USING (kind, id)
"""
