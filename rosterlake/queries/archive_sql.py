"""DuckDB reference SQL for the ``archive`` queries."""

from rosterlake.queries.shared_sql import ARCHIVE_CTES, RESPONSE_CTE

LANDING_FILE_READ = """
SELECT DISTINCT response_id, run_id, strlen(body) AS payload_bytes, md5(body) AS payload_md5
FROM api_responses WHERE body != ''
"""

RESPONSE_GATE = f"""
WITH {RESPONSE_CTE}
SELECT response_id, run_id, status, reject_reason,
       count(reject_reason) OVER (PARTITION BY run_id) = 0 AS run_accepted
FROM response
"""

BRONZE_LATEST = """
SELECT page_no, snapshot_id, source, extraction_date, payload FROM bronze_pages
QUALIFY rank() OVER (ORDER BY extraction_date DESC, snapshot_id DESC) = 1
"""

PAYLOAD_PARSE = f"""
WITH {ARCHIVE_CTES},
element AS (
    SELECT step, page_no, kind FROM ability UNION ALL SELECT step, page_no, 'entry' FROM entry
)
SELECT snapshot_id, page_no, corrupt,
       count(*) FILTER (kind = 'entry') AS entry_count,
       count(*) FILTER (kind = 'power') AS power_count,
       count(*) FILTER (kind = 'gadget') AS gadget_count
FROM page LEFT JOIN element USING (step, page_no) GROUP BY ALL
"""

ENTITY_FLATTEN = f"""
WITH {ARCHIVE_CTES}
SELECT snapshot_id, page_no, pos, id, name, tier, category FROM entry
"""

ABILITY_EXPLODE = f"""
WITH {ARCHIVE_CTES}
SELECT snapshot_id, page_no, pos, kind, ability_pos, id, entity_id, name, description FROM ability
"""

SNAPSHOT_VALIDATION = f"""
WITH {ARCHIVE_CTES},
repeated AS (SELECT step, id FROM entry WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT snapshot_id, extraction_date,
       (SELECT count(*) FROM page WHERE step = s.step) AS page_count,
       (SELECT count(*) FROM page WHERE step = s.step AND corrupt) AS corrupt_pages,
       (SELECT count(*) FROM entry WHERE step = s.step) AS entry_count,
       (SELECT count(*) FROM entry WHERE step = s.step AND NOT valid) AS invalid_entries,
       (SELECT count(*) FROM repeated WHERE step = s.step) AS repeated_ids,
       (SELECT count(*) FROM ability WHERE step = s.step AND id IS NULL) AS idless_abilities,
       loadable
FROM snapshot s
"""

ARCHIVE_FAULTS = f"""
WITH {ARCHIVE_CTES}
SELECT snapshot_id, extraction_date, page_no, pos, kind, ability_pos,
       if(valid, 'id_not_null', 'invalid_owner') AS reason
FROM ability WHERE id IS NULL OR NOT valid
UNION ALL
SELECT snapshot_id, extraction_date, page_no, pos, 'entity', NULL,
       CASE WHEN id IS NULL THEN 'id_not_null' WHEN name IS NULL THEN 'name_not_null'
            WHEN length(name) > 100 THEN 'name_max_length'
            WHEN length(tier) > 50 THEN 'tier_max_length' ELSE 'category_max_length' END
FROM entry WHERE NOT valid
UNION ALL
SELECT snapshot_id, extraction_date, page_no, NULL, 'page', NULL, 'corrupt_page'
FROM page WHERE corrupt
"""

SCHEMA_DRIFT = f"""
WITH {ARCHIVE_CTES},
object AS (
    SELECT source, extraction_date, 'document' AS level, doc AS item, ['list'] AS read_keys
    FROM page WHERE NOT corrupt
    UNION ALL
    SELECT source, extraction_date, 'entry', item,
           ['id', 'name', 'rarity', 'class', 'starPowers', 'gadgets']
    FROM entry
    UNION ALL
    SELECT source, extraction_date, 'rarity', json_extract(item, '$.rarity'), ['name'] FROM entry
    UNION ALL
    SELECT source, extraction_date, 'class', json_extract(item, '$.class'), ['name'] FROM entry
    UNION ALL
    SELECT source, extraction_date, kind, item, ['id', 'name', 'description'] FROM ability
),
member AS (
    SELECT *, unnest(json_keys(item)) AS json_key, unnest(json_type(item, '$.*')) AS value_type
    FROM object
)
SELECT source, level, json_key, count(*) AS object_count, min(extraction_date) AS first_seen,
       max(extraction_date) AS last_seen, list_contains(read_keys, json_key) AS known
FROM member WHERE value_type != 'NULL' GROUP BY ALL
"""

SOURCE_FRESHNESS = """
WITH snapshot AS (SELECT DISTINCT source, snapshot_id, extraction_date FROM bronze_pages),
marked AS (
    SELECT *,
           lag(extraction_date) OVER (PARTITION BY source ORDER BY extraction_date) AS previous,
           EXISTS (
               FROM snapshot other
               WHERE other.source = s.source AND other.snapshot_id < s.snapshot_id
                 AND other.extraction_date > s.extraction_date
           ) AS late
    FROM snapshot s
)
SELECT source, count(*) AS snapshot_count,
       last(snapshot_id ORDER BY extraction_date, snapshot_id) AS latest_snapshot_id,
       max(extraction_date) AS last_update,
       date_sub('second', max(extraction_date), (SELECT max(extraction_date) FROM snapshot))
           AS behind_seconds,
       max(date_sub('second', previous, extraction_date)) AS longest_gap_seconds,
       count(*) FILTER (late) AS late_snapshots
FROM marked GROUP BY source
"""

REPEATED_PAYLOADS = """
SELECT snapshot_id, extraction_date, count(*) AS page_count,
       sum(strlen(payload))::BIGINT AS payload_bytes,
       count(*) FILTER (copy_no > 1) AS repeated_pages,
       sum(if(copy_no > 1, strlen(payload), 0))::BIGINT AS repeated_bytes
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY payload ORDER BY extraction_date, snapshot_id, page_no) AS copy_no
    FROM bronze_pages
)
GROUP BY ALL
"""
