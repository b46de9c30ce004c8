"""DuckDB reference SQL for the final results of the ``streams`` queries."""

from rosterlake.queries.shared_sql import (
    ARCHIVE_CTES,
    RESPONSE_CTE,
    STAGED_ABILITY_CTE,
    LATEST_STAGED_CTE,
    STORED_CTES,
    STORED_ABILITY_CTE,
    collation_key_sql,
    round_half_up_sql,
    loaded,
)

_IN_TIME = """loadable AND NOT EXISTS (
    FROM snapshot other
    WHERE other.snapshot_id < snapshot.snapshot_id
      AND other.extraction_date > snapshot.extraction_date
)"""

SILVER_STREAM = (
    f"WITH {ARCHIVE_CTES}, {STORED_CTES}, {loaded(_IN_TIME)} SELECT * FROM loaded"
)

STREAM_RESPONSE_LANDING = f"""
WITH {RESPONSE_CTE}
SELECT run_id, count(*) - count(reject_reason) AS landed, count(reject_reason) AS rejected,
       sum(if(reject_reason IS NULL, strlen(body), 0))::BIGINT AS landed_bytes,
       max(fetched_at) AS last_fetched_at, count(reject_reason) = 0 AS archivable
FROM response GROUP BY run_id
"""

STREAM_FETCH_HEALTH = f"""
WITH {RESPONSE_CTE}
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (reject_reason IN ('no_response', 'http_error')) / count(*) AS failure_rate
FROM response GROUP BY 1, 2
"""

STREAM_CATEGORY_DISTRIBUTION = f"""
WITH {LATEST_STAGED_CTE},
present AS (
    SELECT category FROM staged_winner
    UNION ALL SELECT category FROM silver_entity ANTI JOIN staged_winner USING (id)
)
SELECT min(category) AS category, count(*) AS count,
       {round_half_up_sql("100 * count(*)", "SELECT count(*) FROM present", 2)} AS percentage
FROM present WHERE category IS NOT NULL GROUP BY {collation_key_sql("category")}
"""

STREAM_NEW_ABILITIES = f"""
WITH {STORED_ABILITY_CTE}, {STAGED_ABILITY_CTE}
SELECT kind, id, stage_id, extraction_date, entity_id, substr(coalesce(name, ''), 1, 100) AS name
FROM staged_ability ANTI JOIN stored_ability USING (kind, id)
WHERE id IS NOT NULL AND entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY stage_id) = 1
"""

STREAM_ORPHAN_ABILITIES = f"""
WITH {STAGED_ABILITY_CTE}
SELECT DISTINCT kind, stage_id, extraction_date, id, entity_id FROM staged_ability a
WHERE NOT EXISTS (
    FROM staged_entity e WHERE e.id = a.entity_id AND e.extraction_date = a.extraction_date
)
"""
