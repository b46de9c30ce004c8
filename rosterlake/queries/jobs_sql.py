"""DuckDB reference SQL for the ``jobs`` queries."""

from rosterlake.queries import gold_sql, reports_sql
from rosterlake.queries.shared_sql import (
    ARCHIVE_CTES,
    RESPONSE_CTE,
    RUN_TIME,
    STORED_CTES,
    loaded,
    summary_sql,
    dedup_ctes,
)

_EMPTY_STORED_CTE = "nothing_stored AS (SELECT * FROM stored WHERE false)"

_EXTENDED_ARCHIVE_CTES = f"""{RESPONSE_CTE},
extended AS (
    SELECT snapshot_id, page_no, source, extraction_date, created_at, payload FROM bronze_pages
    UNION ALL
    SELECT (SELECT coalesce(max(snapshot_id), 0) FROM bronze_pages)
               + dense_rank() OVER (ORDER BY run_id),
           response_id, source, date_trunc('second', max(fetched_at) OVER (PARTITION BY run_id)),
           {RUN_TIME}, body
    FROM response WHERE run_id NOT IN (SELECT run_id FROM response WHERE reject_reason IS NOT NULL)
)"""

LAYERS_INIT = """
WITH layer(table_name, filled, column_types) AS (
    SELECT 'bronze', count(*),
           'created_at:timestamp_ntz,extraction_date:timestamp_ntz,page_no:bigint,payload:string,'
           || 'snapshot_id:bigint,source:string'
    FROM bronze_pages
    UNION ALL
    SELECT 'entity', count(*),
           'category:string,created_at:timestamp_ntz,id:bigint,name:string,tier:string,'
           || 'updated_at:timestamp_ntz'
    FROM silver_entity
    UNION ALL
    SELECT *, 'created_at:timestamp_ntz,description:string,entity_id:bigint,id:bigint,name:string,'
              || 'updated_at:timestamp_ntz'
    FROM (
        SELECT 'power', count(*) FROM silver_power
        UNION ALL SELECT 'gadget', count(*) FROM silver_gadget
    )
)
SELECT phase, table_name, if(phase IN ('filled', 'kept'), filled, 0) AS row_count, column_types
FROM (SELECT *, unnest(['created', 'filled', 'kept', 'reset']) AS phase FROM layer)
"""

BRONZE_EXTRACT = f"""
WITH {_EXTENDED_ARCHIVE_CTES}
SELECT * EXCLUDE (payload), md5(payload) AS payload_md5 FROM extended
"""

SILVER_LOAD = f"WITH {ARCHIVE_CTES}, {STORED_CTES}, {loaded('latest AND loadable')} SELECT * FROM loaded"

SILVER_REPLAY = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {_EMPTY_STORED_CTE}, {loaded("loadable", "nothing_stored")} SELECT * FROM loaded
"""

SILVER_REPLAY_QUARANTINE = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {_EMPTY_STORED_CTE}, {loaded("true", "nothing_stored")} SELECT * FROM loaded
"""

SILVER_MIRROR_SYNC = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {dedup_ctes("latest AND loadable")},
listed AS (
    SELECT 'entity' AS kind, id, name, tier, category, extraction_date FROM last_entry
    UNION ALL BY NAME
    SELECT kind, id, entity_id, name, description, extraction_date FROM first_ability
)
SELECT * FROM stored WHERE NOT EXISTS (FROM chosen)
UNION ALL
SELECT l.kind, l.id, l.entity_id, l.name, l.tier, l.category, l.description,
       if(s.id IS NULL, extraction_date, created_at),
       if([l.entity_id::VARCHAR, l.name, l.tier, l.category, l.description] IS DISTINCT FROM
          [s.entity_id::VARCHAR, s.name, s.tier, s.category, s.description],
          extraction_date, updated_at)
FROM listed l LEFT JOIN stored s ON s.kind = l.kind AND s.id = l.id
"""

SILVER_LOAD_RECOVERY = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {loaded("latest AND loadable")},
seen AS (
    SELECT unnest(['before', 'stopped']) AS phase, kind, id, updated_at FROM stored
    UNION ALL SELECT unnest(['resumed', 'repeated']), kind, id, updated_at FROM loaded
),
line AS (
    SELECT phase, unnest(['entity', 'power', 'gadget']) AS kind
    FROM (SELECT unnest(['before', 'stopped', 'resumed', 'repeated']) AS phase)
)
SELECT phase, kind, count(id) AS row_count,
       count(*) FILTER (updated_at = (SELECT max(extraction_date) FROM bronze_pages)) AS touched
FROM line LEFT JOIN seen USING (phase, kind) GROUP BY phase, kind
"""

MEDALLION_RUN = f"""
WITH {_EXTENDED_ARCHIVE_CTES}
SELECT * FROM (
    WITH bronze_pages AS (SELECT * FROM extended),
    {ARCHIVE_CTES}, {STORED_CTES}, {loaded("latest AND loadable")}
    {summary_sql("loaded")}
)
"""

GOLD_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, count(*) AS row_count,
               coalesce(sum({column}), 0)::BIGINT AS total
        FROM ({statement})"""
    for view, column, statement in (
        ("entities_by_category", "entity_count", gold_sql.ENTITIES_BY_CATEGORY),
        ("entities_by_tier", "entity_count", gold_sql.ENTITIES_BY_TIER),
        ("gadgets_per_entity", "gadget_count", gold_sql.GADGETS_PER_ENTITY),
        ("powers_per_entity", "power_count", gold_sql.POWERS_PER_ENTITY),
        ("entity_statistics", "total_abilities", gold_sql.ENTITY_STATISTICS),
        ("dashboard_summary", "total_entities", gold_sql.DASHBOARD_SUMMARY),
        ("category_distribution", "count", gold_sql.CATEGORY_DISTRIBUTION),
        ("tier_distribution", "count", gold_sql.TIER_DISTRIBUTION),
    )
)

REPORT_EXPORT = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, unnest(['parquet', 'csv', 'json']) AS file_format,
               count(*) > 0 AS written, count(*) AS row_count,
               coalesce(sum({column}), 0)::DOUBLE AS total
        FROM ({statement})"""
    for dataset, column, statement in (
        ("category_share", "entity_count", reports_sql.CATEGORY_SHARE),
        ("tier_colours", "entity_count", reports_sql.TIER_COLOURS),
        ("top_entities", "total_abilities", reports_sql.TOP_ENTITIES),
        (
            "ability_count_histograms",
            "entity_count",
            reports_sql.ABILITY_COUNT_HISTOGRAMS,
        ),
        ("ability_points", "total_abilities", reports_sql.ABILITY_POINTS),
        ("abilities_pivot", "avg_abilities", reports_sql.ABILITIES_PIVOT),
        ("summary_report", "total_entities", reports_sql.SUMMARY_REPORT),
    )
)
