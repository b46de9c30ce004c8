"""DuckDB reference SQL for the ``upkeep`` queries."""

from rosterlake.queries import jobs_sql
from rosterlake.queries.shared_sql import ARCHIVE_CTES, RUN_TIME, STORED_CTES, loaded

# All valid entries and their abilities, with values normalised as a load would store them.
_RECORD_CTE = """
record AS (
    SELECT 'entity' AS kind, * FROM entry WHERE valid
    UNION ALL BY NAME
    SELECT * REPLACE (substr(coalesce(name, ''), 1, 100) AS name) FROM ability WHERE valid
)"""


def _last_value_sql(kind: str, path: str, json_types: str, data_type: str) -> str:
    value_expr = f"try_cast(item ->> '{path}' AS {data_type})"
    return f"""last({value_expr} ORDER BY step, page_no, pos, ability_pos) FILTER (
        kind = '{kind}' AND json_type(item, '{path}') IN ({json_types}) AND {value_expr} IS NOT NULL)"""


SILVER_FIELD_BACKFILL = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {_RECORD_CTE},
found AS (
    SELECT kind, id,
           {_last_value_sql("entity", "$.playable", "'BOOLEAN'", "BOOLEAN")} AS playable,
           {_last_value_sql("entity", "$.art.name", "'VARCHAR'", "VARCHAR")} AS art_name,
           {_last_value_sql("gadget", "$.charges", "'BIGINT', 'UBIGINT'", "BIGINT")} AS charges
    FROM record GROUP BY kind, id
)
SELECT kind, id, entity_id, name, tier, category, description, playable, art_name, charges,
       created_at,
       if(playable IS NULL AND art_name IS NULL AND charges IS NULL, updated_at, {RUN_TIME})
           AS updated_at
FROM stored LEFT JOIN found USING (kind, id)
"""

_FIRST_MATCH_COLUMNS = ", ".join(
    f"first({column} ORDER BY step, page_no, pos) FILTER (matches) AS {column}"
    for column in ("source", "snapshot_id", "page_no", "pos")
)

SILVER_PROVENANCE = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {_RECORD_CTE},
compared AS (
    SELECT s.kind, s.id, source, snapshot_id, extraction_date, step, page_no, pos,
           [s.entity_id::VARCHAR, s.name, s.tier, s.category, s.description] IS NOT DISTINCT FROM
           [r.entity_id::VARCHAR, r.name, r.tier, r.category, r.description] AS matches
    FROM stored s LEFT JOIN record r ON r.kind = s.kind AND r.id = s.id
)
SELECT kind, id,
       CASE WHEN bool_or(matches) THEN 'traced' WHEN count(step) > 0 THEN 'other_values'
            ELSE 'not_archived' END AS status,
       count(step) AS sighting_count, count(*) FILTER (matches) AS match_count, {_FIRST_MATCH_COLUMNS},
       max(extraction_date) FILTER (matches) AS last_confirmed
FROM compared GROUP BY kind, id
"""


def _serving_totals_sql(phase: str, silver_union: str, has_rows: str = "true") -> str:
    """Return SQL for the view and report control totals over a union of the silver tables."""
    return f"""
SELECT '{phase}' AS phase, * FROM (
    WITH bronze_pages AS (SELECT * FROM extraction WHERE {has_rows}),
    kept AS MATERIALIZED (SELECT * FROM {silver_union} WHERE {has_rows}),
    silver_entity AS (
        SELECT id, name, tier, category, created_at, updated_at FROM kept WHERE kind = 'entity'
    ),
    silver_power AS (SELECT * EXCLUDE (kind, tier, category) FROM kept WHERE kind = 'power'),
    silver_gadget AS (SELECT * EXCLUDE (kind, tier, category) FROM kept WHERE kind = 'gadget')
    SELECT 'view' AS channel, view_name AS name, row_count, total::DOUBLE AS total
    FROM ({jobs_sql.GOLD_PUBLISH})
    UNION ALL
    SELECT 'report', dataset, row_count, total
    FROM ({jobs_sql.REPORT_EXPORT}) WHERE file_format = 'parquet'
)"""


GOLD_SERVING = f"""
WITH {ARCHIVE_CTES}, {STORED_CTES}, {loaded("latest AND loadable")},
extraction AS MATERIALIZED (SELECT DISTINCT extraction_date FROM bronze_pages),
published AS MATERIALIZED (SELECT * FROM stored),
after_load AS MATERIALIZED (SELECT * FROM loaded),
after_delete AS MATERIALIZED (
    SELECT * FROM after_load
    WHERE coalesce(entity_id, id) NOT IN (
        SELECT id FROM after_load
        WHERE kind = 'entity' AND id IN (SELECT entity_id FROM entity_removals)
    )
)
{_serving_totals_sql("published", "published")}
UNION ALL {_serving_totals_sql("loaded", "after_load")}
UNION ALL {_serving_totals_sql("deleted", "after_delete")}
UNION ALL {_serving_totals_sql("reset", "published", has_rows="false")}
"""
