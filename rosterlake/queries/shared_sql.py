"""Shared CTEs and helpers for the DuckDB reference SQL that the queries are tested against.

The statements read each input table through a view of the same name. They favour clarity over
performance and share no code with the Spark implementation. For duplicate JSON keys DuckDB takes
the first value while the catalogue uses the last, so that case is tested against a Python model.
"""

from __future__ import annotations

RUN_TIME = "TIMESTAMP '2024-07-01 00:00:00'"
TIERS = (
    "'Common', 'Rare', 'Super Rare', 'Epic', 'Mythic', 'Legendary', 'Ultra Legendary'"
)

VALID_ENTITY_CONDITION = """(id IS NOT NULL AND name IS NOT NULL AND length(name) <= 100
    AND coalesce(length(tier), 0) <= 50 AND coalesce(length(category), 0) <= 50)"""


def collation_key_sql(expr: str) -> str:
    """Return SQL for the primary ICU sort key, ignoring case, accents and trailing spaces."""
    return f"regexp_extract(icu_sort_key(rtrim({expr}, ' '), 'en'), '^((?:..)*?)01', 1)"


def label_position_sql(label: str, ordered_labels: str = TIERS) -> str:
    """Return SQL for a label's 1-based position in a list of quoted labels, or 0 if absent."""
    keys = (
        f"list_transform([{ordered_labels}], lambda step: {collation_key_sql('step')})"
    )
    return f"coalesce(list_position({keys}, {collation_key_sql(label)}), 0)"


def round_half_up_sql(numerator: str, denominator: str, decimal_places: int) -> str:
    """Return SQL that divides two integers and rounds the result half up."""
    scale = 10**decimal_places
    scaled = f"(({numerator}) * {2 * scale} + ({denominator})) // (2 * ({denominator}))"
    return f"({scaled})::DOUBLE / {scale}"


def _parse_id_sql(json_expr: str) -> str:
    raw_id = f"({json_expr} ->> '$.id')"
    return f"if(regexp_full_match({raw_id}, '-?(0|[1-9][0-9]*)'), try_cast({raw_id} AS BIGINT), NULL)"


def _type_mismatch_sql(path: str, expected_type: str) -> str:
    actual_types = (
        f"json_type(doc, '{path}')" if "*" in path else f"[json_type(doc, '{path}')]"
    )
    return f"len(list_filter({actual_types}, lambda found: found NOT IN ('{expected_type}', 'NULL'))) > 0"


# Parse and flatten the bronze archive into the page, entry, ability, snapshot and sighting CTEs.
ARCHIVE_CTES = f"""
page AS (
    SELECT *,
           doc IS NULL OR json_type(doc) != 'OBJECT'
           OR {_type_mismatch_sql("$.list", "ARRAY")}
           OR {_type_mismatch_sql("$.list[*]", "OBJECT")}
           OR {_type_mismatch_sql("$.list[*].rarity", "OBJECT")}
           OR {_type_mismatch_sql("$.list[*].class", "OBJECT")}
           OR {_type_mismatch_sql("$.list[*].starPowers", "ARRAY")}
           OR {_type_mismatch_sql("$.list[*].starPowers[*]", "OBJECT")}
           OR {_type_mismatch_sql("$.list[*].gadgets", "ARRAY")}
           OR {_type_mismatch_sql("$.list[*].gadgets[*]", "OBJECT")} AS corrupt,
           dense_rank() OVER (ORDER BY extraction_date, snapshot_id) AS step
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM bronze_pages)
),
entry AS (
    SELECT *, {VALID_ENTITY_CONDITION} AS valid
    FROM (
        SELECT *, {_parse_id_sql("item")} AS id, item ->> '$.name' AS name,
               item ->> '$.rarity.name' AS tier, item ->> '$.class.name' AS category
        FROM (
            SELECT source, snapshot_id, extraction_date, step, page_no,
                   (generate_subscripts(json_extract(doc, '$.list[*]'), 1) - 1)::INT AS pos,
                   unnest(json_extract(doc, '$.list[*]')) AS item
            FROM page WHERE NOT corrupt
        )
    )
),
ability AS (
    SELECT *, {_parse_id_sql("item")} AS id, item ->> '$.name' AS name,
           item ->> '$.description' AS description
    FROM (
        SELECT source, snapshot_id, extraction_date, step, page_no, pos, valid, kind,
               id AS entity_id, (generate_subscripts(items, 1) - 1)::INT AS ability_pos,
               unnest(items) AS item
        FROM (
            SELECT *, 'power' AS kind, json_extract(item, '$.starPowers[*]') AS items FROM entry
            UNION ALL
            SELECT *, 'gadget', json_extract(item, '$.gadgets[*]') FROM entry
        )
    )
),
snapshot AS (
    SELECT snapshot_id, extraction_date, step,
           step = (SELECT max(step) FROM page) AS latest,
           NOT bool_or(corrupt) AND step NOT IN (SELECT step FROM entry WHERE NOT valid) AS loadable
    FROM page GROUP BY snapshot_id, extraction_date, step
),
sighting AS (
    SELECT * FROM entry WHERE valid
    QUALIFY row_number() OVER (PARTITION BY source, step, id ORDER BY page_no DESC, pos DESC) = 1
)"""


def dedup_ctes(snapshot_filter: str) -> str:
    """Build the ``chosen``, ``last_entry`` and ``first_ability`` CTEs for matching snapshots."""
    return f"""
chosen AS (SELECT * FROM snapshot WHERE {snapshot_filter}),
last_entry AS (
    SELECT * FROM entry WHERE valid AND step IN (SELECT step FROM chosen)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC, page_no DESC, pos DESC) = 1
),
first_ability AS (
    SELECT * REPLACE (substr(coalesce(name, ''), 1, 100) AS name)
    FROM ability WHERE valid AND id IS NOT NULL AND step IN (SELECT step FROM chosen)
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY step, page_no, pos, ability_pos) = 1
)"""


STORED_ABILITY_CTE = """
stored_ability AS (
    SELECT 'power' AS kind, * FROM silver_power UNION ALL SELECT 'gadget', * FROM silver_gadget
)"""

# Union of the three silver tables.
STORED_CTES = f"""{STORED_ABILITY_CTE},
stored AS (
    SELECT kind, id, entity_id, name, tier, category, description, created_at, updated_at
    FROM (SELECT 'entity' AS kind, * FROM silver_entity UNION ALL BY NAME FROM stored_ability)
)"""

STAGED_ABILITY_CTE = """
staged_ability AS (
    SELECT 'power' AS kind, * FROM staged_power UNION ALL SELECT 'gadget', * FROM staged_gadget
)"""

LATEST_STAGED_CTE = f"""
staged_winner AS (
    SELECT * FROM staged_entity WHERE {VALID_ENTITY_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extraction_date DESC, stage_id DESC) = 1
)"""

RESPONSE_CTE = """
response AS (
    SELECT DISTINCT *,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status BETWEEN 400 AND 599 THEN 'http_error'
                WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json' END AS reject_reason
    FROM api_responses
)"""

# One row per entity, with its ability counts and canonical tier and category labels.
KIT_CTE = f"""
kit AS (
    SELECT *, power_count + gadget_count AS total_abilities,
           min(tier) OVER (PARTITION BY {collation_key_sql("tier")}) AS shown_tier,
           min(category) OVER (PARTITION BY {collation_key_sql("category")}) AS shown_category
    FROM (
        SELECT id, name, tier, category,
               (SELECT count(*) FROM silver_power p WHERE p.entity_id = e.id) AS power_count,
               (SELECT count(*) FROM silver_gadget g WHERE g.entity_id = e.id) AS gadget_count
        FROM silver_entity e
    )
)"""


def loaded(snapshot_filter: str, base_table: str = "stored") -> str:
    """Build the ``loaded`` CTE by merging matching snapshots into the unioned ``base_table``."""
    return f"""{dedup_ctes(snapshot_filter)},
load_entry AS (
    SELECT * FROM entry WHERE valid AND step IN (SELECT step FROM chosen)
    QUALIFY row_number() OVER (PARTITION BY step, id ORDER BY page_no DESC, pos DESC) = 1
),
state AS (
    SELECT id, 0 AS step, name, tier, category, created_at, updated_at
    FROM {base_table} WHERE kind = 'entity'
    UNION ALL
    SELECT id, step, name, tier, category, extraction_date, extraction_date FROM load_entry
),
new_state AS (
    SELECT * FROM state
    QUALIFY [name, tier, category]
        IS DISTINCT FROM lag([name, tier, category]) OVER (PARTITION BY id ORDER BY step)
),
loaded AS (
    SELECT * FROM {base_table} WHERE kind != 'entity'
    UNION ALL
    SELECT kind, id, entity_id, name, NULL, NULL, description, extraction_date, extraction_date
    FROM first_ability ANTI JOIN {base_table} USING (kind, id)
    UNION ALL
    SELECT 'entity', id, NULL, name, tier, category, NULL,
           first_value(created_at) OVER (PARTITION BY id ORDER BY step), updated_at
    FROM new_state QUALIFY step = max(step) OVER (PARTITION BY id)
)"""


def dashboard_sql(silver_union: str) -> str:
    """Return SQL for the dashboard totals over a union of the silver tables."""
    return f"""
SELECT count(*) FILTER (kind = 'entity') AS total_entities,
       count(*) FILTER (kind = 'power') AS total_powers,
       count(*) FILTER (kind = 'gadget') AS total_gadgets,
       count(DISTINCT {collation_key_sql("category")}) AS total_categories,
       count(DISTINCT {collation_key_sql("tier")}) AS total_tiers,
       (SELECT max(extraction_date) FROM bronze_pages) AS last_update
FROM {silver_union}"""


def summary_sql(silver_union: str) -> str:
    """Return SQL for the summary report over a union of the silver tables."""
    return f"""
SELECT *, printf('%.2f', total_powers / nullif(total_entities, 0)) AS avg_powers,
       printf('%.2f', total_gadgets / nullif(total_entities, 0)) AS avg_gadgets,
       '2024-07-01 00:00:00' AS generated
FROM ({dashboard_sql(silver_union)})"""
