"""Plain Spark SQL views of the layer tables, for sessions that cannot be notified of commits.

Spark re-analyses a view defined in SQL text on every query. Each definition reads the latest
manifest and filters on the layout's partition columns, so it reflects the latest commit from any
process and scans only the folders listed in that commit.
"""

from __future__ import annotations

import io

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rosterlake.functions.sql_text import quote_identifier, literal, format_literals
from rosterlake.model import PAGE_SCHEMA, Catalogue
from rosterlake.sources.archive import APPEND_PREFIX
from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.lakehouse import SILVER_TABLES, Lakehouse, get_generation_folder
from rosterlake.sources.store import FOLDER, MANIFESTS, is_adopted

_SCHEMAS = {"bronze": PAGE_SCHEMA} | {
    name: SILVER_TABLES[name].schema for name in Catalogue._fields
}


def write_schema_files(lake: Lakehouse) -> None:
    """Write a schema-only Parquet file for each table to generation 0, which is never current.

    Spark SQL infers the schema from the first file, and external tables have none under the root.
    """

    def write_schema_file(name: str) -> None:
        relative_path = (
            f"bronze/{APPEND_PREFIX}none"
            if name == "bronze"
            else f"silver/{name}/{FOLDER}none"
        )
        folder = get_generation_folder(lake.root, 0) / relative_path
        if not (folder / "columns.parquet").exists():
            buffer = io.BytesIO()
            pq.write_table(to_arrow_schema(_SCHEMAS[name]).empty_table(), buffer)
            folder.publish("columns.parquet", buffer.getvalue())

    map_concurrently(lake.spark, write_schema_file, _SCHEMAS)


def _all_generations_glob(lake: Lakehouse, relative_path: str) -> str:
    return quote_identifier(f"{lake.root.uri}/generation=*/{relative_path}")


def _last_commit_sql(lake: Lakehouse, external_paths: list[str]) -> str:
    """Build a CTE that selects ``generation`` and ``folders`` from the latest manifest.

    It must come first in the query so that data files are listed after the manifest that
    references them.
    """
    is_unknown_path = f"folder -> folder LIKE '%:%' AND (folder IN ({format_literals(external_paths)})) IS NOT TRUE"
    error_message = literal(
        "Other tables have been adopted; publish and open the views again"
    )
    return f"""
    WITH last_commit AS (
        SELECT generation,
               if(exists(flatten(map_values(folders)), {is_unknown_path}),
                  raise_error({error_message}), folders) AS folders
        FROM (
            SELECT int(regexp_extract(_metadata.file_path, '.*/generation=([0-9]+)')) AS generation,
                   from_json(value, 'folders map<string, array<string>>').folders AS folders
            FROM text.{_all_generations_glob(lake, f"silver/{MANIFESTS}/[0-9]*")} WITH (wholetext = true)
            ORDER BY generation DESC, _metadata.file_name DESC LIMIT 1
        )
    )"""


def build_live_definitions(lake: Lakehouse) -> dict[str, str]:
    """Return view SQL by name: ``bronze``, ``snapshots``, ``entity``, ``power`` and ``gadget``."""
    is_in_manifest = (
        "array_contains((SELECT folders['{}'] FROM last_commit), {})".format
    )
    is_latest_generation = "(SELECT generation FROM last_commit) = {}".format

    # For each table, map every candidate location to the predicate that selects its current rows.
    bronze_location = f"{_all_generations_glob(lake, f'bronze/{APPEND_PREFIX}*')} WITH (basePath = {literal(lake.root.uri)})"
    locations = {"bronze": {bronze_location: is_latest_generation("generation")}}
    if external_table := lake.bronze.adoption():
        condition = (
            f"{is_latest_generation(lake.generation)} AND {external_table.condition}"
        )
        locations["bronze"][quote_identifier(external_table.path)] = condition
    version = lake.silver.current()
    external_paths = []
    for name in Catalogue._fields:
        managed_location = f"{_all_generations_glob(lake, f'silver/{name}')} WITH (ignoreInvalidPartitionPaths = true)"
        locations[name] = {
            managed_location: is_in_manifest(name, f"'{name}/{FOLDER}' || folder")
        }
        for path in filter(is_adopted, version.folders.get(name, [])):
            locations[name][quote_identifier(path)] = is_in_manifest(
                name, literal(path)
            )
            external_paths.append(path)

    def build_view_sql(name: str) -> str:
        columns = ", ".join(_SCHEMAS[name].names)
        selects = (
            f"\n    SELECT {columns} FROM parquet.{location}\n    WHERE {condition}"
            for location, condition in locations[name].items()
        )
        return _last_commit_sql(lake, external_paths) + "\n    UNION ALL".join(selects)

    snapshots_sql = "SELECT DISTINCT source, snapshot_id, extraction_date FROM bronze"
    return {name: build_view_sql(name) for name in locations} | {
        "snapshots": snapshots_sql
    }
