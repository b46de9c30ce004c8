"""Readers for the input tables, each a ``<name>.parquet`` file or directory in a data directory.

Tables are read with explicit schemas, so no Spark job is triggered for schema inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlake import model
from rosterlake.model import ABILITY_KINDS, Catalogue, union_tagged
from rosterlake.sources.formats import Table

SCHEMAS = {
    "api_responses": model.RESPONSE_SCHEMA,
    "bronze_pages": model.PAGE_SCHEMA,
    "silver_entity": model.ENTITY_SCHEMA,
    "silver_power": model.ABILITY_SCHEMA,
    "silver_gadget": model.ABILITY_SCHEMA,
    "staged_entity": model.STAGED_ENTITY_SCHEMA,
    "staged_power": model.STAGED_ABILITY_SCHEMA,
    "staged_gadget": model.STAGED_ABILITY_SCHEMA,
    "entity_removals": model.REMOVAL_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and newly arriving files, oldest first."""
    return Table(SCHEMAS[name]).stream(
        spark, get_table_path(data_dir, name), files_per_batch
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived pages from the bronze layer."""
    return read_table(spark, data_dir, "bronze_pages")


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver entity table."""
    return read_table(spark, data_dir, "silver_entity")


def read_abilities(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """Union the powers and gadgets of ``layer`` (``silver`` or ``staged``), tagged by ``kind``."""
    dfs_by_kind = {
        kind: read_table(spark, data_dir, f"{layer}_{kind}") for kind in ABILITY_KINDS
    }
    return union_tagged("kind", dfs_by_kind)


def read_silver(spark: SparkSession, data_dir: str) -> Catalogue:
    """Read the silver entity, power and gadget tables."""
    return Catalogue(
        *(read_table(spark, data_dir, f"silver_{name}") for name in Catalogue._fields)
    )


def read_staged(spark: SparkSession, data_dir: str) -> Catalogue:
    """Read the staged entity, power and gadget rows, which are not yet validated or merged."""
    return Catalogue(
        *(read_table(spark, data_dir, f"staged_{name}") for name in Catalogue._fields)
    )


def stream_staged(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Union the staged feeds for ``kinds`` into a single stream, tagged by ``kind``."""
    streams_by_kind = {
        kind: stream_table(spark, data_dir, f"staged_{kind}", files_per_batch)
        for kind in kinds
    }
    return union_tagged("kind", streams_by_kind)
