"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.model import ABILITY_SCHEMA, ENTITY_SCHEMA, Catalogue
from rosterlake.sources.tables import SCHEMAS, get_table_path


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, padding missing trailing columns with nulls."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def catalogue(spark: SparkSession, entities=(), powers=(), gadgets=()) -> Catalogue:
    return Catalogue(
        make_df(spark, ENTITY_SCHEMA, entities),
        make_df(spark, ABILITY_SCHEMA, powers),
        make_df(spark, ABILITY_SCHEMA, gadgets),
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables as Parquet and return the data directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(get_table_path(data_dir, name), columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def entry(
    entity_id, name="Ada", tier=None, category=None, powers=(), gadgets=()
) -> dict:
    """Build a payload entry. Each ability is an ``(id, name, description)`` tuple or a prefix of one."""

    def build_abilities(rows):
        return [
            dict(zip(("id", "name", "description"), row, strict=False)) for row in rows
        ]

    return {
        "id": entity_id,
        "name": name,
        "rarity": {"name": tier},
        "class": {"name": category},
        "starPowers": build_abilities(powers),
        "gadgets": build_abilities(gadgets),
    }


def make_snapshot_rows(
    snapshot_id: int, date: datetime, *pages, source: str = "catalog"
) -> list[tuple]:
    """Build the archive rows for a snapshot. Each page is a list of entries or a raw payload string."""
    payloads = (
        page if isinstance(page, str) else json.dumps({"list": page}) for page in pages
    )
    return [
        (snapshot_id, page_number, source, date, payload, date)
        for page_number, payload in enumerate(payloads)
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to an unordered multiset. Floats are rounded because sums depend on addition order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
