"""Table schemas, limits and sort keys for the catalogue.

A catalogue lists *entities* (game characters). Each has a tier, a category and *abilities* of two
*kinds*, powers and gadgets. Entities, powers and gadgets have separate id spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

ABILITY_KINDS = ("power", "gadget")

# Maximum lengths, in characters, of names and labels (tier or category) in the silver layer.
MAX_NAME_LENGTH = 100
MAX_LABEL_LENGTH = 50

# Number of abilities of each kind in a complete kit.
FULL_KIT_SIZE = 2

# Known tiers in ascending order, and the placeholder for a missing label.
TIER_ORDER = (
    "Common",
    "Rare",
    "Super Rare",
    "Epic",
    "Mythic",
    "Legendary",
    "Ultra Legendary",
)
UNKNOWN = "Unknown"

DIMENSIONS = ("category", "tier")
ENTITY_VALUE_COLUMNS = ("name", "tier", "category")
ABILITY_VALUE_COLUMNS = ("entity_id", "name", "description")

# Sort keys that define record order in the archive and the staged feeds.
SNAPSHOT_KEY = ("extraction_date", "snapshot_id")
SNAPSHOT_POSITION_COLUMNS = ("page_no", "pos")
ENTRY_ORDER = (*SNAPSHOT_KEY, *SNAPSHOT_POSITION_COLUMNS)
ABILITY_ORDER = (*ENTRY_ORDER, "ability_pos")
STAGE_ORDER = ("extraction_date", "stage_id")


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ENTITY_CONTENT_SCHEMA = schema(id=BIGINT, name=STRING, tier=STRING, category=STRING)
_ABILITY_CONTENT_SCHEMA = schema(
    id=BIGINT, entity_id=BIGINT, name=STRING, description=STRING
)
_AUDIT_SCHEMA = schema(created_at=TIMESTAMP, updated_at=TIMESTAMP)
_STAGING_SCHEMA = schema(stage_id=BIGINT, extraction_date=TIMESTAMP)

RESPONSE_SCHEMA = schema(
    response_id=BIGINT,
    run_id=BIGINT,
    source=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)
PAGE_SCHEMA = schema(
    snapshot_id=BIGINT,
    page_no=BIGINT,
    source=STRING,
    extraction_date=TIMESTAMP,
    payload=STRING,
    created_at=TIMESTAMP,
)
ENTITY_SCHEMA = schema(_ENTITY_CONTENT_SCHEMA, _AUDIT_SCHEMA)
ABILITY_SCHEMA = schema(_ABILITY_CONTENT_SCHEMA, _AUDIT_SCHEMA)
STAGED_ENTITY_SCHEMA = schema(_STAGING_SCHEMA, _ENTITY_CONTENT_SCHEMA)
STAGED_ABILITY_SCHEMA = schema(_STAGING_SCHEMA, _ABILITY_CONTENT_SCHEMA)
REMOVAL_SCHEMA = schema(request_id=BIGINT, entity_id=BIGINT, requested_at=TIMESTAMP)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the leading column ``tag_col``."""
    return union_all(
        df.selectExpr(f"'{name}' AS {tag_col}", "*") for name, df in dfs_by_name.items()
    )


class Catalogue(NamedTuple):
    """The entity table and its two ability tables, either stored or staged."""

    entity: DataFrame
    power: DataFrame
    gadget: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return all three tables, keyed by name."""
        return self._asdict()

    def ability_tables(self) -> dict[str, DataFrame]:
        """Return the two ability tables, keyed by kind."""
        return {"power": self.power, "gadget": self.gadget}

    def abilities(self) -> DataFrame:
        """Union powers and gadgets, with ``kind`` as the discriminator column."""
        return union_tagged("kind", self.ability_tables())

    def stacked(self) -> DataFrame:
        """Union the three stored tables, with one row per ``kind`` and ``id``."""
        union_df = union_tagged("kind", self.tables())
        base_cols = ["kind", "id", "entity_id", *ENTITY_VALUE_COLUMNS, "description"]
        extra_cols = [
            name
            for name in union_df.columns
            if name not in (*base_cols, *_AUDIT_SCHEMA.names)
        ]
        return union_df.select(*base_cols, *extra_cols, *_AUDIT_SCHEMA.names)
