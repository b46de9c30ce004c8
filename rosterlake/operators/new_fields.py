"""Extract archived fields that the load ignores and backfill them into the silver tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from rosterlake.functions.json_text import parse_integer_id
from rosterlake.model import (
    ABILITY_SCHEMA,
    ABILITY_ORDER,
    ENTITY_SCHEMA,
    ENTRY_ORDER,
    Catalogue,
)
from rosterlake.operators.documents import (
    ABILITY_FIELDS,
    ABILITY_KEYS,
    LABEL_KEYS,
    explode_entries,
    filter_valid_entries,
)

# Maps each column type to the JSON value types it accepts, as named by schema_of_variant.
_JSON_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
}
_FIELD_SPEC_PATTERN = re.compile(r"(\w+)\.(\w+)=([\w-]+(?:\.[\w-]+)*):(\w+)")


@dataclass(frozen=True)
class NewField:
    """A new ``column`` of a silver ``table``, and its JSON ``path`` within an entry or ability."""

    table: str
    column: str
    path: tuple[str, ...]
    data_type: str

    def __post_init__(self) -> None:
        if self.table not in Catalogue._fields or self.data_type not in _JSON_TYPES:
            raise ValueError(
                f"Tables are {Catalogue._fields}, and types {tuple(_JSON_TYPES)}"
            )
        if self.column.lower() in {"kind", *ENTITY_SCHEMA.names, *ABILITY_SCHEMA.names}:
            raise ValueError(f"Silver already has a column {self.column}")
        loaded_keys = [*ABILITY_FIELDS, *LABEL_KEYS.values(), *ABILITY_KEYS.values()]
        if self.new_key.lower() in map(str.lower, loaded_keys):
            raise ValueError(f"The load already reads a key {self.new_key}")

    @classmethod
    def parse(cls, spec: str) -> NewField:
        """Parse a field spec of the form ``table.column=key.key:type``."""
        if not (spec_match := _FIELD_SPEC_PATTERN.fullmatch(spec)):
            raise ValueError(f"Not of the form table.column=key.key:type: {spec}")
        table, column, path, data_type = spec_match.groups()
        return cls(table, column, tuple(path.split(".")), data_type)

    @property
    def new_key(self) -> str:
        """The first key of the path that the load does not read."""
        return self.path[self._loaded_steps]

    def value(self, record: Column) -> Column:
        """Extract the field from a parsed entry or ability; null if missing or of the wrong type."""
        for key in self.path[: self._loaded_steps + 1]:
            record = record[key]
        variant_path = "$" + "".join(
            f"['{key}']" for key in self.path[self._loaded_steps + 1 :]
        )
        variant_value = try_variant_get(record, variant_path, "variant")
        type_matches = schema_of_variant(variant_value).rlike(
            f"^({_JSON_TYPES[self.data_type]})"
        )
        return when(type_matches, variant_value.try_cast(self.data_type))

    @property
    def _loaded_steps(self) -> int:
        is_in_label = self.table == "entity" and self.path[0] in LABEL_KEYS.values()
        return int(is_in_label and len(self.path) > 1)


def _value_column_name(field: NewField) -> str:
    return f"{field.table}_{field.column}"


def get_latest_field_values(
    archive_df: DataFrame, fields: Sequence[NewField]
) -> DataFrame:
    """Return each field's latest non-null value per ``kind`` and ``id`` from valid archive entries.

    The archive is parsed once for all tables, and records with none of the fields are dropped
    before the shuffle.
    """

    def extract_records(kind: str) -> Column:
        def build_record_struct(record: Column, ability_pos: Column) -> Column:
            value_columns = (
                (field.value(record) if field.table == kind else lit(None))
                .cast(field.data_type)
                .alias(_value_column_name(field))
                for field in fields
            )
            key_columns = lit(kind).alias("kind"), parse_integer_id(record["id"]).alias(
                "id"
            )
            return struct(
                *key_columns, ability_pos.alias("ability_pos"), *value_columns
            )

        return transform(
            array("entry") if kind == "entity" else col(kind), build_record_struct
        )

    def latest_non_null(name: str) -> Column:
        ordered_value = when(col(name).isNotNull(), struct(*ABILITY_ORDER, name))
        return F.max(ordered_value)[name].alias(name)

    column_names = list(map(_value_column_name, fields))
    kinds = sorted({field.table for field in fields})
    entries_df = explode_entries(
        archive_df, ["id"], further_keys=sorted({f.new_key for f in fields})
    )
    return (
        filter_valid_entries(entries_df)
        .select(
            *ENTRY_ORDER,
            explode(array(*map(extract_records, kinds))).alias("sightings"),
        )
        .select(*ENTRY_ORDER, inline("sightings"))
        .dropna(subset="id")
        .dropna("all", subset=column_names)
        .groupBy("id", "kind")
        .agg(*map(latest_non_null, column_names))
    )


def apply_field_values(
    target_df: DataFrame,
    values_df: DataFrame,
    fields: Sequence[NewField],
    load_time: Column,
) -> DataFrame:
    """Backfill one table's ``fields`` from the output of ``get_latest_field_values``.

    ``updated_at`` is set to ``load_time`` only for rows that change.
    """
    updates_df = values_df.filter(col("kind") == fields[0].table).selectExpr(
        "id", "struct(*) AS _found"
    )
    column_updates = {
        f.column: coalesce(col("_found")[_value_column_name(f)], f.column)
        for f in fields
    }
    is_unchanged = reduce(
        and_, (value.eqNullSafe(col(name)) for name, value in column_updates.items())
    )
    column_updates["updated_at"] = when(is_unchanged, col("updated_at")).otherwise(
        load_time
    )
    return (
        target_df.join(updates_df, "id", "left")
        .withColumns(column_updates)
        .drop("_found")
    )
