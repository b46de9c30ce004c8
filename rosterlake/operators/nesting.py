"""Denormalize the silver tables into nested documents that follow the source schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from rosterlake.functions.aggregates import ability_counts_by_kind
from rosterlake.functions.json_text import UNLIMITED_PARSER_OPTIONS
from rosterlake.model import ENTITY_VALUE_COLUMNS, ABILITY_KINDS, Catalogue
from rosterlake.operators.documents import (
    ABILITY_FIELDS,
    ABILITY_KEYS,
    LABEL_KEYS,
    LIST_KEY,
)
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.ordering import with_group_row_index
from rosterlake.sources.scratch import materialize

MAX_ABILITIES_PER_ENTRY = 100


def _collect_ability_arrays(abilities_df: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's abilities into the arrays ``power`` and ``gadget``, sorted by id."""

    def collect_sorted(kind: str) -> Column:
        ability = when(col("kind") == kind, struct(*ABILITY_FIELDS))
        return sort_array(collect_list(ability)).alias(kind)

    return abilities_df.groupBy(*keys).agg(*map(collect_sorted, ABILITY_KINDS))


def _build_entries(catalogue: Catalogue, run_length: int) -> DataFrame:
    """Build one row per entity and ``entry_no``, with its ``power`` and ``gadget`` arrays.

    Nearly all entities fit in one entry, and their abilities are shuffled only once. Only oversized
    ability lists are ranked and split into chunks, so no array is ever longer than ``run_length``.
    """
    entities_df = catalogue.entity.selectExpr("id AS entity_id", *ENTITY_VALUE_COLUMNS)
    abilities_df = catalogue.abilities().select("entity_id", "kind", *ABILITY_FIELDS)
    ability_counts_df = abilities_df.groupBy("entity_id").agg(*ability_counts_by_kind())
    is_oversized = greatest("power_count", "gadget_count") > run_length
    oversized_lookup = SkewAwareLookup(
        materialize(ability_counts_df.filter(is_oversized), "long-kits"), ["entity_id"]
    )

    single_entries_df = (
        oversized_lookup.join(entities_df, "left_anti")
        .join(
            _collect_ability_arrays(
                oversized_lookup.join(abilities_df, "left_anti"), "entity_id"
            ),
            "entity_id",
            "left",
        )
        .withColumn("entry_no", lit(0))
    )

    abilities_to_split_df = oversized_lookup.join(abilities_df, "left_semi")
    ranked_df = with_group_row_index(
        abilities_to_split_df, ["entity_id", "kind"], ["id"]
    )
    chunked_df = ranked_df.withColumn("entry_no", expr(f"place div {run_length}"))
    entity_lookup = SkewAwareLookup(
        oversized_lookup.join(entities_df, "left_semi"), ["entity_id"]
    )
    split_entries_df = entity_lookup.join(
        _collect_ability_arrays(chunked_df, "entity_id", "entry_no")
    )
    return single_entries_df.unionByName(split_entries_df).withColumnRenamed(
        "entity_id", "id"
    )


def build_catalogue_documents(
    catalogue: Catalogue, run_length: int = MAX_ABILITIES_PER_ENTRY
) -> DataFrame:
    """Serialize the catalogue as JSON documents of one entry each, in a ``value`` column.

    An entry holds at most ``run_length`` abilities of each kind, sorted by id. Longer lists are
    split across several entries of the same entity, numbered by ``entry_no``, so neither document
    size nor per-task work grows with the longest ability list.
    """
    if run_length < 1:
        raise ValueError("run_length must be at least 1")
    entry = struct(
        "id",
        "entry_no",
        "name",
        *(
            expr(f"nvl2({label}, named_struct('name', {label}), NULL) AS {key}")
            for label, key in LABEL_KEYS.items()
        ),
        *(
            expr(f"coalesce({kind}, array()) AS {key}")
            for kind, key in ABILITY_KEYS.items()
        ),
    )
    document = to_json(
        struct(array(entry).alias(LIST_KEY)), {"ignoreNullFields": "true"}
    )
    return _build_entries(catalogue, run_length).select(document.alias("value"))


def parse_exported_entries(documents_df: DataFrame) -> DataFrame:
    """Parse exported documents into one row per entry, with its ability ids and JSON text."""
    ability_array_type = "array<struct<id: bigint, name: string, description: string>>"
    entry_fields = [
        "id: bigint, entry_no: bigint, name: string",
        *(f"{key}: struct<name: string>" for key in LABEL_KEYS.values()),
        *(f"{key}: {ability_array_type}" for key in ABILITY_KEYS.values()),
    ]
    document_schema = f"{LIST_KEY} array<struct<{', '.join(entry_fields)}>>"
    entries = from_json(
        "value", document_schema, UNLIMITED_PARSER_OPTIONS | {"mode": "FAILFAST"}
    )[LIST_KEY]
    entry_json = to_json(
        col("entry").dropFields("entry_no"), {"ignoreNullFields": "true"}
    )
    return documents_df.select(explode(entries).alias("entry")).select(
        "entry.id",
        "entry.entry_no",
        "entry.name",
        *(expr(f"entry.{key}.name AS {label}") for label, key in LABEL_KEYS.items()),
        *(
            expr(
                f"array_join(CAST(entry.{key}.id AS array<string>), ',') AS {kind}_ids"
            )
            for kind, key in ABILITY_KEYS.items()
        ),
        entry_json.alias("entry_json"),
    )
