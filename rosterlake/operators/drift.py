"""Detect schema drift in each source's JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    flatten,
    from_json,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    reverse,
    stack,
    try_element_at,
    when,
)

from rosterlake.functions.json_text import UNLIMITED_PARSER_OPTIONS, JSON_OBJECT_TYPE
from rosterlake.operators.documents import (
    ABILITY_FIELDS,
    ABILITY_KEYS,
    LABEL_KEYS,
    LIST_KEY,
    with_documents,
)

# JSON keys read during a load, by document level.
KNOWN_KEYS = {
    "document": [LIST_KEY],
    "entry": ["id", "name", *LABEL_KEYS.values(), *ABILITY_KEYS.values()],
    **{key: ["name"] for key in LABEL_KEYS.values()},
    **{kind: list(ABILITY_FIELDS) for kind in ABILITY_KEYS},
}


def _parse_root_object(entries: Column) -> Column:
    """Parse the payload's root object into a map of key to value text.

    The root usually contains only the list, so parsing can be skipped: the list's JSON starts after
    the first colon, and ``from_json`` ignores the trailing brace.
    """
    has_only_list = json_object_keys("payload") == lit([LIST_KEY])
    list_json = when(
        entries.isNotNull(), expr("substring(payload, instr(payload, ':') + 1)")
    )
    parsed = from_json("payload", JSON_OBJECT_TYPE, UNLIMITED_PARSER_OPTIONS)
    return when(has_only_list, create_map(lit(LIST_KEY), list_json)).otherwise(parsed)


def _parse_entry_objects(root: Column) -> Column:
    """Parse the root's last list as an array of maps, since the typed document drops unknown keys."""
    list_members = F.filter(map_entries(root), lambda member: member["key"] == LIST_KEY)
    last_list = try_element_at(list_members, lit(-1))["value"]
    return from_json(last_list, f"array<{JSON_OBJECT_TYPE}>", UNLIMITED_PARSER_OPTIONS)


def _explode_objects(archive_df: DataFrame) -> DataFrame:
    """Return one row per JSON ``object`` (as a map) in non-corrupt pages, with its ``level``."""
    entries = col("document")[LIST_KEY]
    objects_by_level = {
        "document": array("root"),
        "entry": _parse_entry_objects(col("root")),
        **{key: entries[key] for key in LABEL_KEYS.values()},
        **{
            kind: flatten(array_compact(entries[key]))
            for kind, key in ABILITY_KEYS.items()
        },
    }
    stack_args = (
        column
        for level, objects in objects_by_level.items()
        for column in (lit(level), objects)
    )
    return (
        with_documents(
            archive_df, label_type=JSON_OBJECT_TYPE, ability_type=JSON_OBJECT_TYPE
        )
        .filter("document IS NOT NULL")
        .withColumn("root", explode(array(_parse_root_object(entries))))
        .select(
            "*",
            stack(lit(len(objects_by_level)), *stack_args).alias("level", "objects"),
        )
        .select(
            "source", "extraction_date", "level", explode("objects").alias("object")
        )
    )


def profile_key_usage(archive_df: DataFrame) -> DataFrame:
    """Profile the JSON keys with non-null values, by source and level.

    Returns each key's occurrence count, when it was first and last seen, and whether loads read it.
    """
    known_paths = [
        f"{level}.{key}" for level, keys in KNOWN_KEYS.items() for key in keys
    ]
    # Parsed maps retain duplicate keys, so count only the last occurrence of each.
    is_last = "array_position(keys_backwards, json_key) = size(keys_backwards) - index"
    return (
        _explode_objects(archive_df)
        .withColumn("keys_backwards", reverse(map_keys("object")))
        .selectExpr(
            "*", "size(array_distinct(keys_backwards)) = size(object) AS has_no_repeats"
        )
        .selectExpr("*", "posexplode(object) AS (index, json_key, value)")
        .filter(f"value IS NOT NULL AND (has_no_repeats OR {is_last})")
        .groupBy("source", "level", "json_key")
        .agg(
            count("*").alias("object_count"),
            F.min("extraction_date").alias("first_seen"),
            F.max("extraction_date").alias("last_seen"),
        )
        .withColumn("known", concat_ws(".", "level", "json_key").isin(known_paths))
    )
