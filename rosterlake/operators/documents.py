"""From archived pages to flat entries and abilities.

A page holds one JSON document::

    {"list": [{"id": 7, "name": "...", "rarity": {"name": "..."}, "class": {"name": "..."},
               "starPowers": [{"id": 9, "name": "...", "description": "..."}], "gadgets": [...]}]}

Each element of ``list`` is an *entry*: one sighting of an entity. Keys are case-sensitive, other
keys are ignored, the last of a repeated key counts, and null reads as missing. Ids may be quoted.
A page is *corrupt* if it is no JSON object, or if an array or object above has another type.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    explode,
    flatten,
    struct,
    when,
    zeroifnull,
)

from rosterlake.functions.json_text import (
    parse_integer_id,
    is_valid_json,
    parse_object,
    truncate_long_keys,
    deduplicate_json_keys,
)
from rosterlake.functions.rules import ENTITY_VIOLATION_SQL
from rosterlake.functions.sql_text import quote_identifier
from rosterlake.model import ABILITY_ORDER, ENTRY_ORDER, ABILITY_KINDS
from rosterlake.operators.spreading import repartition_if_needed

# The document's keys for the entry list, the two labels and the two kinds of ability.
LIST_KEY = "list"
LABEL_KEYS = {"tier": "rarity", "category": "class"}
ABILITY_KEYS = {"power": "starPowers", "gadget": "gadgets"}

ABILITY_FIELDS = ("id", "name", "description")
PAGE_COLUMNS = ("source", "snapshot_id", "extraction_date", "page_no")
RECORD_VALUES = ("entity_id", "name", "tier", "category", "description")


@lru_cache(maxsize=1)
def _normalize_payload(application: SparkContext) -> Column:
    """A payload that is valid JSON, without its superseded keys and with its longest ones cut.

    Building this expression takes hundreds of calls to the JVM, so it is done once per application.
    """
    payload = col("payload")
    return when(
        is_valid_json(payload),
        deduplicate_json_keys(truncate_long_keys(payload), LIST_KEY),
    )


def _build_struct_ddl(texts: Sequence[str], others: Sequence[str]) -> str:
    return f"struct<{', '.join([*(f'{name}: string' for name in texts), *others])}>"


def _parse_payload(pages: DataFrame, fields: str) -> Column:
    """The ``payload`` as a struct of the DDL ``fields``; null if it does not fit them.

    Only a page that fails the typed parse is simplified and read a second time.
    """
    simplified = _normalize_payload(pages.sparkSession.sparkContext)
    return coalesce(
        parse_object(col("payload"), fields), parse_object(simplified, fields)
    )


def with_documents(
    pages: DataFrame,
    label_type: str,
    ability_type: str,
    entry_fields: Sequence[str] = (),
) -> DataFrame:
    """Add each page's ``document``, null if it is corrupt, given its innermost objects' types."""
    labels = [f"{key}: {label_type}" for key in LABEL_KEYS.values()]
    abilities = [f"{key}: array<{ability_type}>" for key in ABILITY_KEYS.values()]
    entry_type = _build_struct_ddl(["id", "name"], [*labels, *abilities, *entry_fields])
    # A generator of one value is evaluated once per page. A plain column would be copied into
    # every filter that the optimizer pushes down.
    document = explode(array(_parse_payload(pages, f"{LIST_KEY}: array<{entry_type}>")))
    return repartition_if_needed(pages, "snapshot_id", "page_no").withColumn(
        "document", document
    )


def parse_pages(
    pages: DataFrame,
    ability_fields: Sequence[str] = ABILITY_FIELDS,
    further_keys: Sequence[str] = (),
) -> DataFrame:
    """One row per page: whether it is ``corrupt``, and its typed ``entries``, null without a list.

    Ability fields that are not asked for are checked for syntax but never decoded. The
    ``further_keys`` of entries, labels and abilities are read as variants, which any value fits.
    """
    further = [f"{quote_identifier(key)}: variant" for key in further_keys]
    types = _build_struct_ddl(["name"], further), _build_struct_ddl(
        ability_fields, further
    )
    return with_documents(pages, *types, further).selectExpr(
        *PAGE_COLUMNS, "document IS NULL AS corrupt", f"document.{LIST_KEY} AS entries"
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Per page: whether it is corrupt, and how many entries, powers and gadgets it holds."""
    lists = {"entry": col("entries")} | {
        kind: flatten(array_compact(f"entries.{key}"))
        for kind, key in ABILITY_KEYS.items()
    }
    sizes = {
        f"{name}_count": zeroifnull(array_size(elements)).cast("bigint")
        for name, elements in lists.items()
    }
    parsed = parse_pages(pages, ability_fields=())
    return parsed.withColumns(sizes).select("snapshot_id", "page_no", "corrupt", *sizes)


def explode_entries(
    pages: DataFrame,
    ability_fields: Sequence[str] = ABILITY_FIELDS,
    further_keys: Sequence[str] = (),
) -> DataFrame:
    """One row per entry, and one with a null ``pos`` for each page that has none.

    Besides the page's columns and ``corrupt``, a row has ``pos``, ``id``, ``name``, ``tier``,
    ``category``, the arrays ``power`` and ``gadget``, and ``fault``: why the entry is invalid. With
    ``further_keys`` it also has the whole parsed ``entry``.
    """
    return (
        parse_pages(pages, ability_fields, further_keys)
        .selectExpr("*", "posexplode_outer(entries) AS (pos, entry)")
        .select(
            *PAGE_COLUMNS,
            "corrupt",
            "pos",
            parse_integer_id(col("entry.id")).alias("id"),
            "entry.name",
            *(
                col(f"entry.{key}.name").alias(label)
                for label, key in LABEL_KEYS.items()
            ),
            *(col(f"entry.{key}").alias(kind) for kind, key in ABILITY_KEYS.items()),
            *(["entry"] if further_keys else []),
        )
        .selectExpr("*", f"if(pos IS NULL, NULL, {ENTITY_VIOLATION_SQL}) AS fault")
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """The rows of ``page_entries`` that are entries and may be stored."""
    return entries.filter("pos IS NOT NULL AND fault IS NULL")


def explode_abilities(
    entries: DataFrame,
    kinds: Sequence[str] = ABILITY_KINDS,
    keep: Sequence[str] = PAGE_COLUMNS,
) -> DataFrame:
    """One row per ability of the given ``kinds``, with its parsed fields and its entry's columns.

    Those are the ones to ``keep``, ``pos``, and the entry's id as ``entity_id``.
    """
    lists = ", ".join(f"'{kind}', {kind}" for kind in kinds)
    return (
        entries.selectExpr("*", f"stack({len(kinds)}, {lists}) AS (kind, listed)")
        .selectExpr("*", "posexplode(listed) AS (ability_pos, ability)")
        .selectExpr(*keep, "pos", "kind", "ability_pos", "id AS entity_id", "ability.*")
        .withColumn("id", parse_integer_id(col("id")))
    )


def flatten_to_records(entries: DataFrame) -> DataFrame:
    """Entries and their abilities as rows of one shape, so that one pass serves all three tables.

    A record has its place, a ``kind``, an ``id`` and the ``RECORD_VALUES``. The kind is ``entity``,
    ``power`` or ``gadget``, or ``page`` for a page without entries. An entity is its own
    ``entity_id``. ``fault`` says why no load can take the record, and is null if one can.
    """
    list_type = entries.schema["power"].dataType
    name, description = (
        f"ability.{field}" if field in list_type.elementType.names else "string(NULL)"
        for field in ("name", "description")
    )
    # A row's own record comes from a third list, which holds a single null.
    lists = f"""stack(3,
        if(pos IS NULL, 'page', 'entity'), false, CAST(array(NULL) AS {list_type.simpleString()}),
        'power', true, power,
        'gadget', true, gadget
    ) AS (kind, is_ability, listed)"""
    fault = """CASE
        WHEN corrupt THEN 'corrupt_page'
        WHEN NOT is_ability THEN fault
        WHEN fault IS NOT NULL THEN 'invalid_owner'
        WHEN ability_id IS NULL THEN 'id_not_null'
    END AS fault"""
    return (
        entries.selectExpr("*", lists)
        .selectExpr("*", "posexplode(listed) AS (ability_pos, ability)")
        .withColumn("ability_id", parse_integer_id(col("ability.id")))
        .selectExpr(
            "source",
            *ENTRY_ORDER,
            "if(is_ability, ability_pos, NULL) AS ability_pos",
            "kind",
            "if(is_ability, ability_id, id) AS id",
            "id AS entity_id",
            f"if(is_ability, {name}, name) AS name",
            "if(is_ability, NULL, tier) AS tier",
            "if(is_ability, NULL, category) AS category",
            f"{description} AS description",
            fault,
        )
    )


def get_valid_records(entries: DataFrame) -> DataFrame:
    """The ``entry_records`` that a load can take: valid entries and their abilities with an id."""
    return (
        flatten_to_records(filter_valid_entries(entries))
        .filter("id IS NOT NULL")
        .drop("fault")
    )


def get_deduplicated_records(entries: DataFrame) -> DataFrame:
    """One sound record per kind and id, as in a load: an entity's last and an ability's first."""
    record = struct(*ABILITY_ORDER, *RECORD_VALUES)
    last_entry = F.max(when(col("kind") == "entity", record))
    winner = coalesce(last_entry, F.min(record)).alias("winner")
    return (
        get_valid_records(entries)
        .groupBy("id", "kind")
        .agg(winner)
        .select("id", "kind", "winner.*")
    )
