"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes and ``NaN``, and ignores any content after the first
value. Parser options disable the former. To detect trailing content, the input is wrapped in an
envelope that ends with a sentinel::

    {"<pair>": [<text>, {"seal": "<token>"}]}

The sentinel is parsed as the second and last element only if the input was exactly one value. The
token is random so that no input can spoof the envelope; it does not affect any result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)

# Schema for an object with unknown keys. Non-string values are read as their JSON text.
JSON_OBJECT_TYPE = "map<string, string>"

# The parser's default limits would reject valid JSON with a very long or deeply nested value.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# The parser's key limit of 50,000 UTF-16 code units is not configurable. Keys of this many
# characters always fit.
_MAX_KEY_LENGTH = 24_000

_SENTINEL_TOKEN = uuid.uuid4().hex
_PAIR_KEY = f"pair_{_SENTINEL_TOKEN}"
_SENTINEL_JSON = f'{{"seal":"{_SENTINEL_TOKEN}"}}'
_STRICT_PARSER_OPTIONS = UNLIMITED_PARSER_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_INTEGER_PATTERN = r"^-?(0|[1-9][0-9]*)\z"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct; null unless it is one JSON object matching ``fields_ddl``."""

    def is_well_formed(parsed: Column) -> Column:
        pair = parsed[_PAIR_KEY]
        return (
            parsed["misfit"].isNull()
            & (size(pair) == 2)
            & (get(pair, 1)["seal"] == _SENTINEL_TOKEN)
        )

    envelope = concat(lit(f'{{"{_PAIR_KEY}":['), text, lit(f",{_SENTINEL_JSON}]}}"))
    envelope_schema = (
        f"{_PAIR_KEY} array<struct<seal: string, {fields_ddl}>>, misfit string"
    )
    # Filter a single-element array to validate the result; when() would parse the JSON again.
    return get(
        F.filter(
            array(from_json(envelope, envelope_schema, _STRICT_PARSER_OPTIONS)),
            is_well_formed,
        ),
        0,
    )[_PAIR_KEY][0]


def truncate_long_keys(text: Column) -> Column:
    """Truncate keys that are too long for the parser without changing whether the JSON is valid."""
    long_key_pattern = rf'("{_STRING_CHAR_PATTERN}{{{_MAX_KEY_LENGTH}}}+){_STRING_CHAR_PATTERN}++("\s*+:)'
    return regexp_replace(
        text, f'{long_key_pattern}|("{_STRING_BODY_PATTERN}"?)', "$1$2$3"
    )


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type. False for null.

    Values are scanned but never materialized. Objects, the common case, take a single pass. Any
    other input is valid if it parses both as an object member's value and as an array's contents.
    """

    def is_object(*parts: Column) -> Column:
        return parse_object(concat(*parts), "unused: string").isNotNull()

    truncated = truncate_long_keys(text)
    is_valid_member = is_object(lit('{"value":'), truncated, lit("}"))
    return is_object(text) | (
        is_valid_member & is_object(lit('{"value":['), truncated, lit("]}"))
    )


def parse_integer_id(text: Column) -> Column:
    """Parse a JSON integer literal as a 64-bit integer; null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def _keep_last_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence."""

    def keep_last(entry_array: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            later_keys = F.slice(entry_array["key"], index + 2, size(entry_array))
            return ~array_contains(later_keys, entry["key"])

        return F.filter(entry_array, is_last)

    return transform(array(entries), keep_last)[0]


def _to_json_text(value: Column) -> Column:
    """Serialize a value read as a string back to JSON, re-quoting it if it has the ``~`` marker."""
    quoted = btrim(to_json(array(value)), lit("[]"))
    return when(~value.startswith("~"), value).otherwise(quoted)


def _rewrite_object(
    text: Column, serialize_value: Callable[[Column], Column]
) -> Column:
    """Rebuild a JSON object from the last entry per key, using ``serialize_value`` for values."""
    entries = transform(
        _keep_last_per_key(
            map_entries(from_json(text, JSON_OBJECT_TYPE, UNLIMITED_PARSER_OPTIONS))
        ),
        lambda entry: concat_ws(
            ":", _to_json_text(entry["key"]), serialize_value(entry)
        ),
    )
    return concat(lit("{"), array_join(entries, ","), lit("}"))


def deduplicate_json_keys(text: Column, list_key: str) -> Column:
    """Remove duplicate keys from valid JSON, keeping the last occurrence of each.

    A typed parse rejects ``{"list": 5, "list": []}`` because of the first value, even though the
    second overrides it. Rewriting it to ``{"list":[]}`` allows the parse to be retried. Applies to
    the root object and the objects in its ``list_key`` array. Returns null if the root is not an
    object.
    """

    def serialize_element(element: Column) -> Column:
        rewritten = _rewrite_object(
            element, lambda entry: _to_json_text(entry["value"])
        )
        return coalesce(rewritten, _to_json_text(element))

    def serialize_root_value(entry: Column) -> Column:
        value = entry["value"]
        elements = transform(
            from_json(value, "array<string>", UNLIMITED_PARSER_OPTIONS),
            serialize_element,
        )
        rewritten_list = concat(lit("["), array_join(elements, ","), lit("]"))
        is_list = (entry["key"] == f"~{list_key}") & value.startswith("[")
        return when(is_list, rewritten_list).otherwise(_to_json_text(value))

    # The string "[]" and the array [] are indistinguishable when read as text, so prefix every
    # string with a ~ marker during the rewrite.
    marked = regexp_replace(text, f'"{_STRING_BODY_PATTERN}"', '"~$1"')
    rewritten = _rewrite_object(marked, serialize_root_value)
    return regexp_replace(rewritten, f'"~{_STRING_BODY_PATTERN}"', '"$1"')
