"""Tests that page parsing in Spark matches Python's JSON parser under the document rules.

The malformed payloads are synthetic.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterlake.functions.json_text import is_valid_json
from rosterlake.model import PAGE_SCHEMA, STRING, schema
from rosterlake.operators.documents import (
    explode_abilities,
    summarize_pages,
    explode_entries,
)
from rosterlake.operators.drift import profile_key_usage
from rosterlake.queries.archive import ability_explode
from tests import row_model
from tests.support import (
    to_multiset,
    day,
    entry,
    make_df,
    make_snapshot_rows,
    write_tables,
)

TRICKY_TEXTS = [
    *(
        "",
        " ",
        "{}",
        " {}\r\n",
        "[]",
        "[{}]",
        "null",
        "true",
        "5",
        "-",
        '"text"',
        "\ufeff{}",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{},{"seal":"0"}]}',
        '1,"0"]}',
        "1 2",
        "nul",
        "01",
        "1.",
    ),
    *(
        "{'list': []}",
        "{list: []}",
        '{"a": NaN}',
        '{"a": -Infinity}',
        '{"a": 1,}',
        "{} // note",
    ),
    *('{"a": "\t"}', r'{"a": "\x"}', r'{"list": [{"gadgets": [{"note": "\u12"}]}]}'),
    '{"seal": [], "misfit": 1, "pair": 2, "List": 3}',
    *(
        '{"list": null}',
        '{"list": ""}',
        '{"list": "[]"}',
        '{"list": {}}',
        '{"list": [[]]}',
    ),
    *('{"list": [null]}', '{"list": ["{}"]}', '{"list": [{"rarity": "{}"}]}'),
    *(
        '{"list": [{"class": []}]}',
        '{"list": [{"class": ""}]}',
        '{"list": [{"gadgets": [0]}]}',
    ),
    r'{"list": [{"id": -0, "name": "é🌀\u0000\/", "starPowers": [null]}]}',
    '{"list": [{"id": "7"}, {"id": " 7"}, {"id": "7\\n"}, {"id": "+7"}, {"id": "07"}]}',
    '{"list": [{"id": 9223372036854775807}, {"id": 9223372036854775808}]}',
    '{"list": [{"id": 7.0}, {"id": true}, {"id": [7]}]}',
    '{"list": [{"name": 42}, {"name": false}, {"name": {"a": [1, "b"]}}, {"name": ""}]}',
    '{"list": [{"name": "first", "name": null, "rarity": {"name": "Epic"}, "rarity": {}}]}',
    *(
        '{"list": 5, "list": [{"id": 1}]}',
        '{"list": [], "list": 5}',
        '{"list": [], "list": "[]"}',
    ),
    '{"list": [{"name": "~\\"[x]\\\\", "gadgets": [1, {}],'
    ' "gadgets": [{"name": ["~", {"k": 1}]}]}]}',
    '{"list": [{"class": "Tank", "class": {"name": "' + 'long \\" ' * 20_000 + '"}}]}',
]


def _json_objects(**members: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
    """Return a strategy for JSON object strings that may have duplicate keys or mistyped values."""
    mistyped_value = st.sampled_from(["null", "null", "3", '"[]"', "[]", "{}"])
    member = st.one_of(
        st.tuples(
            st.just(json.dumps(key)), st.one_of(value, value.map(str), mistyped_value)
        ).map(":".join)
        for key, value in members.items()
    )
    return st.lists(member, max_size=5).map(lambda texts: "{" + ", ".join(texts) + "}")


def _json_arrays(element: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
    return st.lists(element, max_size=3).map(lambda texts: "[" + ",".join(texts) + "]")


_json_strings = st.text(st.characters(codec="utf-8"), max_size=4).map(json.dumps)
_ids = st.integers(-(2**64), 2**64).flatmap(
    lambda n: st.sampled_from([f"{n}", f'"{n}"'])
)
_abilities = _json_arrays(
    _json_objects(id=_ids, name=_json_strings, description=_json_strings)
)
_entries = _json_objects(
    id=_ids,
    name=_json_strings,
    rarity=_json_objects(name=_json_strings),
    starPowers=_abilities,
    gadgets=_abilities,
)
_documents = _json_objects(list=_json_arrays(_entries))
_corrupted_documents = st.builds(
    lambda text, index, replacement: text[: index % len(text)]
    + replacement
    + text[index % len(text) + 1 :],
    _documents,
    st.integers(0, 200),
    st.sampled_from(["", '"', "]", "}", ","]),
)


def assert_matches_python_parser(spark, payloads):
    pages_df = make_df(spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), *payloads))
    parsed_pages = [row_model.parse_page(payload) for payload in payloads]
    indexed_entries = [
        (page_no, pos, e)
        for page_no, page in enumerate(parsed_pages)
        for pos, e in enumerate(page or ())
    ]

    corrupt_by_page = dict(
        summarize_pages(pages_df).select("page_no", "corrupt").collect()
    )
    assert {
        payloads[page_no]: is_corrupt for page_no, is_corrupt in corrupt_by_page.items()
    } == {
        payload: page is None
        for payload, page in zip(payloads, parsed_pages, strict=True)
    }
    entries_df = explode_entries(pages_df).filter("pos IS NOT NULL")
    assert to_multiset(
        entries_df.select("page_no", "pos", "id", "name", "tier", "category")
    ) == to_multiset((page_no, pos, *e[:4]) for page_no, pos, e in indexed_entries)
    columns = (
        "page_no",
        "pos",
        "entity_id",
        "kind",
        "ability_pos",
        "id",
        "name",
        "description",
    )
    assert to_multiset(explode_abilities(entries_df).select(*columns)) == to_multiset(
        (page_no, pos, e.id, *ability)
        for page_no, pos, e in indexed_entries
        for ability in e.abilities
    )
    key_counts = {
        (row.level, row.json_key): row.object_count
        for row in profile_key_usage(pages_df).collect()
    }
    assert key_counts == Counter(
        key for payload in payloads for key in row_model.iter_populated_keys(payload)
    )


def test_edge_case_pages_match_python_parser(spark):
    assert_matches_python_parser(spark, TRICKY_TEXTS)


def test_unknown_keys_allow_deep_nesting_and_long_names(spark):
    nested_array = "[" * 1100 + "]" * 1100
    long_key = '"' + 'k\\"🌀' * 20_000 + '"'
    template = '{"list": [{"id": 1, %s, "name": "Ada"}]}'
    valid = [
        template % f'"deep": {nested_array}',
        template % f"{long_key} : 0",
        nested_array,
        f"[{{{long_key}: 0}}]",
    ]
    invalid = [
        nested_array + "]",
        template % f'{long_key[:-1]}\\x": 0',
        '1, "next": 2',
        '1], "next": [2',
    ]
    df = make_df(spark, schema(text=STRING), [(text,) for text in valid + invalid])
    assert [row[0] for row in df.select(is_valid_json(df.text)).collect()] == [
        True
    ] * 4 + [False] * 4

    entries_df = explode_entries(
        make_df(spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), *valid[:2]))
    )
    assert to_multiset(entries_df.select("corrupt", "id", "name")) == to_multiset(
        [(False, 1, "Ada")] * 2
    )


def test_long_description_is_not_truncated(spark, tmp_path):
    length = 20_100_000
    page = [entry(1, powers=[(2, "P", "x" * length)])]
    data_dir = write_tables(tmp_path, bronze_pages=make_snapshot_rows(1, day(1), page))
    lengths_df = ability_explode(spark, data_dir).selectExpr("length(description)")
    assert to_multiset(lengths_df) == to_multiset([(length,)])


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_documents, min_size=40, max_size=40))
def test_generated_pages_match_python_parser(spark, payloads):
    assert_matches_python_parser(spark, payloads)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_corrupted_documents, min_size=40, max_size=40))
def test_is_valid_json_matches_python_parser(spark, corrupted_payloads):
    texts = [None, *TRICKY_TEXTS, *corrupted_payloads]
    df = make_df(spark, schema(text=STRING), [(text,) for text in texts])
    validity_by_text = dict(df.select("text", is_valid_json(df.text)).collect())
    assert validity_by_text == {text: row_model.is_json(text) for text in texts}


@pytest.mark.parametrize("ability_fields", [(), ("id",), ("id", "name", "description")])
def test_pruning_ability_fields_does_not_affect_corrupt_page_detection(
    spark, ability_fields
):
    pages_df = make_df(spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), *TRICKY_TEXTS))
    corrupt_df = (
        explode_entries(pages_df, ability_fields).filter("corrupt").select("page_no")
    )
    expected = [
        (page_no,)
        for page_no, text in enumerate(TRICKY_TEXTS)
        if row_model.parse_page(text) is None
    ]
    assert to_multiset(corrupt_df) == to_multiset(expected)


def test_key_usage_counts_duplicate_key_once_using_last_value(spark):
    payload = """{"gone": 1, "gone": null, "list": "old", "list": [
        {"id": 1, "id": 2, "Class": {"deep": 1}, "class": 3, "class": {"badge": "x", "name": null}},
        null, {"gadgets": [{"id": null, "id": 4}, null, {"": 0}]}]}"""
    usage_df = profile_key_usage(
        make_df(
            spark,
            PAGE_SCHEMA,
            make_snapshot_rows(1, day(1), payload, '{"ignored": 1, "list": 0}'),
        )
    )
    assert to_multiset(
        usage_df.select("level", "json_key", "object_count", "known")
    ) == to_multiset(
        [
            ("document", "list", 1, True),
            ("entry", "id", 1, True),
            ("entry", "Class", 1, False),
            ("entry", "class", 1, True),
            ("entry", "gadgets", 1, True),
            ("class", "badge", 1, False),
            ("gadget", "id", 1, True),
            ("gadget", "", 1, False),
        ]
    )
