"""Tests for backfilling silver columns from JSON keys the load ignores. All pages are synthetic."""

from __future__ import annotations

import pytest

from rosterlake.model import PAGE_SCHEMA
from rosterlake.operators.new_fields import NewField
from rosterlake.plans import loading
from rosterlake.plans.backfill import backfill_fields
from rosterlake.plans.publishing import publish_gold
from rosterlake.queries.upkeep import NEW_FIELDS
from tests.support import to_multiset, day, entry, make_df, make_snapshot_rows

BACKFILL_FIELDS = [
    *map(NewField.parse, [*NEW_FIELDS.split(), "entity.hue=rarity.hue:double"])
]
FIRST_PAYLOAD = """{"list": [
    {"id": 1, "name": "Ada", "playable": true, "art": {"name": "old"}, "rarity": {"hue": 0.5},
     "gadgets": [{"id": 7, "charges": 3}, {"id": 7, "charges": 0}, {"id": 8, "charges": -1}]},
    {"id": 2, "name": "Ada", "playable": "true", "art": "{\\"name\\": \\"text\\"}",
     "starPowers": [{"id": 9, "charges": 5}], "gadgets": [{"id": 9}]}]}"""
SECOND = """{"list": [
    {"id": "1", "name": "Ada", "playable": 1, "playable": false, "art": {"name": 5, "name": ""}},
    {"id": 2, "name": "Ada", "playable": true, "playable": null, "art": {"name": 7},
     "gadgets": [{"id": 7, "charges": "4"}, {"id": 8, "charges": 2}, {"id": 9, "charges": 3.0},
                 {"id": 9, "charges": 9223372036854775808}]}]}"""
INVALID_PAYLOADS = [
    '{"list": [{"id": 2, "playable": true}]}',
    '{"list": [{"id": 2, "name": "Ada", "art":',
]


def test_backfill_uses_latest_correctly_typed_value_and_later_loads_preserve_it(
    spark, lake
):
    pages = make_snapshot_rows(2, day(1), FIRST_PAYLOAD) + make_snapshot_rows(
        1, day(2), SECOND
    )
    lake.bronze.append(
        make_df(
            spark, PAGE_SCHEMA, pages + make_snapshot_rows(3, day(3), *INVALID_PAYLOADS)
        )
    )
    loading.replay(lake)

    def read_silver_rows():
        columns = "kind", "id", "playable", "art_name", "hue", "charges", "updated_at"
        return to_multiset(lake.catalogue().stacked().select(*columns))

    expected = [
        ("entity", 1, False, "", 0.5, None, day(20)),
        ("gadget", 7, None, None, None, 0, day(20)),
        ("gadget", 8, None, None, None, 2, day(20)),
        *[(kind, 9, None, None, None, None, day(1)) for kind in ("power", "gadget")],
        ("entity", 2, None, None, None, None, day(1)),
    ]
    for now in (day(20), day(21)):
        backfill_fields(lake, BACKFILL_FIELDS, now)
        assert read_silver_rows() == to_multiset(expected)

    lake.bronze.append(
        make_df(
            spark,
            PAGE_SCHEMA,
            make_snapshot_rows(4, day(22), [entry(1, "Zed", gadgets=[(7,)])]),
        )
    )
    expected[0] = (*expected[0][:-1], day(22))
    loading.load_latest(lake)
    assert read_silver_rows() == to_multiset(expected)
    loading.mirror_latest(lake)
    assert read_silver_rows() == to_multiset(expected[:2])
    assert publish_gold(lake).verify().total_gadgets == 1


@pytest.mark.parametrize(
    "text",
    [
        "power.x",
        "bronze.x=x:string",
        "power.x=x:date",
        "power.name=x:string",
        "power.x=ID:bigint",
    ],
)
def test_parse_requires_new_field_with_known_table_and_type(text):
    with pytest.raises(ValueError):
        NewField.parse(text)
