"""Tests for the values and row order of gold views and reports, using a small catalogue."""

from __future__ import annotations

import pytest

from rosterlake.model import ENTITY_SCHEMA, PAGE_SCHEMA
from rosterlake.operators import balance, reports, views
from rosterlake.plans.loading import load_latest
from rosterlake.plans.publishing import publish_gold
from rosterlake.session import create_isolated_session
from rosterlake.sources.lakehouse import Lakehouse
from tests.support import (
    to_multiset,
    catalogue,
    day,
    entry,
    make_df,
    collect_rows,
    make_snapshot_rows,
)


@pytest.fixture
def small(spark):
    return catalogue(
        spark,
        entities=[
            (1, "Zed", "Common", "Tank"),
            (2, "ash", "Epic", "Tank"),
            (3, "Gone", "Seasonal", "Unknown"),
            (4, "Dee", None, None),
            (5, "Émi", "épic ", "tank"),
        ],
        powers=[
            (2**40, 1, "Last"),
            (-1, 1, ""),
            (12, 1, "Mid"),
            (13, 2, "P"),
            (14, 99, "Orphan"),
        ],
        gadgets=[(12, 1, "G"), (22, 1, "G"), (23, 5, "G"), (24, 5, "G")],
    )


def test_null_and_literal_unknown_categories_are_grouped_separately(small):
    assert collect_rows(views.entities_by_category(small.entity)) == [
        (1, "Tank", 3, "ash, Émi, Zed"),
        (2, "Unknown", 1, "Dee"),
        (3, "Unknown", 1, "Gone"),
    ]


def test_unlisted_tiers_sort_first_and_unknown_last(small):
    assert collect_rows(views.entities_by_tier(small.entity)) == [
        (1, "Seasonal", 1, "Gone"),
        (2, "Common", 1, "Zed"),
        (3, "Epic", 2, "ash, Émi"),
        (4, "Unknown", 1, "Dee"),
    ]


def test_tier_listing_order_matches_tier_view(spark):
    tiers = [
        "Seasonal",
        "Heirloom",
        "seasonal",
        "Heirloom",
        *["Unknown", None] * 2,
        "Rare",
    ]
    entities_df = make_df(
        spark, ENTITY_SCHEMA, zip(range(9), "abAdefghi", tiers, strict=True)
    )
    listed_names = [
        row.name
        for row in reports.build_tier_listing(entities_df).orderBy("position").collect()
    ]
    assert "".join(listed_names) == "bdAaifheg"
    rosters = [row.entities for row in views.entities_by_tier(entities_df).collect()]
    assert ", ".join(listed_names) == ", ".join(rosters)


def test_tier_distribution_uses_total_entity_count_and_custom_tier_order(small):
    assert collect_rows(
        views.tier_distribution(small.entity, ladder=["Epic", "Seasonal"])
    ) == [
        ("Common", 1, 20.0, 1),
        ("Epic", 2, 40.0, 2),
        ("Seasonal", 1, 20.0, 3),
    ]


def test_statistics_are_sorted_by_total_then_name(small):
    result_df = views.entity_statistics(small).select(
        "name", "power_count", "gadget_count"
    )
    assert collect_rows(result_df) == [
        ("Zed", 3, 2),
        ("Émi", 0, 2),
        ("ash", 1, 0),
        ("Dee", 0, 0),
        ("Gone", 0, 0),
    ]


def test_ability_lists_are_sorted_by_id_and_null_when_empty(small):
    result_df = views.aggregate_abilities_per_entity(
        small.entity, small.power, "power"
    ).select("name", "powers")
    assert collect_rows(result_df) == [
        ("Zed", ", Mid, Last"),
        ("ash", "P"),
        ("Dee", None),
        ("Émi", None),
        ("Gone", None),
    ]


def test_histograms_are_sorted_ascending_and_omit_empty_bins(small):
    assert collect_rows(
        reports.ability_count_histograms(views.compute_kit_sizes(small))
    ) == [
        ("gadget", 0, 3),
        ("gadget", 2, 2),
        ("power", 0, 3),
        ("power", 1, 1),
        ("power", 3, 1),
    ]


def test_heatmap_pivots_categories_into_columns(small):
    heatmap_df = balance.heatmap(
        balance.compute_average_abilities(views.compute_kit_sizes(small))
    )
    assert heatmap_df.columns == ["tier", "category_Tank", "category_Unknown"]
    assert collect_rows(heatmap_df) == [
        ("Common", 5.0, None),
        ("Epic", 1.5, None),
        ("Seasonal", None, 0.0),
    ]


def test_long_lists_are_complete_and_sorted_across_partitions(spark, as_if_large):
    names = [f"{'aA'[n % 2]}{n * 7919 % 1500:04d}" for n in range(6000)]
    tables = catalogue(
        spark,
        entities=[(n, name, None, "Hot") for n, name in enumerate(names)],
        powers=[(-n * 1000, 0, name) for n, name in enumerate(names)],
    )
    entity_names = views.entities_by_category(tables.entity).first().entities
    assert entity_names.split(", ") == sorted(
        names, key=lambda name: (name.lower(), name)
    )
    power_names = (
        views.aggregate_abilities_per_entity(tables.entity, tables.power, "power")
        .first()
        .powers
    )
    assert power_names.split(", ") == names[::-1]


def test_published_views_reflect_writes_from_any_lakehouse_instance(spark, lake, root):
    gold = publish_gold(lake)
    assert tuple(gold.verify()) == (0, 0, 0, 0, 0, None)

    lake.bronze.append(
        make_df(
            spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), [entry(1, powers=[(7,)])])
        )
    )
    load_latest(Lakehouse.open(create_isolated_session(spark), root))
    assert to_multiset(spark.table("dashboard_summary")) == to_multiset(
        [(1, 1, 0, 0, 0, day(1))]
    )

    other_store = Lakehouse.open(spark, root).silver
    other_store.commit(
        other_store.current(),
        append={"entity": make_df(spark, ENTITY_SCHEMA, [(2, "O'Hara")])},
    )
    result_df = gold.sql(
        "SELECT id FROM entity_statistics WHERE name = :name", {"name": "O'Hara"}
    )
    assert to_multiset(result_df) == to_multiset([(2,)])
