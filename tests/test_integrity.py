"""Tests for the integrity audit of the bronze and silver layers."""

from __future__ import annotations

from rosterlake.model import PAGE_SCHEMA
from rosterlake.operators.integrity import audit_layers
from rosterlake.plans import loading
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, catalogue, day, make_df, make_snapshot_rows


def test_audit_counts_violations_per_constraint(spark):
    pages = make_snapshot_rows(1, day(1), [], []) + [(1, 0, "catalog", day(2), None)]
    silver = catalogue(
        spark,
        entities=[
            (0, "Ada"),
            (0, "Ada"),
            (0, "Zed", "t" * 51),
            (None, None),
            (None, "🌀" * 100),
        ],
        powers=[(1, 0, ""), (2, 9, "P"), (3, 9, "P"), (4, None, "P")],
        gadgets=[(1, 0, "g" * 101)],
    )
    audit_df = audit_layers(make_df(spark, PAGE_SCHEMA, pages), silver)
    assert to_multiset(audit_df.filter("violations > 0")) == to_multiset(
        [
            ("bronze", "payload", "not_null", 1),
            ("bronze", "snapshot_id,page_no", "primary_key", 1),
            ("entity", "id", "not_null", 2),
            ("entity", "name", "not_null", 1),
            ("entity", "tier", "max_length", 1),
            ("entity", "id", "primary_key", 2),
            ("power", "entity_id", "not_null", 1),
            ("power", "entity_id", "foreign_key", 2),
            ("gadget", "name", "max_length", 1),
        ]
    )


def test_silver_rebuilt_from_edge_case_pages_has_no_violations(spark, lake):
    lake.bronze.append(
        make_df(spark, PAGE_SCHEMA, generate_edge_case_tables(seed=4)["bronze_pages"])
    )
    loading.replay_with_quarantine(lake)
    audit_rows = audit_layers(lake.bronze.read(), lake.catalogue()).collect()
    assert {row.violations for row in audit_rows} == {0}
