"""Tests that sketch-based queries stay within their documented error bounds."""

from __future__ import annotations
from collections import Counter

import pytest
from rosterlake.operators.sketches import find_frequent_owners


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(rows, exact_counts: Counter):
    total = exact_counts.total()
    assert {row.entity_id for row in rows} >= {
        key for key, n in exact_counts.items() if n >= 0.01 * total
    }
    for row in rows:
        assert row.total_rows == total
        assert exact_counts[row.entity_id] >= 0.005 * total
        assert abs(row.approx_rows - exact_counts[row.entity_id]) <= 0.005 * total


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    owner_expr = "if(id % 100 = 0, -1, if(id % 250 = 1, -2, if(id % 3 = 0, 0, id)))"
    abilities_df = spark.range(300_000).selectExpr(
        "'power' AS kind", f"{owner_expr} AS entity_id"
    )
    exact_counts = Counter(abilities_df.toArrow()["entity_id"].to_pylist())
    assert_heavy_hitters(find_frequent_owners(abilities_df).collect(), exact_counts)
