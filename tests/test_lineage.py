"""Tests for connected components and the entity lineage groups derived from them."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from rosterlake.model import BIGINT, PAGE_SCHEMA, schema
from rosterlake.operators.components import connected_components
from rosterlake.operators.lineage import compute_lineage_groups
from rosterlake.queries.history import entity_lineage_groups
from tests import row_model
from tests.support import (
    to_multiset,
    day,
    entry,
    make_df,
    make_snapshot_rows,
    read_table_rows,
)

EDGE_SCHEMA = schema(a=BIGINT, b=BIGINT)


def brute_force_components(node_sets) -> set[frozenset]:
    """Compute connected components by merging overlapping node sets until all are disjoint."""
    components = set()
    for nodes in map(frozenset, node_sets):
        overlapping = {component for component in components if component & nodes}
        components = components - overlapping | {nodes.union(*overlapping)}
    return components


def assert_components(spark, edges):
    expected = [
        (node, min(group), len(group))
        for group in brute_force_components(edges)
        for node in group
    ]
    assert to_multiset(
        connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ) == to_multiset(expected)


def test_components_of_long_chain_star_and_random_edges(spark):
    rng = Random(1)
    chain_edges = pairwise(rng.sample(range(-150, 150), 300))
    star_edges = [(2**63 - 1, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]
    assert_components(
        spark, [*chain_edges, *star_edges, *star_edges, *random_edges, (5000, 5000)]
    )


def test_graph_contraction_without_broadcast_joins(spark, as_if_large):
    assert_components(
        spark, [*pairwise(range(12)), *((20, leaf) for leaf in range(21, 40))]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_lineage_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    owners_by_key = {}
    for page in read_table_rows(data_dir, "bronze_pages"):
        for valid_entry in filter(
            row_model.Entry.is_valid, row_model.parse_page(page[4]) or ()
        ):
            ability_keys = [
                (kind, key)
                for kind, _, key, *_ in valid_entry.abilities
                if key is not None
            ]
            for key in [("entity", valid_entry.id), *ability_keys]:
                owners_by_key.setdefault(key, set()).add(valid_entry.id)
    groups = brute_force_components(owners_by_key.values())
    expected = [(key, min(group), len(group)) for group in groups for key in group]
    assert to_multiset(entity_lineage_groups(spark, data_dir)) == to_multiset(expected)


def test_different_kinds_null_ids_and_invalid_entries_do_not_link_entities(spark):
    page = [
        entry(0, powers=[(1,), (None,)]),
        entry(5, powers=[(1,), (2,)]),
        entry(6, powers=[(None,), (3,)], gadgets=[(1,)]),
        entry(7, None, powers=[(2,), (3,)]),
    ]
    groups_df = compute_lineage_groups(
        make_df(spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), page))
    )
    assert to_multiset(groups_df) == to_multiset([(0, 0, 2), (5, 0, 2), (6, 6, 1)])
