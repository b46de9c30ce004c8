"""Tests for MinHash, odd sketches and near-duplicate groups against exact all-pairs Jaccard."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from rosterlake.llm import near_dedup, queries
from rosterlake.llm.arrays import RaggedArray
from rosterlake.llm.minhash import (
    NUM_PERMUTATIONS,
    SKETCH_BITS,
    SimilarityConfig,
    hamming_distances,
    compute_odd_sketches,
    compute_minhashes,
)
from rosterlake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from rosterlake.llm.queries import NEAR_DUPLICATE_SIMILARITY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset


def shingle_set(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_dedup(rows, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingle_set(text, similarity.shingle_words) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(groups, 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size and 100 * intersection_size >= similarity.percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    min_id_by_group = {}
    for (doc_id, _), group in zip(rows, groups, strict=True):
        if doc_id is not None:
            min_id_by_group[group] = min(doc_id, min_id_by_group.get(group, doc_id))
    assignments = zip(rows, shingle_sets, map(min_id_by_group.get, groups), strict=True)
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in assignments
    ]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_pairs_at_threshold_pass_filters_and_sketches_estimate_similarity():
    shingle_hashes = (
        np.random.default_rng(1).integers(0, 2**63, (2000, 200)).astype(np.uint64)
    )
    sides = [shingle_hashes[:, :185], shingle_hashes[:, 15:]]
    a, b = (
        compute_minhashes(RaggedArray.of_lengths(side.ravel(), np.full(2000, 185)))
        for side in sides
    )
    distances = hamming_distances(compute_odd_sketches(a), compute_odd_sketches(b))
    estimates = 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        1 - 2 * distances / SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(0.85, abs=0.005) and estimates.std() < 0.03
    assert distances.max() <= NEAR_DUPLICATE_SIMILARITY.max_differing_bits
    assert (
        (
            NEAR_DUPLICATE_SIMILARITY.band_keys(a)
            == NEAR_DUPLICATE_SIMILARITY.band_keys(b)
        )
        .any(axis=1)
        .all()
    )
    unrelated_distances = hamming_distances(
        compute_odd_sketches(a[1:]), compute_odd_sketches(b[:-1])
    )
    assert unrelated_distances.min() > NEAR_DUPLICATE_SIMILARITY.max_differing_bits


def test_handles_thresholds_transitive_matches_long_texts_and_edge_cases(spark):
    words = prose(1, 200).split()
    long_text = prose(2, 60_000)
    at_threshold = [" ".join(words[:102]), " ".join(words[:87])]
    below_threshold = [prose(3, 102), prose(3, 86)]
    transitive_chain = [
        " ".join(prose(4, 200).split()[start : start + 100])
        for start in range(0, 60, 6)
    ]
    short_texts = ["one two", "ONE\ttwo ", "two one", "one", "É", "é"]
    texts = [
        *at_threshold,
        *below_threshold,
        *transitive_chain,
        *short_texts,
        long_text,
        mutate_text(long_text, 1, 500),
    ]
    edge_case_id_rows = [
        (None, "one two"),
        (None, "alone"),
        (0, "other text"),
        (-(2**63), "one"),
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        *edge_case_id_rows,
        *[(99, "x")] * 2,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "kept", "component_id")
    groups_df = find_near_duplicate_groups(docs_df, NEAR_DUPLICATE_SIMILARITY)
    assert to_multiset(groups_df.drop("doc")) == to_multiset(
        brute_force_near_dedup(rows, NEAR_DUPLICATE_SIMILARITY)
    )


def test_splitting_buckets_into_blocks_preserves_all_matches(spark, as_if_large):
    variants = [mutate_text(prose(1, 150), seed, 1 + seed % 7) for seed in range(40)]
    rows = list(enumerate([*variants, *variants[:1] * 30]))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), NEAR_DUPLICATE_SIMILARITY, block_nodes=2
    )
    assert to_multiset(groups_df.drop("doc")) == to_multiset(
        brute_force_near_dedup(rows, NEAR_DUPLICATE_SIMILARITY)
    )


def test_only_matchable_template_variants_reach_all_pairs_comparison(
    spark, monkeypatch
):
    texts = [f"{prose(0, 160)} {prose(seed, 30)}" for seed in range(1, 80)]
    rows = list(enumerate([*texts, f"{texts[-1]} and more"]))
    compared_nodes = set()
    original_straggler_tiles = near_dedup._straggler_tiles

    def spy_straggler_tiles(members_df, stored):
        compared_nodes.update(row.node for row in members_df.collect())
        return original_straggler_tiles(members_df, stored)

    monkeypatch.setattr(near_dedup, "_straggler_tiles", spy_straggler_tiles)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), NEAR_DUPLICATE_SIMILARITY, block_nodes=4
    )
    assert to_multiset(groups_df.drop("doc")) == to_multiset(
        brute_force_near_dedup(rows, NEAR_DUPLICATE_SIMILARITY)
    )
    assert len(compared_nodes) == 2


def test_texts_exceeding_block_size_are_still_compared(spark):
    rows = [(n, mutate_text(prose(n // 2, 30_000), n, 20)) for n in range(6)]
    groups_df = find_near_duplicate_groups(documents(spark, rows), block_nodes=1)
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        (n, n - n % 2) for n in range(6)
    )


@pytest.mark.parametrize("rows", [[], [(2, "same"), (1, "Same"), (3, None), (4, None)]])
def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduped_df.collect()
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(rows[1:])


def test_report_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        brute_force_near_dedup(rows, NEAR_DUPLICATE_SIMILARITY)
    )
