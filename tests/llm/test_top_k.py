"""Tests for branch-and-bound top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterlake.llm import queries, queries_sql
from rosterlake.llm.arrays import RaggedArray
from rosterlake.llm.top_k import StripeSearch, quantize, top_k_inner_products
from tests.llm.corpus import run_sql, add_conflicting_columns
from tests.support import to_multiset, collect_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, k) -> list[tuple]:
    results = []
    for query_id, query in rows:
        scores = {
            vec_id: sum(map(int.__mul__, query, vector)) for vec_id, vector in rows
        }
        del scores[query_id]
        scores = {
            vec_id: max(min(score, 2**63 - 1), -(2**63))
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_bounds_prune_most_candidates_and_retain_top_k():
    vectors = (
        np.random.default_rng(1)
        .normal(0, np.geomspace(200, 5, 64), (3000, 64))
        .astype(int)
    )
    stripe = RaggedArray.of_lengths(vectors.ravel(), np.full(3000, 64))
    candidates, scores = StripeSearch(stripe.rows(0, 1), stripe).survivors(
        0, np.arange(3000), 5
    )
    assert len(candidates) < 100
    assert sorted(scores)[-5:] == sorted(vectors @ vectors[0])[-5:]


def test_handles_ties_and_duplicates_across_batches_and_stripes(spark, as_if_large):
    vectors = np.random.default_rng(2).integers(-2, 3, (150, 9)).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 70, -20))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert to_multiset(
        top_k_inner_products(vectors_df, vectors_df, 5, 700, 500)
    ) == to_multiset(brute_force_top_k(rows, 5))


def test_handles_edge_case_rows(spark):
    valid_rows = list(
        enumerate([[3, 4], [], [1] * 3000, [2**53 + 1, 1], [-(2**62)], [0, 0]], 1)
    )
    invalid_rows = [(None, [9, 9]), (7, None), (1, [3, 4]), (1, [2, 9])]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA),
        "rank",
        "score",
        "batch",
    )
    assert to_multiset(top_k_inner_products(vectors_df, vectors_df, 3)) == to_multiset(
        brute_force_top_k(valid_rows, 3)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, []), (2, [])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert to_multiset(top_k_inner_products(vectors_df, vectors_df, 5)) == to_multiset(
        brute_force_top_k(rows, 5)
    )


def test_quantize_scales_clamps_and_nulls_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 1e38], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    expected = [([128, -1, 2**63 - 1024],), ([],), *[(None,)] * 4]
    assert (
        collect_rows(embeddings_df.select(quantize(col("embedding"), 256))) == expected
    )


def test_report_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.NEAREST_NEIGHBOURS)
    assert to_multiset(queries.nearest_neighbours(spark, medium_dir)) == to_multiset(
        expected
    )
