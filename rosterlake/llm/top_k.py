"""Exact top-k inner-product search using columnar branch and bound.

See de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed data"
(2002). Candidates are stored by dimension, and a query's scores are accumulated one block of
dimensions at a time. By the Cauchy-Schwarz inequality, the remaining score is at most the product
of the two vectors' suffix norms, so candidates that cannot reach the top k are pruned after each
block.

Queries are partitioned into batches and candidates into stripes, both of bounded size. Each task
searches one stripe for one batch and emits at most k results per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from rosterlake.llm.arrays import RaggedArray, concat_ranges
from rosterlake.llm.tasks import prepare_workers
from rosterlake.sources.scratch import materialize

STRIPE_COMPONENTS = 1 << 20
BATCH_COMPONENTS = 1 << 18

_DIMENSION_BLOCKS = 4
# Relative tolerance that keeps the pruning bounds valid despite floating-point error.
_PRUNING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to int64; null unless all are finite."""
    limit = float(_INT64_INFO.max - 1023)
    values = vector.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    scaled = transform(
        values, lambda x: floor(greatest(least(scale * x, lit(limit)), lit(-limit)))
    )
    return when(is_finite, scaled)


def _to_column_major(vectors: RaggedArray, num_dims: int) -> np.ndarray:
    """Return the vectors as a matrix with one row per dimension, padded with zeros."""
    columns = np.zeros((num_dims, len(vectors)), np.int64)
    columns[
        concat_ranges(np.zeros(len(vectors), int), vectors.lengths), vectors.owners
    ] = vectors.values
    return columns


def _suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each vector, including the empty suffix."""
    squares = np.pad(columns.astype(float) ** 2, ((0, 1), (0, 0)))
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


class StripeSearch:
    """Searches a candidate stripe for a query batch, scanning the highest-norm dimensions first."""

    def __init__(self, queries: RaggedArray, candidates: RaggedArray) -> None:
        num_dims = max(queries.lengths.max(), candidates.lengths.max(), 1)
        matrices = [
            _to_column_major(vectors, num_dims) for vectors in (queries, candidates)
        ]
        weights = np.prod(
            [np.linalg.norm(matrix, axis=1) for matrix in matrices], axis=0
        )
        matrices = [matrix[np.argsort(-weights)] for matrix in matrices]
        self._query_masses, self._masses = map(_suffix_norms, matrices)
        self._largest_score = self._query_masses.max() * self._masses.max()
        exact_dtype = float if self._largest_score < 2**52 else object
        self._queries, self._candidates = (
            matrix.astype(exact_dtype) for matrix in matrices
        )
        step = -(-num_dims // _DIMENSION_BLOCKS)
        self._blocks = [
            slice(start, min(start + step, num_dims))
            for start in range(0, num_dims, step)
        ]

    def survivors(
        self, query_idx: int, active_idx: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidates that cannot reach the top k; return the remaining indices and scores."""
        vector = self._queries[:, query_idx]
        first_block = self._blocks[0]
        scores = (vector[first_block] @ self._candidates[first_block]).take(active_idx)
        for block in self._blocks[1:]:
            if len(active_idx) > k:
                top_idx = np.argpartition(scores, -k)[-k:]
                suffix = slice(block.start, None)
                full_scores = (
                    scores[top_idx]
                    + vector[suffix] @ self._candidates[suffix, active_idx[top_idx]]
                )
                threshold = min(full_scores) - _PRUNING_TOLERANCE * self._largest_score
                max_gain = (
                    self._masses[block.start, active_idx]
                    * self._query_masses[block.start, query_idx]
                )
                keep_idx = np.flatnonzero(scores + max_gain >= threshold)
                active_idx = active_idx.take(keep_idx)
                scores = scores.take(keep_idx)
            scores += vector[block] @ self._candidates[block].take(active_idx, axis=1)
        return active_idx, np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64
        )


def _partition_vectors(
    vectors_df: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and hash them into partitions of about ``target_size`` components.

    Returns the vectors with ``partition_col`` added, and the number of partitions.
    """
    valid_df = vectors_df.select(col("vec_id").cast("bigint"), "vector").dropna()
    valid_df = materialize(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )
    num_partitions = (
        valid_df.agg(F.sum(size("vector") + 1)).first()[0] or 0
    ) // target_size + 1
    return (
        valid_df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), num_partitions).cast("int")
        ),
        num_partitions,
    )


def top_k_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    batch_components: int = BATCH_COMPONENTS,
    stripe_components: int = STRIPE_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; no other column is read. Candidates
    with the query's own id are excluded, and ties are broken by the smaller id.

    Rows with a null id or vector are dropped, and duplicate ids resolve to the greatest vector.
    Missing and null components are treated as 0. Scores are exact, but clamped to the int64 range.
    If there are fewer than ``k`` candidates, all are returned, so an empty input yields no rows.
    """
    prepare_workers(queries_df.sparkSession)

    def search_stripe(batch: pa.Table, stripe: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        ids = stripe["vec_id"].to_numpy()
        if len(batch) and len(stripe):
            vectors = (
                RaggedArray.of_lists(table["vector"].combine_chunks())
                for table in (batch, stripe)
            )
            searcher = StripeSearch(*vectors)
            for query_idx, query_id in enumerate(batch["vec_id"].to_pylist()):
                active_idx, scores = searcher.survivors(
                    query_idx, np.flatnonzero(ids != query_id), k
                )
                top_idx = np.lexsort((ids[active_idx], ~scores))[:k]
                results.append(
                    [
                        np.full(len(top_idx), query_id),
                        ids[active_idx[top_idx]],
                        scores[top_idx],
                    ]
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    queries_df, num_batches = _partition_vectors(queries_df, "batch", batch_components)
    candidates_df, num_stripes = _partition_vectors(
        candidates_df, "stripe", stripe_components
    )
    queries_df = queries_df.withColumn(
        "stripe", explode(sequence(lit(0), lit(num_stripes - 1)))
    )
    candidates_df = candidates_df.withColumn(
        "batch", explode(sequence(lit(0), lit(num_batches - 1)))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        queries_df.groupBy("batch", "stripe")
        .cogroup(candidates_df.groupBy("batch", "stripe"))
        .applyInArrow(search_stripe, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
