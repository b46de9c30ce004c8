"""Tests for processing texts in chunks of bounded size."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import pyarrow as pa

from rosterlake.llm.arrays import RaggedArray
from rosterlake.llm.minhash import SimilarityConfig
from rosterlake.llm.tasks import apply_in_chunks
from tests.llm.corpus import prose


def measure_peak_memory(compute: Callable[[], RaggedArray]) -> tuple[pa.Array, int]:
    tracemalloc.start()
    try:
        return compute().to_lists(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_chunking_preserves_results_and_reduces_peak_memory():
    rows = ["", prose(0, 60_000), *[prose(1, 900), "", "one"] * 1000]
    texts = RaggedArray.of_binary(pa.array(rows))
    compute_shingles = SimilarityConfig().sets
    expected, unchunked_peak = measure_peak_memory(lambda: compute_shingles(texts))
    actual, chunked_peak = measure_peak_memory(
        lambda: apply_in_chunks(compute_shingles, texts)
    )
    assert actual == expected
    assert chunked_peak < unchunked_peak / 3
