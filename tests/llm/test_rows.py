"""Tests for joining per-document results back to their documents with each join strategy."""

from __future__ import annotations

import pytest

from rosterlake.llm.rows import join_doc_results, document_key, pack_row
from tests.llm.corpus import documents
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "step"), [(10**6, "Broadcast"), (64, "bit_get"), (0, "Merge")]
)
def test_each_join_strategy_matches_plain_join(
    spark, as_if_large, monkeypatch, how, limit, step
):
    monkeypatch.setattr("rosterlake.operators.joins.ALWAYS_BROADCAST_BYTES", limit)
    docs_df = documents(spark, [(n % 400 or None, "abc"[n % 3]) for n in range(600)])
    doc_results_df = docs_df.filter("text = 'a'").select(document_key(), "text")
    joined_df = join_doc_results(docs_df, doc_results_df, how)
    assert to_multiset(joined_df) == to_multiset(
        docs_df.select(pack_row(), document_key()).join(doc_results_df, "doc", how)
    )
    assert step in get_physical_plan(joined_df)
