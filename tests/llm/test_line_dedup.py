"""Tests for the perfect hash and for line deduplication with broadcast and distributed indexes."""

from __future__ import annotations

import numpy as np
import pytest

from rosterlake.llm import queries, queries_sql
from rosterlake.llm.line_dedup import drop_common_lines
from rosterlake.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    run_sql,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


@pytest.fixture(params=["broadcast", "distributed"])
def placement(request) -> str:
    if request.param == "distributed":
        request.getfixturevalue("as_if_large")
    return request.param


def brute_force_line_dedup(rows) -> list[tuple]:
    doc_lines = [(doc_id, (text or "").encode().split(b"\n")) for doc_id, text in rows]
    doc_ids_by_line = {}
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line.setdefault(line.strip().lower(), set()).update(
                {doc_id} - {None}
            )

    def should_keep(doc_id, line) -> bool:
        doc_ids = doc_ids_by_line[line.strip().lower()]
        return (
            len(line.strip().decode()) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids)
        )

    results = []
    for doc_id, lines in doc_lines:
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                b"\n".join(retained_lines).decode(),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("size", [1, 2, 63, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.column_stack(np.divmod(np.arange(size, dtype=np.uint64), 7))
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.slots(keys + 10**6).max() < size
    assert 8 * perfect_hash.bitmap.nbytes <= 3.5 * size + 256


def test_handles_thresholds_skewed_lines_long_texts_and_edge_cases(spark, placement):
    common_line = "A line that is common"
    below_min_length = "é" * 19
    at_min_length = "é" * 20
    long_text = "\n".join(f"line number {n} of a very long text" for n in range(60_000))
    texts = [
        f"{common_line}\n{below_min_length}\n{at_min_length}\nonly in two documents\n",
        f" {common_line.upper()}\t\r\n{below_min_length}\n{at_min_length}"
        + "\nonly in two documents" * 2,
        f"{below_min_length}\n{at_min_length}\n{at_min_length.upper()}\n\xa0{common_line}",
        long_text + f"\n{common_line}" * 3000,
        *(f"{common_line}\n{prose(n // 3, 6)}" for n in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    edge_case_id_rows = [
        (None, common_line),
        (2**63 - 1, f"{common_line}\n{common_line}"),
    ]
    edge_case_id_rows += [(-1, "thrice in a single document")] * 3
    rows = [*enumerate(texts), *edge_case_id_rows]
    cleaned_df = drop_common_lines(
        add_conflicting_columns(documents(spark, rows), "n_lines"), shard_lines=200
    )
    result_rows = cleaned_df.collect()
    assert to_multiset(
        (r.doc_id, r.text, r.n_lines, r.n_dropped) for r in result_rows
    ) == to_multiset(brute_force_line_dedup(rows))
    assert preserves_conflicting_columns(result_rows)
    assert ("Join" in get_physical_plan(cleaned_df)) == (placement == "distributed")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_with_no_eligible_lines(spark, rows):
    assert to_multiset(drop_common_lines(documents(spark, rows))) == to_multiset(
        brute_force_line_dedup(rows)
    )


def test_report_matches_reference_sql(spark, medium_dir, placement):
    expected = run_sql(medium_dir, queries_sql.COMMON_LINES)
    assert to_multiset(queries.common_lines(spark, medium_dir)) == to_multiset(expected)
