"""End-to-end pipeline tests on synthetic documents designed to exercise each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rosterlake.llm.queries import read_corpus
from rosterlake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER, PASSAGE = prose(100, 8), prose(101, 30)


def write_corpus(spark, data_dir, rows, benchmark_rows) -> str:
    docs_df = spark.createDataFrame(
        [(*row, "en", None, None) for row in rows], DOCUMENT_SCHEMA
    )
    add_conflicting_columns(docs_df, "language", "n_lines", "kept").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    clean = [(1, prose(1, 200)), (2, prose(2, 40_000)), (None, prose(3, 50))]
    clean += [(4, prose(4, 9))] * 2
    no_language = [(10, None), (11, ""), (12, "1234 !!!")]
    with_footer = [
        (doc_id, f"{prose(doc_id, 40)}\n{FOOTER}") for doc_id in (20, 21, 22)
    ]
    line_deduped = [(20, prose(20, 40)), (21, prose(21, 40)), with_footer[2]]
    duplicates = [(30, prose(1, 195)), (31, prose(2, 40_000))]
    contaminated = [(40, f"{prose(40, 100)} {PASSAGE}")]
    input_rows = clean + no_language + with_footer + duplicates + contaminated
    data_dir = write_corpus(spark, tmp_path, input_rows, [(1, PASSAGE)])
    expected_by_stage = [
        with_footer + duplicates + contaminated,
        line_deduped + duplicates + contaminated,
        line_deduped + contaminated,
        line_deduped,
    ]

    docs_df = read_corpus(spark, data_dir)
    input_dtypes = docs_df.dtypes
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), remaining_rows in zip(
        filter_stages, expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(
            clean + remaining_rows
        ), name
    result_rows = encode(spark, docs_df, data_dir).collect()
    assert len(result_rows) == len(
        clean + line_deduped
    ) and preserves_conflicting_columns(result_rows)
    assert all(row.language == row.n_lines == row.kept == "mine" for row in result_rows)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in result_rows
    )
    assert all(row.n_chars == len(row.text) for row in result_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_cases_the_first_stage_would_drop(
    spark, tmp_path, name, stage
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), *[(99, prose(1, 30))] * 2]
    data_dir = write_corpus(spark, tmp_path, rows, [(None, None), (1, PASSAGE)])
    result_rows = stage(spark, read_corpus(spark, data_dir), data_dir).collect()
    expected = to_multiset((doc_id, text or "") for doc_id, text in rows)
    assert (
        to_multiset((row.doc_id, row.text or "") for row in result_rows) == expected
    ), name
    assert preserves_conflicting_columns(result_rows)


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 30)), (2, prose(1, 30))]])
def test_runs_end_to_end(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(rows[:1])
