"""Tests for the quality classifier: solver convergence, held-out accuracy and label handling."""

from __future__ import annotations

import numpy as np
import pytest

from rosterlake.llm import queries
from rosterlake.llm.arrays import RaggedArray
from rosterlake.llm.quality import (
    QualityModel,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id bigint, quality int"
# Synthetic data: odd ids are prose, even ids are deliberately corrupted.
EXAMPLES = [
    (n, prose(n, 30) if n % 2 else prose(n, 30).replace(" ", "$$ ")) for n in range(40)
]
LABELS = [(n, n % 2) for n in range(40)]


def test_log_count_ratios():
    features = RaggedArray.of_lengths(np.array([0, 1, 0, 1, 2]), np.array([2, 1, 2]))
    ratios = log_count_ratios(features, np.array([True, True, False]))
    expected = np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5))
    assert ratios[:4] == pytest.approx([*expected, 0])


def test_solution_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((200, 12)) < 0.4
    is_positive = feature_mask[:, :3].sum(axis=1) + rng.normal(size=200) > 1
    features = RaggedArray.of_lengths(
        feature_mask.nonzero()[1], feature_mask.sum(axis=1)
    )
    model = QualityModel.fit(features, is_positive, tolerance=1e-4)

    def objective(delta: np.ndarray) -> float:
        perturbed = QualityModel(
            model.ratios, model.weights[:12] + delta[:12], model.bias + delta[12]
        )
        losses = np.maximum(
            1 - np.where(is_positive, 1, -1) * perturbed.margins(features), 0
        )
        return (
            perturbed.weights @ perturbed.weights + perturbed.bias**2
        ) / 2 + losses.sum()

    assert min(map(objective, rng.normal(0, 0.02, (300, 13)))) > objective(np.zeros(13))


def test_handles_edge_case_rows_and_labels(spark):
    corrupted_tail_text = prose(50, 50_000) + " " + prose(51, 200).replace(" ", "$$ ")
    unseen_rows = [
        *enumerate([prose(50, 50_000), corrupted_tail_text, *EDGE_CASE_TEXTS], 50),
        (None, "junk$$ more$$"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, EXAMPLES * 2 + unseen_rows), "score", "quality", "is_good"
    )
    labels_df = spark.createDataFrame(
        [*LABELS, (None, 1), (50, None), (999, 0), (0, 1)], LABEL_SCHEMA
    )
    result_rows = score_quality(
        docs_df,
        train_quality_model(docs_df, add_conflicting_columns(labels_df, "text")),
    ).collect()
    scores = {row.doc_id: row.score for row in result_rows}
    assert len(result_rows) == 80 + len(unseen_rows) and preserves_conflicting_columns(
        result_rows
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert [(doc_id, int(scores[doc_id] >= 0.5)) for doc_id, _ in LABELS] == LABELS
    assert (
        scores[None] < 0.5 < scores[50]
        and scores[51] < scores[50]
        and scores[52] == scores[53]
    )


def test_handles_empty_input_and_empty_training_set(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("bound", [{"max_rows": 5}, {"max_indicators": 400}])
def test_training_sample_is_bounded_and_independent_of_partitioning(spark, bound):
    docs_df = documents(spark, EXAMPLES)
    labels_df = spark.createDataFrame(LABELS, LABEL_SCHEMA)
    model_a, model_b = (
        train_quality_model(docs_df.repartition(n), labels_df, **bound) for n in (1, 5)
    )
    assert 0 < np.count_nonzero(model_a.ratios) <= 400
    assert np.array_equal(model_a.weights, model_b.weights)


def test_held_out_accuracy_per_class(spark, medium_dir):
    true_labels = dict(stored_rows(medium_dir, "labels", "doc_id", "quality"))
    held_out_rows = (
        queries.quality_scores(spark, medium_dir).filter("held_out").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df = queries.read_corpus(spark, sample_dir, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    reports = (
        to_multiset(queries.quality_scores(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert next(reports) == next(reports)
