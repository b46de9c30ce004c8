"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

See Wang and Manning, "Baselines and bigrams" (2012), and for the solver Hsieh et al., "A dual
coordinate descent method for large-scale linear SVM" (2008). Each binary n-gram feature is scaled
by its log-count ratio between the two classes. N-grams are built from both words and word *shapes*,
which capture all-caps text, symbol noise and repetition in any language.
"""

from __future__ import annotations

import logging
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from rosterlake.llm.arrays import RaggedArray, hash_pairs, shingles, split_words
from rosterlake.llm.tasks import map_texts, prepare_workers
from rosterlake.sources.scratch import working_tables

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_INDICATORS = 16_000_000
NUM_FEATURES = 1 << 20

_COST, _TOLERANCE, _MAX_EPOCHS = 1.0, 0.1, 200
_REPETITION_LEVELS = 8
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)

_log = logging.getLogger(__name__)


def _hash_to_distinct_buckets(hashes: RaggedArray) -> RaggedArray:
    return hashes.with_values(
        (hashes.values % NUM_FEATURES).astype(np.int32)
    ).distinct()


def extract_features(texts: RaggedArray) -> RaggedArray:
    """Return the hashed unigram and bigram features of each text's words and word shapes.

    A shape combines the character classes of a word's first and last characters with the
    repetition level of its text.
    """
    words = split_words(texts)
    bigrams = shingles(words.hashes, 2)
    feature_sets = [
        _hash_to_distinct_buckets(words.hashes),
        _hash_to_distinct_buckets(bigrams),
    ]
    repeat_counts = bigrams.lengths - feature_sets[1].lengths
    repetition_levels = (
        _REPETITION_LEVELS * repeat_counts // np.maximum(bigrams.lengths, 1)
    ).view(np.uint64)
    first_class, last_class = (
        _SHAPE_OF_BYTE[texts.values[pos]] for pos in (words.starts, words.ends - 1)
    )
    shapes = hash_pairs(
        np.repeat(repetition_levels, words.hashes.lengths),
        first_class << 8 | last_class,
    )
    shapes = words.hashes.with_values(shapes)
    feature_sets += [
        _hash_to_distinct_buckets(shapes),
        _hash_to_distinct_buckets(shingles(shapes, 2)),
    ]
    feature_ids = np.concatenate(
        [row for rows in zip(*feature_sets, strict=True) for row in rows]
    )
    return RaggedArray.of_lengths(
        feature_ids, sum(features.lengths for features in feature_sets)
    ).distinct()


def log_count_ratios(features: RaggedArray, is_positive: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio between the classes, or 0 if it is unseen."""
    counts = np.zeros((2, NUM_FEATURES))
    for row, positive in zip(features, is_positive.astype(int), strict=True):
        counts[positive, row] += 1
    seen = counts.any(axis=0)
    ratios = np.zeros(NUM_FEATURES, np.float32)
    smoothed = counts[:, seen] + 1
    negative, positive = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios[seen] = np.log(positive / negative)
    return ratios


@dataclass(frozen=True)
class QualityModel:
    """Linear model over binary text features, scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: RaggedArray,
        is_positive: np.ndarray,
        tolerance: float = _TOLERANCE,
    ) -> QualityModel:
        """Minimise the L2-regularised hinge loss using dual coordinate descent.

        Training converges when no projected gradient exceeds ``tolerance``. The bias is learned as
        the weight of a constant feature.
        """
        ratios = log_count_ratios(features, is_positive)
        labels = np.where(is_positive, 1, -1).tolist()
        vectors = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in features]
        hessian_diag = [1 + float(vector @ vector) for vector in vectors]
        weights = np.zeros(NUM_FEATURES, np.float32)
        bias = 0.0
        alphas = [0.0] * len(features)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EPOCHS):
            max_violation = 0.0
            for i in rng.permutation(len(features)).tolist():
                row, vector, label, alpha = (
                    features[i],
                    vectors[i],
                    labels[i],
                    alphas[i],
                )
                gradient = label * (float(weights.take(row) @ vector) + bias) - 1
                alphas[i] = min(max(alpha - gradient / hessian_diag[i], 0.0), _COST)
                if step := label * (alphas[i] - alpha):
                    weights[row] += step * vector
                    bias += step
                    max_violation = max(max_violation, abs(gradient))
            if max_violation <= tolerance:
                break
        else:
            _log.warning(
                "The fit stopped with a projected gradient of %.3f", max_violation
            )
        return cls(ratios, weights, bias)

    def margins(self, features: RaggedArray) -> np.ndarray:
        """Return the decision function value for each row of ``features``."""
        ratios = self.ratios.take(features.values)
        dot_products = features.with_values(
            ratios * self.weights.take(features.values)
        ).sums(np.float64)
        norms = np.sqrt(features.with_values(ratios * ratios).sums(np.float64))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_indicators: int = MAX_TRAINING_INDICATORS,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from each ``doc_id``'s ``text``.

    The model is fitted on a deterministic sample: labelled rows ordered by id hash, capped at
    ``max_rows`` rows and ``max_indicators`` features in total. Sampled texts are not truncated.

    Labels with a null id, a null value or no matching document are ignored. If labels conflict, the
    lowest is used. With no labels, every text scores 0.5.
    """
    prepare_workers(docs.sparkSession)
    sample_order = (xxhash64("doc_id"), "doc_id")
    doc_labels = labels.select("doc_id", col("quality").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("is_good")
    )
    with working_tables(docs.sparkSession, "quality") as materialize:
        sampled_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = materialize(
            sampled_labels.orderBy(*sample_order).limit(max_rows)
        )
        features_col = map_texts(
            lambda texts: extract_features(texts).to_lists(), "array<int>"
        )
        examples = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = materialize(
            examples.select("doc_id", "is_good", features_col.alias("features"))
        )
        ids_within_limit = (
            examples.groupBy("doc_id")
            .agg(F.sum(size("features") + 1).alias("size"))
            .withColumn("so_far", F.sum("size").over(Window.orderBy(*sample_order)))
            .filter(col("so_far") <= max_indicators)
        )
        sample = examples.join(
            broadcast(ids_within_limit), "doc_id", "left_semi"
        ).toArrow()
    sample = sample.sort_by("doc_id")
    features = RaggedArray.of_lists(sample["features"].combine_chunks())
    return QualityModel.fit(features, sample["is_good"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full ``text``; 0.5 is the decision boundary.

    Does not shuffle. A text that is null or has no words is scored from the model's bias alone.
    Rows are scored independently, including duplicates, and no other column is read. An existing
    ``score`` column is replaced. Empty input returns an empty DataFrame.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: RaggedArray) -> pa.Array:
        return pa.array(
            (1 + np.tanh(broadcast_model.value.margins(extract_features(texts)))) / 2
        )

    return docs.withColumn("score", map_texts(score, "double"))
