"""Impute an entity's category from the descriptions of its abilities.

The classifier is multinomial naive Bayes. A word counts once per description, so one very long text
cannot dominate an entity's other descriptions. Each category's word frequencies are smoothed
towards the corpus frequencies and scored relative to them. A word therefore has zero weight for a
category it never occurs in, so the model is as sparse as its counts and supports any number of
categories.

Training and prediction are distributed counts and sums, so no step collects an entity's texts or
the vocabulary in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnull,
    ln,
    min_by,
    struct,
    when,
)

from rosterlake.functions.collation import folded
from rosterlake.model import UNKNOWN, Catalogue
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.operators.words import WEIGHT_SCALE, occurrences, with_words
from rosterlake.sources.scratch import Materializer, materialize, working_tables

# Labelled entities whose id is a multiple of this are held out from training.
HOLDOUT_MODULUS = 5

# Smoothing parameter: the odds that a word is drawn from its category's distribution rather than
# the corpus distribution.
_OWN_WORD_ODDS = 4


def _assign_split() -> Column:
    is_unlabelled = isnull("category") | folded("category").isin("", UNKNOWN)
    is_holdout = col("id") % HOLDOUT_MODULUS == 0
    return when(is_unlabelled, "unlabelled").when(is_holdout, "test").otherwise("train")


def _compute_label_priors(entities_df: DataFrame) -> DataFrame:
    """Return the canonical ``label`` and scaled log ``prior`` of each known ``category``.

    The prior is null for a label with no training rows.
    """
    category_window = Window.partitionBy(folded("category"))
    log_prior = (ln(F.sum("size").over(category_window)) * WEIGHT_SCALE).cast("bigint")
    return (
        entities_df.filter("split != 'unlabelled'")
        .groupBy("category")
        .agg(expr("count_if(split = 'train') AS size"))
        .select(
            "category",
            F.min("category").over(category_window).alias("label"),
            log_prior.alias("prior"),
        )
    )


def _compute_word_weights(
    train_df: DataFrame, tokens_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Compute each word's ``weights``: one ``(label, prior, weight)`` per label it occurs with."""
    label_lookup = SkewAwareLookup(
        train_df.selectExpr("id AS entity_id", "label", "prior"), ["entity_id"]
    )
    occurrences_df = occurrences(label_lookup.join(tokens_df), "label", "prior").filter(
        "word IS NOT NULL"
    )
    word_counts_df = materializer(
        occurrences_df.groupBy("word", "label", "prior").count()
    )
    label_totals_df = word_counts_df.groupBy("label").agg(
        F.sum("count").alias("label_words")
    )
    lift_sql = "(seen.count / seen.label_words) / (total / all_words)"
    weight_sql = (
        f"bigint(log1p({_OWN_WORD_ODDS} * {lift_sql}) * {WEIGHT_SCALE}) AS weight"
    )
    weights_array_sql = f"transform(counts, seen -> struct(seen.label, seen.prior, {weight_sql})) AS weights"
    return (
        SkewAwareLookup(label_totals_df, ["label"])
        .join(word_counts_df)
        .groupBy("word")
        .agg(
            F.sum("count").alias("total"),
            collect_list(struct("label", "prior", "count", "label_words")).alias(
                "counts"
            ),
        )
        .withColumn("all_words", word_counts_df.agg(F.sum("count")).scalar())
        .selectExpr("word", weights_array_sql)
    )


def _predict_categories(
    entities_df: DataFrame, tokens_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each entity's ``predicted_category``, breaking ties alphabetically.

    Labels that share no words with an entity score only their prior, so the majority class is the
    only fallback candidate needed.
    """
    train_df = entities_df.filter("split = 'train'")
    weights_lookup = SkewAwareLookup(
        materializer(_compute_word_weights(train_df, tokens_df, materializer)), ["word"]
    )
    weighted_words_df = weights_lookup.join(occurrences(tokens_df, "entity_id"))
    majority_class_df = train_df.orderBy(desc("prior"), folded("label")).limit(1)
    fallback = majority_class_df.selectExpr(
        "struct(label, prior, 0L AS weight)"
    ).scalar()
    return (
        entities_df.withColumn("fallback", fallback)
        .select("id", "fallback.*")
        .union(weighted_words_df.select("entity_id", inline("weights")))
        .groupBy("id", "label")
        .agg(expr("-(max(prior) + sum(weight)) AS cost"))
        .groupBy("id")
        .agg(
            min_by("label", struct("cost", folded("label"))).alias("predicted_category")
        )
    )


def impute_categories(catalogue: Catalogue) -> DataFrame:
    """Return the ``split``, ``known_category`` and ``predicted_category`` of every entity.

    An entity is ``unlabelled`` if its category is null, empty or Unknown. The others are ``train``
    or ``test``; the model is fitted on ``train`` only. Entities without text get the majority class.
    """
    with working_tables(catalogue.entity.sparkSession, "imputation") as materializer:
        entities_df = catalogue.entity.select(
            "id", "category", _assign_split().alias("split")
        )
        entities_df = materializer(
            SkewAwareLookup(
                materializer(_compute_label_priors(entities_df)), ["category"]
            ).join(entities_df, "left")
        )
        tokens_df = materializer(
            with_words(catalogue.abilities()).select("entity_id", "words")
        )
        predictions_df = entities_df.join(
            _predict_categories(entities_df, tokens_df, materializer), "id"
        )
        output_columns = "id", "split", "label AS known_category", "predicted_category"
        return materialize(predictions_df.selectExpr(*output_columns), "predictions")


def compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute test-set accuracy and the baseline of always predicting the training majority class."""
    label_counts_df = (
        predictions_df.filter("known_category IS NOT NULL")
        .groupBy("known_category")
        .agg(
            expr("count_if(split = 'train') AS trained"),
            expr("count_if(split = 'test') AS tested"),
            expr(
                "count_if(split = 'test' AND predicted_category = known_category) AS hits"
            ),
        )
    )
    return label_counts_df.selectExpr(
        "coalesce(sum(tested), 0) AS test_entities",
        "try_divide(sum(hits), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, struct(-trained, known_category)), sum(tested)) AS baseline",
    )
