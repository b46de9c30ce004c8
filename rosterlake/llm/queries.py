"""Queries that run each operator on a full table, with the signature ``(spark, data_dir)``.

The results are audit reports, with counts and digests in place of the operators' text output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from rosterlake.llm.decontamination import find_contamination
from rosterlake.llm.html_extraction import (
    load_example_blocks,
    extract_main_text,
    train_block_tree,
)
from rosterlake.llm.language import (
    extract_declared_language,
    identify_languages,
    train_trigram_model,
)
from rosterlake.llm.line_dedup import drop_common_lines
from rosterlake.llm.minhash import SimilarityConfig
from rosterlake.llm.near_dedup import find_near_duplicate_groups
from rosterlake.llm.quality import score_quality, train_quality_model
from rosterlake.llm.substring_dedup import remove_repeated_substrings, total_span_length
from rosterlake.llm.tasks import utf8_bytes
from rosterlake.llm.token_codec import encode_texts
from rosterlake.llm.token_counts import count_tokens
from rosterlake.llm.top_k import quantize, top_k_inner_products
from rosterlake.sources.tables import get_table_path

CONTEXT_TOKENS = 2048
COUNTING_VOCABULARY = "word_bpe_49k.json"
ENCODING_VOCABULARY = "byte_bpe_50k.json"
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
QUERY_ID_STEP = 50
NEIGHBOURS = 5
VECTOR_SCALE = 256


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def _byte_count() -> Column:
    return length(utf8_bytes()).cast("bigint").alias("n_bytes")


def _size(array_col: str) -> Column:
    return size(array_col).cast("bigint")


def _array_digest(array_col: str) -> Column:
    return sha2(concat_ws(",", col(array_col).cast("array<string>")), 256)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context limit."""
    vocabulary_path = resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    counts = count_tokens(read_corpus(spark, data_dir), vocabulary_path)
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", _byte_count(), "n_tokens", over_limit.alias("over_limit")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary_path = resolve_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    return encode_texts(
        read_corpus(spark, data_dir), vocabulary_path, also_decode=True
    ).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        _array_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated substrings of 200 bytes or more."""
    return remove_repeated_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _byte_count(),
        total_span_length("removed").alias("n_removed"),
        _size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).drop("doc")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for line deduplication.

    A line that appears in three or more documents is kept only in the last of them.
    """
    cleaned = drop_common_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams and the items it matches."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` third."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_quality(
        docs, train_quality_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    tree = train_block_tree(load_example_blocks(spark))
    return extract_main_text(read_corpus(spark, data_dir, "pages"), tree)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    return _extract_pages(spark, data_dir).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and each page's main text (``page_id``).

    The documents' ``lang`` column is used only to train the text model, not as a prediction input.
    Pages also supply their URL and the language declared in their HTML; for documents, ``source``
    is used in place of a hostname.
    """
    docs = read_corpus(spark, data_dir)
    declared_language = extract_declared_language(col("html"))
    pages = _extract_pages(spark, data_dir).withColumn("declared", declared_language)
    texts = docs.select("doc_id", "text", col("source").alias("url")).unionByName(
        pages.select("page_id", "text", "url", "declared"), allowMissingColumns=True
    )
    predictions = identify_languages(
        texts, train_trigram_model(docs), col("url"), col("declared")
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding with an id divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return top_k_inner_products(query_vectors, vectors, NEIGHBOURS)
