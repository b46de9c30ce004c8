"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing ``documents`` and ``benchmark``. All stages but the
last preserve the input columns. See the operators' docstrings for how nulls, duplicates and empty
tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from rosterlake.llm.decontamination import drop_contaminated
from rosterlake.llm.language import identify_languages, train_trigram_model
from rosterlake.llm.line_dedup import drop_common_lines
from rosterlake.llm.minhash import SimilarityConfig
from rosterlake.llm.near_dedup import drop_near_duplicates
from rosterlake.llm.queries import (
    ENCODING_VOCABULARY,
    read_corpus,
    resolve_vocabulary_path,
)
from rosterlake.llm.rows import document_key, unpack_rows, exclude_docs
from rosterlake.llm.token_codec import encode_texts
from rosterlake.sources.scratch import materialize

LANGUAGES = ("de", "en", "es", "fr")
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)


def keep_wanted_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are unlikely to be in one of ``LANGUAGES``, or have null or empty text.

    The model is trained on the corpus's ``lang`` labels, and ``source`` is used as the URL host.
    """
    model = train_trigram_model(read_corpus(spark, sf_dir))
    texts = docs.select(document_key(), "text", "source")
    predictions = identify_languages(texts, model, url=col("source"), wanted=LANGUAGES)
    return exclude_docs(
        docs, materialize(predictions.filter("NOT accepted").select("doc"), "rejected")
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last; update ``n_chars``.

    No documents are dropped. The text becomes empty if it is null or all its lines are removed.
    """
    packed_row = struct("*").withField("text", lit("")).alias("row")
    cleaned = drop_common_lines(docs.select("doc_id", "text", packed_row))
    return unpack_rows(cleaned, text=col("text"), n_chars=length("text").cast("bigint"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages.

    Documents with no words are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text is encoded as an empty string. Existing columns with these names are overwritten,
    and an existing ``decoded`` column is dropped.
    """
    encoded = encode_texts(
        docs, resolve_vocabulary_path(ENCODING_VOCABULARY), also_decode=True
    )
    derived_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded") == coalesce("text", lit("")),
    }
    return encoded.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("language_id", keep_wanted_languages),
    ("line_dedup", strip_common_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
