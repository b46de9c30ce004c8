"""Count BPE tokens without materializing the token sequences."""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.arrays import RaggedArray
from rosterlake.llm.bpe import WORD_CHUNK_BYTES, Vocabulary, WordCache, merge_pairs
from rosterlake.llm.tasks import map_texts, prepare_workers


def _count_word_tokens(vocabulary: Vocabulary, word: bytes) -> list[int]:
    counts = (
        len(symbols) - merge_pairs(symbols, vocabulary.ranks, vocabulary.products)
        for symbols in vocabulary.symbol_runs(word)
    )
    return [sum(counts)]


class TokenCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def count(self, texts: RaggedArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, word_indices = self._vocabulary.distinct_words(texts)
        counts = self._counts.results(words).values
        return word_indices.with_values(counts[word_indices.values]).sums(np.int64)

    @cached_property
    def _counts(self) -> WordCache:
        return WordCache(partial(_count_word_tokens, self._vocabulary), width=1)


def count_tokens(docs_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full ``text``, without a shuffle.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null or empty
    text has zero tokens. Rows are counted independently, including duplicates, and no other column
    is read. An existing ``n_tokens`` column is overwritten. Empty input returns an empty DataFrame.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    counter = spark.sparkContext.broadcast(
        TokenCounter(Vocabulary.read(spark, vocabulary_path))
    )

    def count_batch(texts: RaggedArray) -> pa.Array:
        return pa.array(counter.value.count(texts))

    return docs_df.withColumn(
        "n_tokens", map_texts(count_batch, "bigint", chunk_bytes=WORD_CHUNK_BYTES)
    )
