"""Byte-pair encoding (BPE) of texts to token ids, and decoding back to text."""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake.llm.arrays import RaggedArray, to_struct_array
from rosterlake.llm.bpe import (
    MERGED_AWAY,
    WORD_CHUNK_BYTES,
    Vocabulary,
    WordCache,
    merge_pairs,
)
from rosterlake.llm.rows import expand_struct
from rosterlake.llm.tasks import map_batches, map_texts, prepare_workers

_CACHED_IDS_PER_WORD = 10


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level vocabularies.

    Printable bytes other than space represent themselves; the rest use code points from U+0100 up.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _concat_selected(strings: pa.Array, indices: RaggedArray) -> RaggedArray:
    """Concatenate the bytes of the ``strings`` selected by each row of ``indices``."""
    selected = RaggedArray.of_binary(strings.take(indices.values))
    return RaggedArray(selected.values, selected.offsets[indices.offsets])


def _encode_word(vocabulary: Vocabulary, word: bytes) -> list[int]:
    ids = []
    for symbols in vocabulary.symbol_runs(word):
        merge_pairs(symbols, vocabulary.ranks, vocabulary.products)
        ids += [symbol for symbol in symbols if symbol != MERGED_AWAY]
    return ids


class TokenCodec:
    """Encodes and decodes chunks of texts with a byte-level vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        words, word_indices = self._vocabulary.distinct_words(texts)
        ids = RaggedArray.of_lists(
            self._word_ids.results(words).to_lists().take(word_indices.values)
        )
        return RaggedArray(ids.values, ids.offsets[word_indices.offsets])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        unknown_id = len(self._token_bytes) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        texts = _concat_selected(self._token_bytes, ids.with_values(lookup_ids))
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    @cached_property
    def _word_ids(self) -> WordCache:
        dtype = np.uint16 if len(self._token_bytes) <= 1 << 16 else np.int32
        return WordCache(
            partial(_encode_word, self._vocabulary), _CACHED_IDS_PER_WORD, dtype
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        vocabulary = self._vocabulary
        alphabet = _build_byte_alphabet()
        bytes_by_id = {
            token_id: token.encode()
            for token, token_id in vocabulary.special_ids.items()
        }
        for token, token_id in vocabulary.ids.items():
            stem = token.removesuffix(vocabulary.word_end)
            is_byte_level = all(character in alphabet for character in stem)
            stem_bytes = (
                bytes(map(alphabet.get, stem)) if is_byte_level else stem.encode()
            )
            bytes_by_id.setdefault(
                token_id, stem_bytes if stem == token else stem_bytes + b" "
            )
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )


def _broadcast_codec(
    spark: SparkSession, vocabulary_path: str
) -> Broadcast[TokenCodec]:
    prepare_workers(spark)
    return spark.sparkContext.broadcast(
        TokenCodec(Vocabulary.read(spark, vocabulary_path))
    )


def encode_texts(
    docs: DataFrame, vocabulary_path: str, also_decode: bool = False
) -> DataFrame:
    """Add the ``token_ids`` of each row's full ``text`` to ``docs``. Does not shuffle.

    ``also_decode`` adds ``decoded`` as ``decode_tokens`` would, without a second Python round trip.

    No BOS or EOS token is added, and a special token string in a text encodes to its single id.
    Null or empty text produces an empty list. Rows are encoded independently, including duplicates,
    and no other column is read. Existing columns with the output names are replaced. Empty input
    returns an empty DataFrame.
    """
    codec = _broadcast_codec(docs.sparkSession, vocabulary_path)

    def encode(texts: RaggedArray) -> pa.Array:
        ids = codec.value.encode(texts)
        decoded = {"decoded": codec.value.decode(ids)} if also_decode else {}
        return to_struct_array(token_ids=ids.to_lists(), **decoded)

    schema = (
        "token_ids array<int>, decoded string"
        if also_decode
        else "token_ids array<int>"
    )
    return expand_struct(docs, map_texts(encode, schema, chunk_bytes=WORD_CHUNK_BYTES))


def decode_tokens(df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add a ``decoded`` column by concatenating the vocabulary strings of ``token_ids``.

    Special tokens are kept, and an end-of-word marker becomes a space. Null and unknown ids are
    skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _broadcast_codec(df.sparkSession, vocabulary_path)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(RaggedArray.of_lists(ids, missing=-1))

    return df.withColumn("decoded", map_batches(decode, "string", col("token_ids")))
