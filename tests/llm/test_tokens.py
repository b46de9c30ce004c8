"""Tests for token counting, encoding and decoding against the tokenizers library."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import bpe, queries
from rosterlake.llm.arrays import RaggedArray
from rosterlake.llm.queries import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    resolve_vocabulary_path,
)
from rosterlake.llm.token_codec import TokenCodec, decode_tokens, encode_texts
from rosterlake.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    sha256,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

LONG_TEXTS = ["ab" * 30_000, " " * 20_000, prose(1, 20_000)]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
    (None, "no id"),
    (4, "a"),
    (4, "other"),
]
FRAGMENTS = [*" \n\t\r.,'aAé1İΣ!\xa0\x85\x1f ́ü—", "'s", "'ll", "the", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


def load_tokenizer_definition(name: str) -> dict:
    return json.loads(Path(resolve_vocabulary_path(name)).read_bytes())


@cache
def tokenisers(name: str) -> tuple[Tokenizer, TokenCodec, TokenCounter]:
    vocabulary = bpe.Vocabulary(load_tokenizer_definition(name))
    return (
        Tokenizer.from_file(resolve_vocabulary_path(name)),
        TokenCodec(vocabulary),
        TokenCounter(vocabulary),
    )


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return tokenisers(name)[0].encode(text or "", add_special_tokens=False).ids


def test_equal_ranks_merge_left_to_right_and_stale_entries_are_skipped():
    symbols = [1, 1, 1, 1, 1]
    assert bpe.merge_pairs(symbols, {(1, 1): 0, (2, 1): 1}, [2, 3]) == 3
    assert [symbol for symbol in symbols if symbol != bpe.MERGED_AWAY] == [2, 3]


@pytest.mark.parametrize("name", [COUNTING_VOCABULARY, ENCODING_VOCABULARY])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_encoding_and_counts_match_reference_tokenizer(name, texts):
    _, codec, counter = tokenisers(name)
    chunk = RaggedArray.of_binary(pa.array(texts))
    expected = [encode_with_reference_tokenizer(name, text) for text in texts]
    assert [ids.tolist() for ids in codec.encode(chunk)] == expected
    assert counter.count(chunk).tolist() == list(map(len, expected))


@settings(max_examples=300, deadline=None)
@given(ids=st.lists(st.integers(0, 260) | st.integers(0, 50_300)))
def test_decoding_matches_reference_tokenizer(ids):
    reference_tokenizer, codec, _ = tokenisers(ENCODING_VOCABULARY)
    decoded = codec.decode(RaggedArray.of_lists(pa.array([ids], pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [
        reference_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_texts_are_not_split_with_custom_pre_tokenizer():
    definition = load_tokenizer_definition(ENCODING_VOCABULARY)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "one\ntwo, three."
    ids = TokenCodec(bpe.Vocabulary(definition)).encode(
        RaggedArray.of_binary(pa.array([text]))
    )
    assert (
        ids[0].tolist() == Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    )


def test_rejects_vocabulary_with_unsupported_options():
    definition = load_tokenizer_definition(ENCODING_VOCABULARY)
    definition["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Vocabulary(definition)


def test_word_cache_is_bounded_and_handles_collisions(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_SLOTS", 3)
    cache_misses = []
    word_cache = bpe.WordCache(
        lambda word: cache_misses.append(word) or list(word), width=4
    )
    words = [b"a", b"a\0", b"\0", b"abcd", b"abcde", b"x" * 23, b"x" * 24, b"x" * 25]
    for batch in (words, words[::-1], [], [b"ab"], [b"ab"]):
        results = word_cache.results(pa.array(batch, pa.binary()))
        assert [row.tolist() for row in results] == list(map(list, batch))
    assert (
        cache_misses.count(b"ab") == 1 and len(cache_misses) >= 2 * len(words) - 3 + 1
    )


@pytest.mark.parametrize("number", [2**16 - 2, 2**16, 200_000])
def test_word_cache_does_not_truncate_large_token_ids(number):
    definition = load_tokenizer_definition(ENCODING_VOCABULARY)
    definition["model"]["vocab"]["the"] = number
    codec = TokenCodec(bpe.Vocabulary(definition))
    texts = RaggedArray.of_binary(pa.array(["the"]))
    for ids in (codec.encode(texts), codec.encode(texts)):
        assert ids.to_lists() == pa.array([[number]], pa.list_(pa.int32()))


def test_counts_tokens_for_edge_case_rows(spark):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "n_tokens")
    result_rows = count_tokens(
        docs_df, resolve_vocabulary_path(COUNTING_VOCABULARY)
    ).collect()
    expected = [
        (doc_id, len(encode_with_reference_tokenizer(COUNTING_VOCABULARY, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens) for row in result_rows
    ) == to_multiset(expected)
    assert preserves_conflicting_columns(result_rows)


def test_edge_case_rows_round_trip(spark):
    path = f"file:{resolve_vocabulary_path(ENCODING_VOCABULARY)}"
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
    )
    result_rows = decode_tokens(encode_texts(docs_df, path), path).collect()
    assert len(result_rows) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(
        result_rows
    )
    for row in result_rows:
        assert row.token_ids == encode_with_reference_tokenizer(
            ENCODING_VOCABULARY, row.text
        )
        assert row.decoded == (row.text or "")


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(None,), ([],), ([64, None, -5, 99_999, 65],)]
    tokens_df = spark.createDataFrame(rows, "token_ids array<int>")
    decoded_df = decode_tokens(tokens_df, resolve_vocabulary_path(ENCODING_VOCABULARY))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab"]


def test_empty_input_returns_empty_output(spark):
    path = resolve_vocabulary_path(ENCODING_VOCABULARY)
    assert count_tokens(documents(spark, []), path).collect() == []
    assert decode_tokens(encode_texts(documents(spark, []), path), path).collect() == []


def test_count_report_matches_reference_and_evaluates_udf_once(spark, sample_dir):
    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        num_tokens = len(encode_with_reference_tokenizer(COUNTING_VOCABULARY, text))
        expected.append((doc_id, len(text.encode()), num_tokens, num_tokens > 2048))
    report_df = queries.token_counts(spark, sample_dir)
    assert to_multiset(report_df) == to_multiset(expected)
    assert (
        get_physical_plan(report_df.filter("over_limit")).count("ArrowEvalPython") == 1
    )


def test_round_trip_report_matches_reference_without_shuffle(spark, sample_dir):
    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = encode_with_reference_tokenizer(ENCODING_VOCABULARY, text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    report_df = queries.token_round_trip(spark, sample_dir)
    assert to_multiset(report_df) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(report_df)
