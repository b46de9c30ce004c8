"""Tests for suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import re
from collections import Counter
from itertools import compress
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rosterlake.llm import queries, substring_dedup
from rosterlake.llm.substring_dedup import remove_repeated_substrings
from rosterlake.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    sha256,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset

BYTE_RUNS = st.tuples(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abcdefg"]), st.integers(1, 150)
)
REPETITIVE_BYTES = st.lists(BYTE_RUNS, min_size=1).map(
    lambda runs: b"".join(part * n for part, n in runs)
)


def brute_force_substring_dedup(rows, length=200) -> list[tuple]:
    """Return the document id, removed byte ranges and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    windows = (
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    window_counts = Counter(windows)
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        removed_spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results.append((doc_id, removed_spans, bytes(compress(text, keep_mask))))
    return results


def outcome(result_rows) -> Counter:
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    )


def test_difference_cover_generates_all_residues():
    assert set(
        ((DIFFERENCE_COVER[:, None] - DIFFERENCE_COVER) % COVER_PERIOD).ravel()
    ) == set(range(COVER_PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    text=REPETITIVE_BYTES | st.binary(min_size=1),
    step=st.integers(1, 3),
    bucket=st.integers(1, 300),
)
def test_concatenated_buckets_form_suffix_array(text, step, bucket):
    offsets = np.arange(0, len(text), step)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        offsets, bucket
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        offsets, key=lambda start: text[start:]
    )


@settings(max_examples=150, deadline=None)
@given(text=REPETITIVE_BYTES, length=st.integers(8, 100))
@example(text=b"a" * 40_000 + b"b" + b"a" * 90, length=100)
def test_finds_first_occurrence_of_each_substring(text, length):
    text = text.ljust(length)
    offsets = np.arange(len(text) - length + 1)
    first_offsets = SuffixSorter(np.frombuffer(text, np.uint8)).first_places(
        offsets, length
    )
    assert first_offsets.tolist() == [
        text.index(text[start : start + length]) for start in offsets
    ]


def test_handles_boundaries_overlaps_long_texts_and_edge_cases(spark):
    passage = prose(1, 100).replace("é", "x")
    long_text = prose(2, 20_000)
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{passage[300:499]}F",
        f"G{passage[300:499]}H",
        "z" * 201,
        "y" * 200,
        "é" * 101,
        "one two three " * 40,
        long_text,
        long_text[29_000:31_000] + "|" + long_text[-300:],
        *EDGE_CASE_TEXTS,
    ]
    split_text_rows = [
        (50, prose(3, 60)[:150]),
        (51, prose(3, 60)[150:300]),
        (52, prose(3, 60)),
    ]
    edge_case_id_rows = [(None, prose(4, 60)), (None, passage[:250]), (0, prose(5, 60))]
    edge_case_id_rows += [(60, prose(6, 60))] * 2
    rows = [*enumerate(texts), *split_text_rows, *edge_case_id_rows]
    result_rows = remove_repeated_substrings(
        add_conflicting_columns(documents(spark, rows), "kept", "removed")
    ).collect()
    assert outcome(result_rows) == to_multiset(brute_force_substring_dedup(rows))
    assert preserves_conflicting_columns(result_rows)


def test_skewed_anchors_are_split_without_missing_duplicates(spark, as_if_large):
    short_phrase = prose(1, 4)
    shared_text = prose(2, 20)
    texts = [
        f"{prose(n, 9)} {short_phrase} {prose(n // 2, 3)} {shared_text[: 40 + n]}"
        for n in range(10, 70)
    ]
    rows = list(enumerate([*texts, *[prose(3, 30)] * 40, "q" * 900]))
    result_rows = remove_repeated_substrings(
        documents(spark, rows), min_bytes=48, shard_bytes=600
    ).collect()
    assert outcome(result_rows) == to_multiset(brute_force_substring_dedup(rows, 48))


def test_repeated_phrase_does_not_explode_into_one_row_per_byte(spark, monkeypatch):
    original_merge_copies = substring_dedup._merge_copies
    segment_counts = []

    def spy_merge_copies(segments_df, stored):
        segment_counts.append(segments_df.count())
        return original_merge_copies(segments_df, stored)

    monkeypatch.setattr(substring_dedup, "_merge_copies", spy_merge_copies)
    # Synthetic spam: each document repeats the phrase a different number of times.
    rows = [
        (n, f"{prose(n, 9)} {'buy more ' * (40 + n)}{prose(99 + n, 9)}")
        for n in range(60)
    ]
    result_rows = remove_repeated_substrings(
        documents(spark, rows), shard_bytes=4000
    ).collect()
    assert outcome(result_rows) == to_multiset(brute_force_substring_dedup(rows))
    assert len(rows) <= sum(segment_counts) <= 10 * len(rows)


@pytest.mark.parametrize("min_bytes", [8, 24])
def test_skewed_windows_are_matched_across_shards(spark, as_if_large, min_bytes):
    rng = Random(min_bytes)
    parts = ["a" * min_bytes, "ab" * min_bytes, "abc" * 5, "aaaa", "ab", *"bcdefgh"]
    rows = [(n % 70 or None, "".join(rng.choices(parts, k=14))) for n in range(120)]
    rows += rows[:3]
    result_rows = remove_repeated_substrings(
        documents(spark, rows), min_bytes, shard_bytes=300
    ).collect()
    assert outcome(result_rows) == to_multiset(
        brute_force_substring_dedup(rows, min_bytes)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_shorter_than_window(spark, rows):
    assert outcome(
        remove_repeated_substrings(documents(spark, rows)).collect()
    ) == to_multiset(brute_force_substring_dedup(rows))


def test_report_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, removed_spans, retained_bytes in brute_force_substring_dedup(rows):
        num_removed = sum(end - start for start, end in removed_spans)
        expected.append(
            (
                doc_id,
                num_removed + len(retained_bytes),
                num_removed,
                len(removed_spans),
                sha256(retained_bytes),
            )
        )
    assert to_multiset(queries.repeated_substrings(spark, sample_dir)) == to_multiset(
        expected
    )
