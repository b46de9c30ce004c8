"""Tests comparing winnowing-based decontamination with a brute-force n-gram search."""

from __future__ import annotations

import re
from random import Random

import pytest

from rosterlake.llm import queries
from rosterlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sha256,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_decontaminate(rows, items) -> list[tuple]:
    ngram_index, results = {}, []
    for key, words in ((key, tokenize_words(text)) for key, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(key)
    ngram_lengths = set(map(len, ngram_index))
    for key, words in ((key, tokenize_words(text)) for key, text in rows):
        hit_mask, matched_ids = bytearray(len(words)), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_mask[start : start + length] = b"\1" * length
                    matched_ids |= ngram_index[words[start : start + length]]
        spans = tuple(match.span() for match in re.finditer(b"\1+", hit_mask))
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        results.append(
            (
                key,
                len(words),
                sum(hit_mask),
                spans,
                item_ids,
                20 * sum(hit_mask) >= len(words) > 0,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, items):
    docs_df = add_conflicting_columns(documents(spark, rows), "n_hit", "item_id")
    benchmark_df = add_conflicting_columns(
        spark.createDataFrame(items, ITEM_SCHEMA), "window"
    )
    report_rows = find_contamination(docs_df, benchmark_df).collect()
    actual = [
        (*r[:3], tuple(map(tuple, r.spans)), tuple(r.item_ids), r[5])
        for r in report_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_decontaminate(rows, items))


def test_handles_thresholds_long_texts_and_edge_cases(spark):
    items = [(10, prose(1, 40)), (9, prose(1, 20)), (9, "Short, item!")]
    items += [(None, "nameless"), (3, None), (4, "?")]
    texts = [
        prose(1, 12),
        f"{prose(1, 13)} {prose(2, 247)}",
        f"{prose(1, 13)} {prose(2, 248)}",
        f"{prose(3, 80_000)} {prose(1, 40).replace(' ', ' -- ').replace('a', 'A')}",
        "short",
        "item: a nameless SHORT\nitem",
        *EDGE_CASE_TEXTS,
    ]
    null_and_duplicate_id_rows = [
        (None, "short item"),
        (0, "short item"),
        (0, "short item"),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *null_and_duplicate_id_rows], items + items
    )


def test_matches_variable_length_items_with_repeated_ngrams(spark, as_if_large):
    rng = Random(1)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=n)) for n in [*range(1, 30), *[60] * 30]
    ]
    items = [
        *enumerate(texts[3:29]),
        (50, "a " * 15),
        (51, "c"),
        (52, "d d"),
        (53, "e e e"),
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "a " * 99, "c d d d e e"])), items
    )


def test_handles_prefix_shared_by_all_items_and_documents(spark):
    items = [(n, f"{prose(0, 12)} {prose(n, 5)}") for n in range(1, 2000)]
    rows = [(n, f"{prose(0, 12)} {prose(n, 30)}") for n in range(1990, 6000)]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_drop_contaminated_keeps_clean_rows_with_same_id(spark):
    clean_rows = [(1, "clean"), (None, "clean"), (2, None)]
    docs_df = documents(spark, [*clean_rows, (1, "test item"), (None, "test item")])
    benchmark_df = spark.createDataFrame([(1, "test item")], ITEM_SCHEMA)
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        clean_rows
    )


def test_contamination_report_matches_brute_force(spark, medium_dir):
    rows = stored_rows(medium_dir, "documents", "doc_id", "text")
    items = stored_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            key,
            num_words,
            num_hits,
            len(item_ids),
            sha256(",".join(item_ids)),
            is_contaminated,
        )
        for key, num_words, num_hits, _, item_ids, is_contaminated in brute_force_decontaminate(
            rows, items
        )
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, medium_dir)
    ) == to_multiset(expected)
    assert any(is_contaminated for *_, is_contaminated in expected)
