"""Detect benchmark contamination in training documents using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). The *fingerprint* of a window of words is its minimum k-gram hash. A window selects the same
k-gram regardless of its position, so a document containing a benchmark window is guaranteed to
contain its fingerprint. Documents are joined to the benchmark on fingerprint, and each candidate
match is verified by comparing the words of the whole window.

A bounded-size bitmap of benchmark fingerprints filters out nearly all document fingerprints before
the join. The rest carry their surrounding words, so full texts are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from rosterlake.llm import arrays
from rosterlake.llm.arrays import RaggedArray, TokenizedWords, to_struct_array
from rosterlake.llm.rows import document_key, exclude_docs
from rosterlake.llm.tasks import map_texts, prepare_workers
from rosterlake.operators.bitmaps import HashBitmap
from rosterlake.operators.joins import SkewAwareLookup
from rosterlake.sources.scratch import Materializer, materialize, working_tables

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATORS = arrays.build_byte_class_table(_WORD_PATTERN.sub(b"", bytes(range(256))))
_BITMAP_BYTES_PER_WINDOW = 128

# Phrase schema. `fingerprint` hashes the k-gram at word offset `lead` within the phrase, `start` is
# the phrase's word offset within its text, and `length` is the window size in words.
_PHRASES_DDL = (
    "array<struct<fingerprint bigint, length int, start int, lead int, phrase string>>"
)
_PHRASE_ARROW_TYPE = pa.struct(
    {"fingerprint": pa.int64()}
    | dict.fromkeys(("length", "start", "lead"), pa.int32())
    | {"phrase": pa.string()}
)


def _winnow(
    word_hashes: RaggedArray, length: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the start, selected k-gram start and fingerprint of each ``length``-word window."""
    kgram_size = length // 2 + 1
    kgram_hashes = arrays.sliding_reduce(
        word_hashes.values, kgram_size, arrays.hash_pairs
    )
    windows = arrays.window_starts(word_hashes, length)
    kgram_starts = arrays.sliding_argmin(kgram_hashes, length - kgram_size + 1)[
        windows.values
    ]
    return windows, kgram_starts, kgram_hashes[kgram_starts].view(np.int64)


def _extract_phrase(words: TokenizedWords, start: int, end: int) -> str:
    tokens = _WORD_PATTERN.findall(
        words.folded, words.starts[start], words.ends[end - 1]
    )
    return b" ".join(tokens).decode(errors="replace")


def _extract_benchmark_windows(window_words: int, texts: RaggedArray) -> pa.Array:
    """Return every window of each benchmark item as a phrase struct."""
    words = arrays.split_words(texts, _SEPARATORS)
    lengths = np.minimum(words.hashes.lengths, window_words)
    phrases = [[] for _ in texts]
    for length in set(lengths.tolist()) - {0}:
        windows, kgram_starts, fingerprints = _winnow(words.hashes, length)
        row_indices = windows.owners
        for window_idx in np.flatnonzero(lengths[row_indices] == length):
            row = row_indices[window_idx]
            start = windows.values[window_idx]
            offsets = (
                start - words.hashes.starts[row],
                kgram_starts[window_idx] - start,
            )
            phrase = _extract_phrase(words, start, start + length)
            phrases[row].append((fingerprints[window_idx], length, *offsets, phrase))
    return pa.array(phrases, pa.list_(_PHRASE_ARROW_TYPE))


@dataclass(frozen=True)
class _FingerprintFilter:
    """Join pre-filter holding a benchmark's window lengths and a bitmap of all its fingerprints."""

    lengths: list[int]
    bitmap: HashBitmap

    @classmethod
    def of(cls, windows_df: DataFrame) -> _FingerprintFilter:
        window_count, lengths = windows_df.agg(
            count("*"), collect_set("length")
        ).first()
        size_bytes = window_count * _BITMAP_BYTES_PER_WINDOW
        return cls(lengths, HashBitmap.of(windows_df, col("fingerprint"), size_bytes))

    def probe(self, texts: RaggedArray) -> pa.Array:
        """Return each text's word count and the phrases whose fingerprints pass the filter."""
        words = arrays.split_words(texts, _SEPARATORS)
        phrases = [[] for _ in texts]
        for length in self.lengths:
            for row, phrase in self._passing(words, length):
                phrases[row].append(phrase)
        return to_struct_array(
            n_words=words.hashes.lengths,
            phrases=pa.array(phrases, pa.list_(_PHRASE_ARROW_TYPE)),
        )

    def _passing(
        self, words: TokenizedWords, length: int
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the row index and phrase for each fingerprint that passes the filter.

        A phrase spans all consecutive windows that selected the same k-gram.
        """
        windows, kgram_starts, fingerprints = _winnow(words.hashes, length)
        runs = windows.with_values(kgram_starts).runs()
        bounds = np.append(runs.values, len(kgram_starts))
        row_indices = runs.owners
        fingerprints = fingerprints[runs.values]
        for run_idx in np.flatnonzero(self.bitmap.may_hold(fingerprints)):
            row = row_indices[run_idx]
            first = bounds[run_idx]
            last = bounds[run_idx + 1] - 1
            start = windows.values[first]
            offsets = (start - words.hashes.starts[row], kgram_starts[first] - start)
            phrase = _extract_phrase(words, start, windows.values[last] + length)
            yield row, (fingerprints[run_idx], length, *offsets, phrase)


def _find_window_matches(
    probed_df: DataFrame, windows_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Join on fingerprint and return the ``start`` and ``end`` of each matching ``window`` per row.

    Each candidate is expanded to a full window once per distinct k-gram offset, no matter how many
    windows of a templated benchmark share that k-gram.
    """
    offsets_df = materializer(
        windows_df.select("fingerprint", "length", "window_lead").distinct()
    )
    window_expr = (
        "array_join(slice(split(phrase, ' '), greatest(skip, 0) + 1, length), ' ')"
    )
    return (
        probed_df.select("row_no", inline("phrases"))
        .join(offsets_df, ["fingerprint", "length"])
        .withColumn("skip", col("lead") - col("window_lead"))
        .filter("skip >= 0")
        .withColumn("window", expr(window_expr))
        .join(windows_df, ["window", "length"], "left_semi")
        .selectExpr(
            "row_no", "start + skip AS start", "start + skip + length AS end", "window"
        )
    )


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into ``spans`` covering ``n_hit`` words."""
    window_spec = Window.partitionBy("row_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("row_no", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_no")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Report which words of each document match a window of a benchmark item's ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words as ``(start,
    end)``, the distinct ``item_ids`` as sorted strings, ``contaminated`` (at least one word and at
    least ``threshold_percent`` of all words match) and ``doc``. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. An item shorter than ``window_words`` is
    treated as a single window.

    Null texts have no words, and long texts are never truncated. Each row is evaluated
    independently, regardless of its id. Benchmark rows sharing an ``item_id`` count as one item.
    Items with a null id still match but are omitted from ``item_ids``. No other columns are read or
    returned. An empty benchmark produces no matches.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    with working_tables(spark, "winnowing") as materializer:
        phrases_col = map_texts(
            partial(_extract_benchmark_windows, window_words), _PHRASES_DDL
        )
        items_df = benchmark_df.select(
            col("item_id").cast("string"), phrases_col.alias("phrases")
        )
        items_df = items_df.select("item_id", inline("phrases")).drop("start")
        items_df = items_df.withColumnsRenamed(
            {"phrase": "window", "lead": "window_lead"}
        )
        windows_df = items_df.groupBy("fingerprint", "length", "window_lead", "window")
        windows_df = materializer(
            windows_df.agg(collect_set("item_id").alias("item_ids"))
        )

        broadcast_filter = spark.sparkContext.broadcast(
            _FingerprintFilter.of(windows_df)
        )
        probe_schema = f"n_words bigint, phrases {_PHRASES_DDL}"
        probe_col = map_texts(
            lambda texts: broadcast_filter.value.probe(texts), probe_schema
        ).alias("probe")
        probed_df = docs_df.select(
            document_key(), monotonically_increasing_id().alias("row_no"), probe_col
        )
        probed_df = materializer(probed_df.select("doc", "row_no", "probe.*"))

        matches_df = materializer(
            _find_window_matches(probed_df, windows_df, materializer)
        )
        matched_items_df = (
            SkewAwareLookup(windows_df.select("window", "item_ids"), ["window"])
            .join(matches_df)
            .select("row_no", explode("item_ids").alias("item_id"))
            .groupBy("row_no")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        match_summary_df = _merge_match_spans(matches_df).join(
            matched_items_df, "row_no", "left"
        )
        meets_threshold = 100 * col("n_hit") >= threshold_percent * col("n_words")
        report_df = probed_df.join(match_summary_df, "row_no", "left").select(
            "doc.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce(meets_threshold, lit(False)).alias("contaminated"),
            "doc",
        )
        return materialize(report_df, "contamination")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    report_df = find_contamination(
        docs_df, benchmark_df, window_words, threshold_percent
    )
    return exclude_docs(docs_df, report_df.filter("contaminated"))
