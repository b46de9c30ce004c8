"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a document, and its *anchor* (or minimizer) is
the shorter substring within it that has the smallest hash. Equal windows have equal anchors, so the
corpus can be sharded by anchor, with a separate suffix array per shard. Consecutive windows usually
share an anchor and are shuffled together as one *segment*. A segment whose anchor occurs only once
in the corpus cannot contain a repeat, so it is filtered out before the shuffle.

An anchor is *skewed* if its segments need more than one salt bucket of half a shard each; the
``loads`` column holds the bucket count. Segments of skewed anchors are deduplicated, and the
distinct ones are salted and searched bucket by bucket. Equal windows within a shard, such as those
of a phrase repeated many times, are reduced to one representative. The remaining data is resharded
by longer anchors. The longest anchor is the window itself, so shard size stays bounded and no
repeat is missed.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)

from rosterlake.llm import arrays
from rosterlake.llm.arrays import RaggedArray, to_struct_array
from rosterlake.llm.rows import join_doc_results, document_key, unpack_rows
from rosterlake.llm.suffix_array import SuffixSorter
from rosterlake.llm.tasks import map_texts, prepare_workers, utf8_bytes
from rosterlake.sources.scratch import Materializer, materialize, working_tables

MIN_BYTES = 200
SHARD_BYTES = 1024 * 1024

_LANE_BYTES = 8
_PIECE_WINDOWS = 32 * 1024
_SHARDS_PER_TASK = 16
_SPANS = "array<struct<start: int, end: int>>"


def _anchor_sizes(min_bytes: int) -> list[int]:
    """Return the anchor size for each pass, in ascending order.

    Short anchors produce fewer, longer segments; long anchors are more selective.
    """
    sizes = (min_bytes // 5, min_bytes - min_bytes // 8, min_bytes)
    return sorted({max(size, _LANE_BYTES) for size in sizes})


def _split_into_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded ``(offset, data)`` chunks that overlap so no window is lost."""
    texts = docs.select(document_key(), utf8_bytes().alias("data")).filter(
        length("data") >= min_bytes
    )
    offsets = sequence(lit(0), length("data") - min_bytes, lit(_PIECE_WINDOWS))
    chunk = substring("data", col("offset") + 1, _PIECE_WINDOWS + min_bytes - 1)
    return texts.withColumn("offset", explode(offsets)).withColumn("data", chunk)


def _split_at_anchors(
    texts: RaggedArray, min_bytes: int, anchor_bytes: int
) -> pa.Array:
    """Split each text into segments; ``recurs`` flags anchors that repeat within a segment."""
    lane_hashes = arrays.mix64(arrays.uint64_windows(texts.values).copy())
    ngram_hashes = lane_hashes[: len(lane_hashes) - anchor_bytes + 1]
    for shift in range(_LANE_BYTES, anchor_bytes, _LANE_BYTES):
        shifted_hashes = lane_hashes[min(shift, anchor_bytes - _LANE_BYTES) :]
        ngram_hashes = (
            ngram_hashes * arrays.ODD_MULTIPLIER + shifted_hashes[: len(ngram_hashes)]
        )
    windows = arrays.window_starts(texts, min_bytes)
    anchor_positions = arrays.sliding_argmin(
        ngram_hashes, min_bytes - anchor_bytes + 1
    )[windows.values]
    runs = windows.with_values(ngram_hashes[anchor_positions]).runs()
    first_windows = runs.values
    last_windows = np.append(runs.values[1:], len(anchor_positions)) - 1
    segments = to_struct_array(
        start=(first_windows - windows.starts[runs.owners]).astype(np.int32),
        length=(last_windows - first_windows + min_bytes).astype(np.int32),
        anchor=ngram_hashes[anchor_positions[first_windows]].view(np.int64),
        recurs=anchor_positions[first_windows] != anchor_positions[last_windows],
    )
    return runs.to_lists(segments)


def _find_shared_segments(
    chunks: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    shard_bytes: int,
    stored: Materializer,
) -> DataFrame:
    """Return segments whose anchor occurs more than once. Counting anchors shuffles no text."""
    split_fn = partial(
        _split_at_anchors, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    segments_type = (
        "array<struct<start: int, length: int, anchor: bigint, recurs: boolean>>"
    )
    segments = chunks.select(
        "doc", "offset", map_texts(split_fn, segments_type, "data").alias("cuts")
    )
    segments = stored(segments.select("doc", "offset", inline("cuts")))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(
            expr("count(*) > 1 OR any(recurs)").alias("is_shared"),
            ceil(2 * F.sum("length") / shard_bytes).alias("loads"),
        )
        .filter("is_shared")
    )
    segments_by_chunk = (
        segments.join(stored(shared_anchors), "anchor")
        .groupBy("doc", "offset")
        .agg(collect_set(struct("start", "length", "anchor", "loads")).alias("cuts"))
    )
    return stored(
        chunks.join(stored(segments_by_chunk), ["doc", "offset"])
        .select("doc", "offset", "data", inline("cuts"))
        .selectExpr(
            "doc",
            "offset + start AS offset",
            "substring(data, start + 1, length) AS data",
            "length",
            "anchor",
            "loads",
        )
    )


def _group_by_shard(
    segments: DataFrame, key: str, shard_bytes: int, *columns: str
) -> GroupedData:
    """Partition ``columns`` into shards of about ``shard_bytes`` by the hash expression ``key``."""
    num_shards = (segments.agg(F.sum("length")).first()[0] or 0) // shard_bytes + 1
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    return (
        segments.selectExpr(*columns, f"int(pmod({key}, {num_shards})) AS shard")
        .repartitionById(
            max(num_shards // _SHARDS_PER_TASK, min(num_shards, 2 * parallelism)),
            "shard",
        )
        .groupBy("shard")
    )


def _find_marked_runs(
    windows: RaggedArray, mask: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and byte length of each run of windows set in ``mask``."""
    runs = windows.with_values(mask).runs()
    segment_indices = runs.owners
    is_marked = mask[runs.values]
    starts = runs.values - windows.starts[segment_indices]
    lengths = np.diff(runs.values, append=len(mask)) + min_bytes - 1
    return (
        segment_indices[is_marked],
        starts[is_marked].astype(np.int32),
        lengths[is_marked].astype(np.int32),
    )


def _find_spans_by_suffix_array(
    segments: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Find the spans of repeated windows, sharding by anchor with one suffix array per shard."""

    def find_shard_spans(shard: pa.Table) -> pa.Table:
        texts = RaggedArray.of_binary(shard["data"].combine_chunks())
        windows = arrays.window_starts(texts, min_bytes)
        is_repeated = SuffixSorter(texts.values).repeated(windows.values, min_bytes)
        segment_indices, starts, lengths = _find_marked_runs(
            windows, is_repeated, min_bytes
        )
        starts += shard["offset"].to_numpy()[segment_indices]
        spans = [shard["doc"].take(segment_indices), starts, starts + lengths]
        return pa.table(spans, ["doc", "start", "end"])

    shards = _group_by_shard(segments, "anchor", shard_bytes, "doc", "offset", "data")
    return shards.applyInArrow(find_shard_spans, _segments_to_spans(segments).schema)


def _segments_to_spans(segments: DataFrame) -> DataFrame:
    return segments.selectExpr("doc", "offset AS start", "offset + length AS end")


def _merge_copies(
    segments: DataFrame, stored: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the segments deduplicated by content, and the spans of all that have a duplicate."""
    hashed = segments.withColumn("digest", unhex(sha2("data", 256)))
    distinct = stored(
        hashed.groupBy("digest").agg(
            F.min(struct(*segments.columns)).alias("segment"),
            count("*").alias("copies"),
        )
    )
    duplicates = hashed.join(distinct.filter("copies > 1"), "digest", "left_semi")
    return distinct.select("segment.*"), _segments_to_spans(duplicates)


def _deduplicate_windows(
    segments: DataFrame, min_bytes: int, shard_bytes: int, stored: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate windows per shard, returning the remaining sub-segments and the repeated spans.

    Salting spreads an anchor over consecutive shards, so duplicates may remain across shards.
    """
    columns = ["doc", "offset", "data", "length", "anchor"]

    def deduplicate_shard(shard: pa.Table) -> pa.Table:
        """Return first occurrences with their ``data``, and repeated spans with null ``data``."""
        texts = RaggedArray.of_binary(shard["data"].combine_chunks())
        windows = arrays.window_starts(texts, min_bytes)
        first_positions = SuffixSorter(texts.values).first_places(
            windows.values, min_bytes
        )

        def extract_runs(mask: np.ndarray, with_data: bool) -> pa.Table:
            segment_indices, starts, lengths = _find_marked_runs(
                windows, mask, min_bytes
            )
            data = pa.nulls(len(segment_indices), pa.binary())
            if with_data:
                positions = arrays.concat_ranges(
                    texts.starts[segment_indices] + starts, lengths
                )
                data = RaggedArray.of_lengths(
                    texts.values[positions], lengths
                ).to_binary()
            doc, offset, anchor = (
                shard[name].take(segment_indices)
                for name in ("doc", "offset", "anchor")
            )
            return pa.table(
                [doc, offset.to_numpy() + starts, data, lengths, anchor], columns
            )

        is_first = first_positions == windows.values
        is_repeated = np.bincount(first_positions)[first_positions] > 1
        return pa.concat_tables(
            [extract_runs(is_first, True), extract_runs(is_repeated, False)]
        )

    salted_key = "anchor div 2 + pmod(xxhash64(doc, offset), loads)"
    shards = _group_by_shard(segments, salted_key, shard_bytes, *columns)
    results = stored(
        shards.applyInArrow(deduplicate_shard, segments.select(columns).schema)
    )
    return results.filter("data IS NOT NULL"), _segments_to_spans(
        results.filter("data IS NULL")
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each ``doc`` that has repeats, with their ``spans`` (unordered, may overlap)."""
    with working_tables(docs.sparkSession, "suffixes") as stored:
        chunks, span_dfs = _split_into_chunks(docs, min_bytes), []
        for anchor_bytes in _anchor_sizes(min_bytes):
            segments = _find_shared_segments(
                chunks, min_bytes, anchor_bytes, shard_bytes, stored
            )
            span_dfs.append(
                _find_spans_by_suffix_array(
                    segments.filter("loads = 1"), min_bytes, shard_bytes
                )
            )
            skewed = segments.filter("loads > 1")
            if skewed.isEmpty():
                break
            distinct, duplicate_spans = _merge_copies(skewed, stored)
            chunks, repeated_spans = _deduplicate_windows(
                distinct, min_bytes, shard_bytes, stored
            )
            span_dfs += [duplicate_spans, repeated_spans]
        else:
            span_dfs.append(_find_spans_by_suffix_array(chunks, min_bytes, shard_bytes))
        spans = collect_set(struct("start", "end")).alias("spans")
        by_document = reduce(DataFrame.union, map(stored, span_dfs)).groupBy("doc")
        return materialize(by_document.agg(spans), "repeats")


def _remove_spans(texts: RaggedArray, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent ``spans`` and return them with the bytes outside them."""
    text_offsets = np.repeat(
        texts.starts, spans.value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
    for bounds, delta in zip(spans.flatten().flatten(), (1, -1), strict=True):
        np.add.at(coverage_deltas, text_offsets + bounds.to_numpy(), delta)
    covered = texts.with_values(np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0)
    runs = covered.runs()
    bounds = np.append(runs.values, len(texts.values))
    removed = runs.places(covered.values[runs.values])
    starts, ends = (
        bounds[removed.values + side] - texts.starts[removed.owners] for side in (0, 1)
    )
    kept_lengths = texts.lengths - removed.with_values(ends - starts).sums()
    return to_struct_array(
        removed=removed.to_lists(
            to_struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
        ),
        kept=RaggedArray.of_lengths(
            texts.values[~covered.values], kept_lengths
        ).to_binary(),
    )


def total_span_length(spans: str) -> Column:
    """Sum the lengths of an array of ``(start, end)`` spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns ``docs`` with ``removed``, the merged ``(start, end)`` spans as UTF-8 byte offsets into
    ``text``, and ``kept``, the remaining bytes. A span boundary may split a multi-byte character.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but a match never crosses a document boundary. Null text is treated as empty, and long texts are
    not truncated. Each row is a separate document regardless of ``doc_id``, so duplicate rows count
    as repeats. Existing columns with the output names are replaced. Empty input returns an empty
    DataFrame.
    """
    if min_bytes < _LANE_BYTES:
        raise ValueError(f"min_bytes must be at least {_LANE_BYTES}")
    prepare_workers(docs.sparkSession)
    docs_with_spans = join_doc_results(
        docs, _find_repeated_spans(docs, min_bytes, shard_bytes), "left"
    )
    result_struct = map_texts(
        _remove_spans, f"removed {_SPANS}, kept binary", "row.text", col("spans")
    )
    result_columns = {name: col("cut")[name] for name in ("removed", "kept")}
    return unpack_rows(
        docs_with_spans.withColumn("cut", result_struct), **result_columns
    )
