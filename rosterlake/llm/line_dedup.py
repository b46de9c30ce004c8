"""Line-level deduplication across documents, using a sharded minimal perfect hash index.

The hashes of all lines that occur in multiple documents are partitioned into shards. Each shard is
one row: a perfect hash function plus arrays of fingerprints, document counts and owners (the
document that keeps the line), in slot order. This takes about 20 bytes per line, regardless of
line length.

If the index's measured size allows, it is broadcast and probed map-side, with no shuffle. A larger
index stays partitioned across the executors and the line hashes are shuffled to it. To handle skew,
heavily probed shards are replicated and their probes are salted across several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rosterlake.llm.arrays import RaggedArray, to_struct_array
from rosterlake.llm.perfect_hash import NO_SLOT, PerfectHash
from rosterlake.llm.rows import join_doc_results, document_key, pack_row, unpack_rows
from rosterlake.llm.tasks import map_texts, prepare_workers
from rosterlake.operators.joins import fits_broadcast
from rosterlake.sources.scratch import Materializer, materialize, working_tables

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
LINES_PER_SHARD = 100_000

_SHARD_SCHEMA = (
    "shard bigint, level_words array<bigint>,"
    " bitmap binary, fingerprints binary, counts binary, owners binary"
)
_ARRAY_TYPES = {"fingerprints": np.uint64, "counts": np.uint32, "owners": np.int64}


def _hash_line_keys(
    texts: RaggedArray, min_characters: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the line numbers and key hashes of each text's lines that meet the minimum length."""
    line_numbers = []
    hashes = []
    offsets = [0]
    sufficient_bytes = 4 * min_characters
    for text in texts:
        for line_number, line in enumerate(text.tobytes().lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= sufficient_bytes
                or len(key.decode(errors="replace")) >= min_characters
            ):
                line_numbers.append(line_number)
                hashes.append(xxh3_128_digest(key))
        offsets.append(len(line_numbers))
    keys = np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)
    return RaggedArray(np.array(line_numbers, np.int32), np.array(offsets)), keys


def _to_key_array(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"], lines["low"]]).view(np.uint64)


@dataclass(frozen=True)
class _IndexShard:
    """One shard's line fingerprints, document counts and owners, indexed by perfect hash slot."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_row(cls, row: dict) -> _IndexShard:
        perfect_hash = PerfectHash(
            np.frombuffer(row["bitmap"], np.uint64), row["level_words"]
        )
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
        return cls(perfect_hash, **arrays)

    def drops(
        self, keys: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines that are frequent and owned by a different document."""
        slots = self.function.slots(keys)
        is_indexed = (slots != NO_SLOT) & (self.fingerprints[slots] == keys[:, 1])
        is_owner = np.asarray(doc_ids.is_valid()) & (
            self.owners[slots] == np.asarray(doc_ids.fill_null(0))
        )
        return is_indexed & (self.counts[slots] >= min_documents) & ~is_owner


def _build_shard_row(lines: pa.Table) -> pa.Table:
    keys = _to_key_array(lines)
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(lines["documents"].to_numpy(), np.iinfo(np.uint32).max)
    arrays = {
        "fingerprints": keys[:, 1],
        "counts": counts,
        "owners": lines["owner"].to_numpy(),
    }
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "bitmap": perfect_hash.bitmap.tobytes(),
    }
    for name, dtype in _ARRAY_TYPES.items():
        row[name] = arrays[name][slot_order].astype(dtype).tobytes()
    return pa.Table.from_pylist([row])


def _explode_line_hashes(docs: DataFrame, min_characters: int) -> DataFrame:
    """Return ``doc``, ``number`` and hash ``(high, low)`` for each line of the minimum length."""

    def hash_lines(texts: RaggedArray) -> pa.Array:
        line_numbers, keys = _hash_line_keys(texts, min_characters)
        high, low = keys.view(np.int64).T
        return line_numbers.to_lists(
            to_struct_array(number=line_numbers.values, high=high, low=low)
        )

    lines = map_texts(
        hash_lines, "array<struct<number: int, high: bigint, low: bigint>>"
    )
    return docs.select(document_key(), lines.alias("lines")).select(
        "doc", inline("lines")
    )


def _build_index(lines: DataFrame, num_shards: int) -> DataFrame:
    """Build one row per shard. Single-document lines are omitted; fingerprints reject them."""
    return (
        lines.groupBy("high", "low")
        .agg(
            count_distinct("doc.doc_id").alias("documents"),
            F.max("doc.doc_id").alias("owner"),
        )
        .filter("documents > 1")
        .withColumn("shard", pmod("high", num_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard_row, _SHARD_SCHEMA)
    )


def _probe_broadcast_index(
    docs: DataFrame,
    index_df: DataFrame,
    num_shards: int,
    min_characters: int,
    min_documents: int,
) -> DataFrame:
    """Broadcast the index and return the packed ``docs`` with their ``dropped`` line numbers."""
    shards_by_id = {
        row["shard"]: _IndexShard.of_row(row) for row in index_df.toArrow().to_pylist()
    }
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)

    def probe(texts: RaggedArray, doc_ids: pa.Array) -> pa.Array:
        line_numbers, keys = _hash_line_keys(texts, min_characters)
        line_shards = keys[:, 0].view(np.int64) % num_shards
        line_doc_ids = doc_ids.take(line_numbers.owners)
        drop_mask, (shard_ids, counts) = np.zeros(len(keys), bool), np.unique(
            line_shards, return_counts=True
        )
        for shard_id, indices in zip(
            shard_ids,
            RaggedArray.of_lengths(np.argsort(line_shards), counts),
            strict=True,
        ):
            if shard := broadcast_shards.value.get(shard_id):
                drop_mask[indices] = shard.drops(
                    keys[indices], line_doc_ids.take(indices), min_documents
                )
        return (
            line_numbers.places(drop_mask)
            .with_values(line_numbers.values[drop_mask])
            .to_lists()
        )

    dropped = map_texts(probe, "array<int>", "text", col("doc_id"), chunk_bytes=8 << 20)
    return docs.select(pack_row(), dropped.alias("dropped"))


def _probe_partitioned_index(
    lines: DataFrame,
    index_df: DataFrame,
    num_shards: int,
    shard_lines: int,
    min_documents: int,
    stored: Materializer,
) -> DataFrame:
    """Return each ``doc`` that has lines to drop, with their line numbers as ``dropped``."""

    def probe(probes: pa.Table, shard_rows: pa.Table) -> pa.Table:
        (row,) = shard_rows.to_pylist()
        doc_ids = probes["doc"].combine_chunks().field("doc_id")
        drop_mask = _IndexShard.of_row(row).drops(
            _to_key_array(probes), doc_ids, min_documents
        )
        return probes.select(["doc", "number"]).filter(drop_mask)

    lines = lines.withColumn("shard", pmod("high", num_shards))
    replica_counts_df = lines.groupBy("shard").agg(
        ceil(count("*") / shard_lines).alias("copies")
    )
    replica_counts_df = stored(replica_counts_df.join(index_df, "shard", "left_semi"))
    salt = pmod(xxhash64("doc", "number"), "copies")
    probes_df = (
        lines.join(replica_counts_df, "shard").withColumn("copy", salt).drop("copies")
    )
    all_salts = explode(sequence(lit(0), col("copies") - 1))
    replicas_df = index_df.join(replica_counts_df, "shard").withColumn(
        "copy", all_salts
    )
    return (
        probes_df.groupBy("shard", "copy")
        .cogroup(replicas_df.groupBy("shard", "copy"))
        .applyInArrow(probe, lines.select("doc", "number").schema)
        .groupBy("doc")
        .agg(collect_set("number").alias("dropped"))
    )


def _remove_marked_lines(marked_df: DataFrame) -> DataFrame:
    split_df = marked_df.select(
        "row",
        split(coalesce("row.text", lit("")), "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unpack_rows(
        split_df,
        text=array_join(transform(retained_indices, lambda i: col("lines")[i]), "\n"),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("dropped").cast("bigint"),
    )


def drop_common_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    shard_lines: int = LINES_PER_SHARD,
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` and ``n_dropped`` columns.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key
    of at least ``min_characters`` that occurs in at least ``min_documents`` distinct documents is
    retained only in the one with the largest ID, which keeps all of its occurrences.

    A null or empty text counts as one empty line, and long texts are not truncated. Rows sharing a
    ``doc_id`` count as one document and are all returned. A row with a null ID is not counted and
    never owns a line. Existing columns with the output names are overwritten. Empty input gives
    empty output.
    """
    if min_documents < 2:
        raise ValueError("A common line needs at least two documents")
    prepare_workers(docs.sparkSession)
    with working_tables(docs.sparkSession, "lines") as stored:
        lines = stored(_explode_line_hashes(docs, min_characters))
        num_shards = lines.count() // shard_lines + 1
        index_df = stored(_build_index(lines, num_shards))
        if fits_broadcast(index_df):
            marked_df = _probe_broadcast_index(
                docs, index_df, num_shards, min_characters, min_documents
            )
        else:
            dropped_df = _probe_partitioned_index(
                lines, index_df, num_shards, shard_lines, min_documents, stored
            )
            marked_df = join_doc_results(
                docs, materialize(dropped_df, "dropped-lines"), "left"
            )
    return _remove_marked_lines(marked_df)
