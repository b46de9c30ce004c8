"""Near-duplicate document grouping using MinHash LSH and odd sketches.

1. Documents with identical shingle sets are deduplicated into a single graph *node*.
2. The smallest node ID with a given band key is that key's *hub*, and the nodes that share a key
   with a hub form its *bucket*. Each bucket is partitioned into *blocks* of bounded weight.
3. Each task compares odd sketches within a *tile* of one or two blocks. The few candidates that
   pass this filter are verified on their full shingle sets. Only edges that merge components are
   emitted, fewer than the tile has nodes, so candidate pairs are never materialized as rows.
4. The first pass compares each block together with the hub, which connects a large group of near
   duplicates in linear time. The second compares nodes that are still disconnected with the rest
   of their bucket, skipping those with too many unique shingles to reach the threshold. Buckets
   therefore need no size cap, and widely shared boilerplate does not cause an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rosterlake.llm.arrays import RaggedArray, mix64, concat_ranges, to_struct_array
from rosterlake.llm.minhash import (
    SimilarityConfig,
    hamming_distances,
    compute_odd_sketches,
    compute_minhashes,
)
from rosterlake.llm.rows import join_doc_results, document_key, exclude_docs
from rosterlake.llm.tasks import apply_in_chunks, map_texts, prepare_workers, utf8_bytes
from rosterlake.operators.components import connected_components
from rosterlake.sources.scratch import Materializer, materialize, working_tables

BLOCK_NODES = 1024

# Node weight is 1 + n_shingles / _SHINGLES_PER_WEIGHT, so blocks of long texts hold fewer nodes.
_SHINGLES_PER_WEIGHT = 1024
_SIGNATURE = "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"


def _compute_signatures(similarity: SimilarityConfig, texts: RaggedArray) -> pa.Array:
    shingle_sets = similarity.sets(texts)
    minhashes = compute_minhashes(shingle_sets)
    return to_struct_array(
        n_shingles=shingle_sets.lengths,
        digest=[xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
        bands=list(similarity.band_keys(minhashes).view(np.int64)),
        sketch=[sketch.tobytes() for sketch in compute_odd_sketches(minhashes)],
    )


def _initial_roots(nodes: pa.Table) -> np.ndarray:
    """Return, for each row, the index of the first row with the same ``component``."""
    components = np.unique_all(nodes["component"].to_numpy())
    return components.indices[components.inverse_indices]


def _union_similar_nodes(
    similarity: SimilarityConfig,
    nodes: pa.Table,
    verify: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge the components of similar ``nodes`` and return each row's root (first row) index.

    Two nodes are linked if they pass the size and sketch filters and ``verify`` accepts the pair.
    The candidate with the nearest sketch is tried first, and any it connects are then skipped.
    """
    sizes = nodes["n_shingles"].to_numpy()
    roots = _initial_roots(nodes)
    sketches = RaggedArray.of_binary(nodes["sketch"].combine_chunks()).values.reshape(
        len(nodes), -1
    )
    for row, size in enumerate(sizes):
        others = np.flatnonzero(roots[:row] != roots[row])
        distances = hamming_distances(sketches[others], sketches[row])
        is_candidate = similarity.is_reached(
            sizes[others].clip(max=size), sizes[others].clip(size)
        )
        is_candidate &= distances <= similarity.max_differing_bits
        sorted_candidates = others[is_candidate][np.argsort(distances[is_candidate])]
        for candidates in (sorted_candidates[:1], sorted_candidates[1:]):
            if len(unmerged := candidates[roots[candidates] != roots[row]]):
                merge_mask = np.zeros(len(nodes), bool)
                merge_mask[roots[verify(row, unmerged)]] = merge_mask[roots[row]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def _find_candidate_clusters(
    tiles: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile's components by sketch. The cluster ID, ``circle``, hashes its members."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        roots = _union_similar_nodes(similarity, tile, lambda _, candidates: candidates)
        cluster_ids = np.zeros(len(tile), np.int64)
        np.add.at(
            cluster_ids,
            roots,
            mix64(tile["node"].to_numpy().view(np.uint64) + 1).view(np.int64),
        )
        clustered = tile.select(["node", "component"]).append_column(
            "circle", [cluster_ids[roots]]
        )
        return clustered.filter(np.isin(roots, roots[roots != _initial_roots(tile)]))

    by_tile = tiles.join(
        signatures.select("node", "n_shingles", "sketch"), "node"
    ).groupBy("tile")
    return by_tile.applyInArrow(
        cluster_tile, "node bigint, component bigint, circle bigint"
    ).distinct()


def _verify_candidate_edges(
    clusters: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify clusters by exact Jaccard similarity, returning star edges ``(a, b)`` on components."""

    def verify_cluster(cluster: pa.Table) -> pa.Table:
        cluster = cluster.sort_by("component")
        sets = apply_in_chunks(
            similarity.sets, RaggedArray.of_binary(cluster["data"].combine_chunks())
        )
        vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
        sets, sizes, last_seen_row = (
            sets.with_values(shingle_ids),
            sets.lengths,
            np.full(len(vocabulary), -1),
        )

        def filter_by_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
            last_seen_row[sets[row]] = row
            candidate_shingles = sets.values[
                concat_ranges(sets.starts[candidates], sizes[candidates])
            ]
            overlap = RaggedArray.of_lengths(
                last_seen_row[candidate_shingles] == row, sizes[candidates]
            ).sums(np.int64)
            return candidates[
                similarity.is_reached(overlap, sizes[candidates] + sizes[row] - overlap)
            ]

        labels = cluster["component"].to_numpy()
        roots = _union_similar_nodes(similarity, cluster, filter_by_jaccard)
        return pa.table({"a": labels[roots], "b": labels}).filter(
            labels[roots] != labels
        )

    by_cluster = clusters.join(texts, "node").groupBy("circle")
    return by_cluster.applyInArrow(verify_cluster, "a bigint, b bigint").distinct()


def _build_lsh_buckets(
    signatures: DataFrame, block_nodes: int, stored: Materializer
) -> DataFrame:
    """Return each ``node`` with a shared band key, its ``size``, ``load`` and hub (``bucket``).

    Near duplicates usually have the same hub in every band, so they are compared in a few buckets
    rather than once per band. A bucket merges at most as many keys as there are bands.
    """
    load = ((1 + col("size") / _SHINGLES_PER_WEIGHT) / block_nodes).cast("float")
    band_keys = signatures.selectExpr(
        "explode(bands) AS band", "node", "n_shingles AS size"
    )
    hubs = band_keys.groupBy("band").agg(
        F.min("node").alias("bucket"), count("*").alias("nodes")
    )
    shared_bands = stored(hubs.filter("nodes > 1").drop("nodes"))
    return stored(
        band_keys.join(shared_bands, "band")
        .drop("band")
        .distinct()
        .withColumn("load", load)
    )


def _block_id(blocks: Column | str) -> Column:
    return pmod(xxhash64("bucket", "node"), blocks)


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each bucket, replicating the hub so that it can link them."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    is_hub = expr("node = bucket")
    block = explode(when(is_hub, all_blocks).otherwise(array(_block_id("blocks"))))
    tiles = members.withColumn("block", block).withColumn(
        "tile", xxhash64("bucket", "block")
    )
    return tiles.selectExpr("tile", "node", "node AS component")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` to ``rows``. An unlinked node is its own component."""
    joined = rows.join(components.select("node", "least"), "node", "left")
    return joined.select(*rows.columns, coalesce("least", "node").alias("component"))


def _prune_unlinkable_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stored: Materializer,
) -> DataFrame:
    """Drop ``members`` with too many unique shingles (``own``) to reach the Jaccard threshold.

    Shingles that no other member has cannot be in any intersection, and the other node's unique
    shingles add to the union. Together these give an upper bound on the similarity.
    """

    def to_shingle_lists(chunk: RaggedArray) -> pa.Array:
        shingle_sets = similarity.sets(chunk)
        return shingle_sets.to_lists(shingle_sets.values.view(np.int64))

    texts = texts.join(members, "node", "left_semi")
    unique_counts = (
        texts.select(
            "node",
            map_texts(to_shingle_lists, "array<bigint>", "data").alias("shingles"),
        )
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    members = stored(members.join(unique_counts, "node", "left").fillna({"own": 0}))
    min_unique_counts = stored(
        members.groupBy("bucket").agg(F.min("own").alias("fewest_own"))
    )
    can_reach_threshold = similarity.is_reached(
        expr("size - own"), expr("size + fewest_own")
    )
    return stored(members.join(min_unique_counts, "bucket").filter(can_reach_threshold))


def _straggler_tiles(members: DataFrame, stored: Materializer) -> DataFrame:
    """Build tiles pairing each node outside its bucket's heaviest component with all other members.

    These stragglers fill the bucket's first ``loose`` blocks; the heaviest component fills the rest.
    """
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    unresolved_buckets = (
        component_loads.groupBy("bucket")
        .agg(
            count("*").alias("components"),
            max_by("component", struct("load", "component")).alias("heaviest"),
            ceil(F.max("load")).alias("settled"),
            ceil(F.sum("load") - F.max("load")).alias("loose"),
        )
        .filter("components > 1")
    )
    is_straggler = col("component") != col("heaviest")
    straggler_blocks = col("loose")
    block = when(is_straggler, _block_id(straggler_blocks)).otherwise(
        straggler_blocks + _block_id("settled")
    )
    paired_blocks = when(is_straggler, straggler_blocks + col("settled")).otherwise(
        straggler_blocks
    )
    return (
        members.join(stored(unresolved_buckets), "bucket")
        .withColumns(
            {"block": block, "partner": explode(sequence(lit(0), paired_blocks - 1))}
        )
        .withColumn("tile", xxhash64("bucket", sort_array(array("block", "partner"))))
        .select("tile", "node", "component")
    )


def _find_duplicate_components(
    docs: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
    stored: Materializer,
) -> DataFrame:
    """Return the connected components of the similarity graph over deduplicated ``signatures``."""
    members = _build_lsh_buckets(signatures, block_nodes, stored)
    candidates = stored(signatures.drop("bands").join(members, "node", "left_semi"))
    with_text = join_doc_results(docs, candidates, "inner").withColumn(
        "data", utf8_bytes("row.text")
    )
    texts = stored(with_text.drop("doc", "row").dropDuplicates(["node"]))

    def find_edges(tiles: DataFrame) -> DataFrame:
        return stored(
            _verify_candidate_edges(
                _find_candidate_clusters(tiles, texts, similarity), texts, similarity
            )
        )

    block_counts = members.groupBy("bucket").agg(ceil(F.sum("load")).alias("blocks"))
    split_buckets = stored(block_counts.filter("blocks > 1"))
    edges = find_edges(
        _build_block_tiles(
            members.join(split_buckets, "bucket", "left").fillna({"blocks": 1})
        )
    )
    components = connected_components(edges)
    if split_buckets.isEmpty():
        return components
    split_members = stored(
        _with_components(members.join(split_buckets, "bucket", "left_semi"), components)
    )
    linkable_members = _prune_unlinkable_members(
        split_members, texts, similarity, stored
    )
    extra_edges = find_edges(_straggler_tiles(linkable_members, stored))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``doc`` for each input row.

    The full ``text`` is tokenized on ASCII whitespace with A-Z lowercased; a text shorter than the
    shingle size becomes a single shingle. ``component_id`` is the smallest ID in the connected
    component, and ``kept`` marks that document. The similarity threshold is inclusive.

    A text that is null or has no words matches nothing. Duplicate rows are all returned, with the
    same result. A row with a null ID is matched like any other, but is kept only if every ID in its
    group is null. No other columns are read or returned. Empty input gives empty output.
    """
    spark = docs.sparkSession
    similarity = similarity or SimilarityConfig()
    prepare_workers(spark)
    with working_tables(spark, "near-duplicates") as stored:
        signature = map_texts(
            partial(_compute_signatures, similarity), _SIGNATURE
        ).alias("signature")
        node_id = monotonically_increasing_id().alias("node")
        signatures = stored(
            docs.select(document_key(), signature).select("doc", node_id, "signature.*")
        )

        representatives = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("node"))
        )
        representatives = stored(representatives)
        distinct_signatures = stored(
            signatures.drop("digest").join(representatives.select("node"), "node")
        )
        components = _find_duplicate_components(
            docs, distinct_signatures, similarity, block_nodes, stored
        )

        doc_nodes = signatures.join(
            representatives.toDF("digest", "first"), "digest", "left"
        )
        doc_nodes = doc_nodes.selectExpr(
            "doc", "n_shingles", "coalesce(first, node) AS node"
        )
        doc_nodes = stored(_with_components(doc_nodes, components))
        component_ids = stored(
            doc_nodes.groupBy("component").agg(
                F.min("doc.doc_id").alias("component_id")
            )
        )
        groups = doc_nodes.join(component_ids, "component").selectExpr(
            "doc.doc_id",
            "n_shingles",
            "component_id",
            "doc.doc_id <=> component_id AS kept",
            "doc",
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` keeps, with all columns."""
    return exclude_docs(
        docs, find_near_duplicate_groups(docs, similarity).filter("NOT kept")
    )
