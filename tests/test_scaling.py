"""Tests for the query plan properties needed to handle large and skewed inputs."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import now, spark_partition_id

from rosterlake.model import BIGINT, PAGE_SCHEMA, STAGE_ORDER, schema
from rosterlake.operators.joins import (
    SkewAwareLookup,
    fits_broadcast,
    prefilter_by_keys,
)
from rosterlake.operators.merge import get_new_abilities, remove_entities
from rosterlake.operators.ordering import with_group_row_index, with_global_row_numbers
from rosterlake.operators.snapshots import parse_entries_with_checks
from rosterlake.operators.spreading import repartition_if_needed
from rosterlake.operators.views import name_chunks_sql
from rosterlake.plans.loading import filter_accepted_entries, build_load_log
from rosterlake.queries import archive, gold, history, reports, staging
from rosterlake.session import session_settings
from rosterlake.sources.scratch import materialize
from rosterlake.sources.tables import read_silver, read_staged, read_table
from tests.support import (
    to_multiset,
    day,
    entry,
    make_df,
    get_physical_plan,
    make_snapshot_rows,
)


def get_largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 3000 END"
    return spark.range(30_000, numPartitions=8).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 4000, 2).selectExpr(
        "int(id) AS key", "string(id) AS value"
    )
    assert to_multiset(
        SkewAwareLookup(lookup_df, ["key"]).join(skewed, how)
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_large_lookup_distributes_hot_key_with_duplicate_rows(
    spark, skewed, as_if_large
):
    joined_df = SkewAwareLookup(spark.range(3000).toDF("key"), ["key"]).join(
        skewed.select("key")
    )
    assert get_largest_partition_fraction(joined_df) < 0.15


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(spark.range(50_000))
        assert not fits_broadcast(spark.range(100_000))
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 2000000) AS text")
        )


def test_prefilter_with_small_batch_does_not_shuffle_stored_rows(spark):
    batch_df = make_df(
        spark, schema(id=BIGINT), [(7,), (7,), (None,), (90_000,), (200_000,)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = prefilter_by_keys(spark.range(100_000), batch_df, ["id"])
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert to_multiset(filtered_df) == to_multiset([(7,), (90_000,)])


def test_prefilter_with_large_batch_uses_key_range_instead_of_broadcast(
    spark, as_if_large
):
    filtered_df = prefilter_by_keys(spark.range(100), spark.range(10, 21, 5), ["id"])
    assert "Broadcast" not in get_physical_plan(filtered_df)
    assert to_multiset(filtered_df) == to_multiset(spark.range(10, 21))


def test_group_row_index_is_computed_in_parallel_for_hot_key(
    spark, skewed, as_if_large
):
    df = skewed.filter("key IS NOT NULL").selectExpr("key", "xxhash64(id) AS id")
    indexed_df = with_group_row_index(df, ["key"], ["id"])
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY id) - 1"
    assert to_multiset(indexed_df) == to_multiset(df.selectExpr("*", window_expr))
    assert get_largest_partition_fraction(indexed_df.filter("key = 0")) < 0.8


def test_global_row_numbers_match_local_sort(spark, as_if_large):
    rng = Random(1)
    rows = [
        (key, rng.choice([2, 2, 2, 0, 7]), rng.randrange(40)) for key in range(3000)
    ]
    numbered_rows = with_global_row_numbers(
        make_df(spark, schema(id=BIGINT, size=BIGINT, tie=BIGINT), rows),
        measures={"largest": "-size", "smallest": "size"},
        ties=["tie", "id"],
    ).collect()
    for name, sign in (("largest", -1), ("smallest", 1)):
        expected = sorted((sign * size, tie, key) for key, size, tie in rows)
        actual = sorted((row[name], row.id) for row in numbered_rows)
        assert actual == [
            (position, row[2]) for position, row in enumerate(expected, 1)
        ]


def test_hot_entity_with_sparse_ids_is_split_into_few_balanced_chunks(
    spark, skewed, as_if_large
):
    abilities_df = skewed.selectExpr(
        "key AS entity_id", "xxhash64(id) AS id", "string(id) AS name"
    )
    chunks_df = spark.sql(
        name_chunks_sql("FROM {rows}", "entity_id", "entity_id, id"), rows=abilities_df
    )
    sizes = [row.size for row in chunks_df.collect() if row.entity_id == 0]
    assert sum(sizes) == 10_000 and 3 <= len(sizes) <= 4 and max(sizes) < 5000


def test_rosters_are_not_joined_or_shuffled_after_aggregation(spark, sample_dir):
    plan = get_physical_plan(gold.entities_by_category(spark, sample_dir))
    assert not re.search("Join|Exchange", plan[: plan.index("partial_listagg(piece")])


def test_descriptions_of_existing_abilities_are_filtered_before_shuffle(
    spark, sample_dir
):
    staged_abilities = {"power": read_staged(spark, sample_dir).power}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_abilities = get_new_abilities(
            read_silver(spark, sample_dir),
            staged_abilities,
            order=STAGE_ORDER,
            load_time=now(),
        )
        plan = get_physical_plan(new_abilities["power"])
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*Filter.*\n)?.*Scan.*description", plan
    )


def test_new_ids_too_large_to_broadcast_use_bitmap_filter(
    spark, sample_dir, as_if_large
):
    stored = read_silver(spark, sample_dir)
    staged = read_staged(spark, sample_dir)
    new_abilities = get_new_abilities(
        stored, {"power": staged.power}, order=STAGE_ORDER, load_time=now()
    )
    assert re.search(r"Filter .*bit_get", get_physical_plan(new_abilities["power"]))


def test_cascade_delete_of_abilities_does_not_rescan_entities(spark, sample_dir):
    stored = read_silver(spark, sample_dir)
    remaining = remove_entities(
        stored, read_table(spark, sample_dir, "entity_removals")
    )
    assert set(stored.entity.inputFiles()).isdisjoint(
        remaining.abilities().inputFiles()
    )


def test_statistics_prune_ability_columns_to_entity_id(spark, sample_dir):
    plan = get_physical_plan(gold.entity_statistics(spark, sample_dir))
    assert plan.count("ReadSchema: struct<entity_id:bigint>") == 2
    assert "Expand" not in plan


def test_repartitions_only_when_scan_would_leave_cores_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(1000 * num_cores, numPartitions=num_cores)
    assert repartition_if_needed(balanced_df, "id") is balanced_df
    for unbalanced_df in (
        balanced_df.filter("id < 1000"),
        spark.range(1000, numPartitions=1),
    ):
        assert to_multiset(repartition_if_needed(unbalanced_df, "id")) == to_multiset(
            unbalanced_df
        )
        assert (
            get_largest_partition_fraction(repartition_if_needed(unbalanced_df, "id"))
            < 2 / num_cores
        )


@pytest.mark.parametrize("further_refusals", [0, 50])
def test_skipped_snapshot_filter_is_pushed_down(spark, further_refusals):
    valid_keys = [(1, day(1)), (1, day(1)), (2, day(2)), (None, day(3)), (3, None)]
    rejected_keys = [(1, day(2)), (2, day(1)), (None, day(1)), (2, None), (4, day(1))]
    rejected_keys += [(10 + i, day(4)) for i in range(further_refusals)]
    pages = [
        page for key in valid_keys for page in make_snapshot_rows(*key, [entry(7)], [])
    ]
    pages += [
        page
        for key in rejected_keys
        for page in make_snapshot_rows(*key, [entry(8), entry(None)])
    ]
    entries_df = materialize(
        parse_entries_with_checks(make_df(spark, PAGE_SCHEMA, pages)), "entries"
    )
    accepted_df = filter_accepted_entries(
        entries_df, build_load_log(entries_df)
    ).select("snapshot_id", "id")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PushedFilters: .*Not\(EqualTo\(snapshot_id",
            get_physical_plan(accepted_df),
        )
    assert to_multiset(accepted_df) == to_multiset([(1, 7), (1, 7), (2, 7)])


def test_latest_snapshot_filter_is_pushed_down(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(archive.bronze_latest(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(snapshot_id", plan)


@pytest.mark.parametrize(
    "query", [reports.top_entities_per_category, reports.group_name_previews]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        archive.payload_parse,
        archive.entity_flatten,
        archive.ability_explode,
        archive.archive_faults,
        archive.snapshot_validation,
        archive.schema_drift,
        history.latest_snapshot_statistics,
        history.snapshot_diff,
        history.entity_history,
        history.tier_mix_trend,
        history.ability_revisions,
        history.source_enrichment,
        staging.silver_reconcile,
    ],
)
def test_payloads_are_scanned_and_parsed_once_in_jvm(spark, sample_dir, query):
    plan_lines = get_physical_plan(query(spark, sample_dir)).splitlines()
    assert sum("FileScan" in line and "payload" in line for line in plan_lines) == 1
    assert sum("misfit" in line for line in plan_lines) == 1
    assert not any(
        re.search("Python|InArrow|Cartesian|NestedLoop", line) for line in plan_lines
    )
