"""Tests for the jobs that write the bronze and silver layers.

All pages and responses, including the corrupt and failed ones, are synthetic.
"""

from __future__ import annotations

import json

import pytest

from rosterlake.model import (
    ENTITY_SCHEMA,
    PAGE_SCHEMA,
    RESPONSE_SCHEMA,
    STAGED_ENTITY_SCHEMA,
)
from rosterlake.operators.snapshots import EmptyArchiveError
from rosterlake.plans import loading, staging
from rosterlake.plans.category_counts import apply_load, open_counts_store
from rosterlake.plans.extraction import extract
from rosterlake.plans.recovery import simulate_load_recovery
from rosterlake.queries.workspace import create_lakehouse_in_place
from rosterlake.sources.tables import read_entities, read_staged, read_table
from tests import row_model
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    day,
    entry,
    make_df,
    local_path,
    make_snapshot_rows,
)

FIRST_SNAPSHOT_ENTRIES = [
    entry(
        1, "Zed", "Common", "Tank", powers=[(11, "P11", "first")], gadgets=[(11, "G11")]
    ),
    entry(2, "ash", "Rare", "Support", powers=[(13, "P13")]),
    entry(3, "Gone"),
    entry(4, "Dee", "Epic", "Support"),
]
SECOND = [
    entry(1, "Zed", "Common", "Tank", powers=[(11, "Renamed"), (14,), (None, "No id")]),
    entry(2, "Ash", "Rare", "Support"),
    entry(4, "Dee"),
    entry(5, "Draft", gadgets=[(23, "g" * 101)]),
    entry("5", "Émi", "Epic", powers=[(13, "Moved")], gadgets=[(23, "Renamed")]),
]
EXPECTED_AFTER_BOTH_SNAPSHOTS = [
    ("entity", 1, None, "Zed", "Common", "Tank", None, day(1), day(1)),
    ("entity", 2, None, "Ash", "Rare", "Support", None, day(1), day(2)),
    ("entity", 3, None, "Gone", None, None, None, day(1), day(1)),
    ("entity", 4, None, "Dee", None, None, None, day(1), day(2)),
    ("entity", 5, None, "Émi", "Epic", None, None, day(2), day(2)),
    ("power", 11, 1, "P11", None, None, "first", day(1), day(1)),
    ("power", 13, 2, "P13", None, None, None, day(1), day(1)),
    ("power", 14, 1, "", None, None, None, day(2), day(2)),
    ("gadget", 11, 1, "G11", None, None, None, day(1), day(1)),
    ("gadget", 23, 5, "g" * 100, None, None, None, day(2), day(2)),
]


def archive(lake, rows):
    lake.bronze.append(make_df(lake.spark, PAGE_SCHEMA, rows))


def silver(lake):
    return to_multiset(lake.catalogue().stacked())


def test_extract_assigns_snapshot_ids_to_valid_runs_and_reports_rejected_runs(
    spark, lake, caplog
):
    responses = [(1, 9, "a", day(1), 200, "{}"), (2, 7, "a", day(2), 200, "{}")]
    responses += [(3, 8, "a", day(3), 200, "{}"), (4, 8, "a", day(3), 503, "{}")]
    runs_df = extract(lake, make_df(spark, RESPONSE_SCHEMA, responses), day(9))
    assert to_multiset(
        runs_df.select("run_id", "snapshot_id", "reject_reason")
    ) == to_multiset([(7, 1, None), (8, None, "http_error"), (9, 2, None)])
    assert to_multiset(lake.bronze.read()) == to_multiset(
        [(1, 2, "a", day(2), "{}", day(9)), (2, 1, "a", day(1), "{}", day(9))]
    )
    assert "Run refused: run_id=8" in caplog.text


def test_every_rejected_run_is_logged_and_stored(spark, lake, caplog):
    responses = [(run_id, run_id, "a", day(1), 500, "{}") for run_id in range(120)]
    extract(lake, make_df(spark, RESPONSE_SCHEMA, responses), day(9))
    rejected_df = lake.journal.current().read("refused_runs")
    assert to_multiset(rejected_df) == to_multiset(
        (run_id, day(1), "http_error", day(9)) for run_id in range(120)
    )
    assert caplog.text.count("Run refused") == 120


def test_extract_and_load_do_not_read_older_bronze_files(spark, lake):
    def extract_run(run_id, entries):
        response = (1, run_id, "a", day(run_id), 200, json.dumps({"list": entries}))
        extract(lake, make_df(spark, RESPONSE_SCHEMA, [response]), day(9))

    extract_run(1, [])
    extract_run(2, [])
    for older_path in lake.bronze.paths()[:-1]:
        for file in local_path(older_path).rglob("*.parquet"):
            file.write_text("deliberately corrupted, to show that it is not opened")
    extract_run(3, FIRST_SNAPSHOT_ENTRIES)
    assert loading.load_latest(lake).report().first().snapshot_id == 3
    assert lake.catalogue().entity.count() == len(FIRST_SNAPSHOT_ENTRIES)


def test_extract_skips_archived_runs_unless_they_have_new_responses(spark, lake):
    responses = [(1, 7, "a", day(1), 200, "{}"), (2, 8, "a", day(2), 200, "{}")]
    extract(lake, make_df(spark, RESPONSE_SCHEMA, responses), day(9))
    assert extract(
        lake, make_df(spark, RESPONSE_SCHEMA, responses * 2), day(10)
    ).isEmpty()

    responses += [(3, 8, "a", day(2), 200, "{}"), (4, 9, "a", day(3), 200, "{}")]
    runs_df = extract(lake, make_df(spark, RESPONSE_SCHEMA, responses), day(11))
    assert to_multiset(runs_df.select("run_id", "snapshot_id")) == to_multiset(
        [(8, 3), (9, 4)]
    )
    assert to_multiset(
        lake.bronze.read().select("snapshot_id", "page_no")
    ) == to_multiset([(1, 1), (2, 2), (3, 2), (3, 3), (4, 4)])


def test_extract_deduplicates_responses_within_but_not_across_runs(spark, lake):
    responses = [
        (page_no, run_id, "a", day(run_id), 200, "{}")
        for run_id in (1, 2)
        for page_no in (0, 1, 1)
    ]
    extract(lake, make_df(spark, RESPONSE_SCHEMA, responses), day(9))
    pages_df = lake.bronze.read().select("snapshot_id", "page_no")
    assert to_multiset(pages_df) == to_multiset([(1, 0), (1, 1), (2, 0), (2, 1)])


def test_load_keeps_latest_entity_and_first_ability_and_is_idempotent(lake):
    for snapshot_id, entries in enumerate([FIRST_SNAPSHOT_ENTRIES, SECOND], 1):
        archive(lake, make_snapshot_rows(snapshot_id, day(snapshot_id), entries))
        report = loading.load_latest(lake).report().first()
    assert silver(lake) == to_multiset(EXPECTED_AFTER_BOTH_SNAPSHOTS)
    assert (report.outcome, report.idless_abilities) == ("loaded", 1)

    skipped_load = loading.load_latest(lake)
    assert skipped_load.after.number == skipped_load.before.number

    lake.silver.commit(skipped_load.after)
    repeated_load = loading.load_latest(lake)
    assert repeated_load.after.number > repeated_load.before.number
    assert silver(lake) == to_multiset(EXPECTED_AFTER_BOTH_SNAPSHOTS)


@pytest.mark.parametrize(
    ("job", "bad_page"),
    [(loading.load_latest, '{"list": 1}'), (loading.mirror_latest, [entry(9, None)])],
)
def test_one_invalid_page_rejects_entire_snapshot(lake, job, bad_page, caplog):
    archive(lake, make_snapshot_rows(1, day(1), FIRST_SNAPSHOT_ENTRIES))
    job(lake)
    rows_before = silver(lake)
    archive(lake, make_snapshot_rows(2, day(2), SECOND, bad_page))
    assert job(lake).report().first().outcome == "refused"
    assert silver(lake) == rows_before
    assert "Snapshot 2 refused" in caplog.text


def test_load_filters_by_source(lake):
    archive(lake, make_snapshot_rows(1, day(1), [entry(1)], source="preview"))
    archive(lake, make_snapshot_rows(2, day(2), [entry(2)]))
    loading.load_latest(lake, source="preview")
    assert to_multiset(lake.catalogue().entity.select("id")) == to_multiset([(1,)])
    with pytest.raises(EmptyArchiveError):
        loading.load_latest(lake, source="publisher")


@pytest.mark.parametrize("seed", [2, 3])
def test_replays_match_row_by_row_reference_load(lake, seed):
    pages = generate_edge_case_tables(seed)["bronze_pages"]
    archive(lake, pages)
    loading.replay_with_quarantine(lake)
    assert silver(lake) == to_multiset(
        row_model.load_snapshots_sequentially(pages, lenient=True)
    )
    loading.replay(lake)
    assert silver(lake) == to_multiset(row_model.load_snapshots_sequentially(pages))
    assert to_multiset(lake.bronze.read()) == to_multiset(pages)


def test_quarantine_records_position_and_reason_and_is_idempotent(lake):
    page = [entry(1, powers=[(5,), (None,)]), entry(2, tier="t" * 51, gadgets=[(6,)])]
    archive(lake, make_snapshot_rows(1, day(1), page, "[]"))
    for _ in range(2):
        quarantine_df = loading.replay_with_quarantine(lake).after.read("quarantine")
    assert to_multiset(
        quarantine_df.drop("snapshot_id", "extraction_date")
    ) == to_multiset(
        [
            (0, 0, "power", 1, "id_not_null"),
            (0, 1, "entity", None, "tier_max_length"),
            (0, 1, "gadget", 0, "invalid_owner"),
            (1, None, "page", None, "corrupt_page"),
        ]
    )
    assert to_multiset(row[:2] for row in silver(lake).elements()) == to_multiset(
        [("entity", 1), ("power", 5)]
    )


def test_uncommitted_files_from_interrupted_load_are_never_visible(spark, lake, root):
    pages = make_snapshot_rows(1, day(1), FIRST_SNAPSHOT_ENTRIES)
    archive(lake, pages)
    rows_by_phase = {
        phase: to_multiset(tables.stacked())
        for phase, tables in simulate_load_recovery(spark, root).items()
    }
    assert not rows_by_phase["before"] and not rows_by_phase["stopped"]
    assert (
        rows_by_phase["resumed"]
        == rows_by_phase["repeated"]
        == to_multiset(row_model.load_snapshots_sequentially(pages))
    )

    attempt_dirs = list(local_path(lake.silver.root.uri).glob("entity/folder=000002-*"))
    assert [spark.read.parquet(str(path)).count() for path in attempt_dirs] == [4, 4]


def test_staged_merges_and_deletes_are_idempotent(spark, awkward_dir, root):
    lake = create_lakehouse_in_place(spark, awkward_dir, root)
    staged = read_staged(spark, awkward_dir)
    first_upsert = staging.upsert_staged_entities(lake, staged.entity, day(20))
    staging.insert_staged_abilities(lake, staged, day(20))
    merged_rows = silver(lake)
    assert {row.fault for row in first_upsert.set_aside.collect()} >= {
        "id_not_null",
        "name_max_length",
    }

    second_upsert = staging.upsert_staged_entities(lake, staged.entity, day(21))
    assert {row.action for row in second_upsert.entities.collect()} == {"unchanged"}
    assert (
        staging.insert_staged_abilities(lake, staged, day(21))
        .filter("inserted")
        .isEmpty()
    )
    assert silver(lake) == merged_rows
    assert to_multiset(lake.silver.current().read("set_aside")) == to_multiset(
        first_upsert.set_aside.distinct()
    )

    removals_df = read_table(spark, awkward_dir, "entity_removals")
    remaining_rows = to_multiset(staging.delete_entities(lake, removals_df).stacked())
    assert remaining_rows < merged_rows
    assert (
        to_multiset(staging.delete_entities(lake, removals_df).stacked())
        == remaining_rows
    )


def test_reapplying_load_leaves_category_counts_unchanged(spark, awkward_dir, root):
    store = open_counts_store(read_entities(spark, awkward_dir), root)
    staged_df = read_table(spark, awkward_dir, "staged_entity")
    first_version = apply_load(store.current(), staged_df)
    second_version = apply_load(first_version, staged_df)
    nonzero_counts = (
        first_version.read("counts")
        .filter("count_after > 0")
        .select("category", "count_after")
        .collect()
    )
    assert to_multiset(second_version.read("counts")) == to_multiset(
        (label, count, 0, 0, 0, count) for label, count in nonzero_counts
    )


def test_category_log_is_compacted_and_takes_precedence_over_late_rows(
    spark, root, monkeypatch
):
    monkeypatch.setattr("rosterlake.plans.category_counts.MAX_LOG_FOLDERS", 3)
    entities_df = make_df(
        spark, ENTITY_SCHEMA, [(1, "Ada", None, "Tank"), (2, "Zed", None, "Tank")]
    )
    version = open_counts_store(entities_df, root).current()
    for stage_id, (day_number, category) in enumerate(
        [(2, "Mender"), (3, "Scout"), (1, "Late")]
    ):
        staged_df = make_df(
            spark,
            STAGED_ENTITY_SCHEMA,
            [(stage_id, day(day_number), 1, "Ada", None, category)],
        )
        version = apply_load(version, staged_df)
    assignments_df = version.read("assignments").select("id", "category")
    assert to_multiset(assignments_df) == to_multiset([(1, "Scout"), (2, "Tank")])
    counts_df = version.read("counts").select("category", "count_after")
    assert to_multiset(counts_df) == to_multiset([("Scout", 1), ("Tank", 1)])
