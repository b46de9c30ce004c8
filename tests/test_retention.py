"""Tests for which paths a purge deletes, reports without deleting, or ignores."""

from __future__ import annotations

import shutil
from datetime import timedelta

from rosterlake.model import ENTITY_SCHEMA, PAGE_SCHEMA
from rosterlake.plans.retention import purge
from rosterlake.queries import jobs_sql, upkeep
from rosterlake.queries.workspace import create_lakehouse_in_place
from rosterlake.sources.lakehouse import Lakehouse
from tests.support import (
    to_multiset,
    day,
    make_df,
    local_path,
    run_sql,
    make_snapshot_rows,
    read_table_rows,
    write_tables,
)

NO_GRACE_PERIOD = timedelta(0)


def test_purge_retains_only_current_rows_after_each_phase(spark, sample_dir):
    results = {
        row[:2]: row for row in upkeep.storage_purge(spark, sample_dir).collect()
    }
    loaded_rows = run_sql(sample_dir, jobs_sql.SILVER_LOAD)[1]
    removed_ids = {
        request[1] for request in read_table_rows(sample_dir, "entity_removals")
    }
    remaining_rows = [
        row
        for row in loaded_rows
        if row[1 if row[0] == "entity" else 2] not in removed_ids
    ]
    pages = [("bronze",)] * len(read_table_rows(sample_dir, "bronze_pages"))
    rows_by_phase = {
        "loaded": pages + loaded_rows,
        "deleted": pages + remaining_rows,
        "repeated": pages + remaining_rows,
    }

    assert len(results) == 16
    for (phase, table), row in results.items():
        expected_count = sum(
            expected_row[0] == table for expected_row in rows_by_phase.get(phase, [])
        )
        assert row.visible_rows == row.stored_rows == expected_count
        is_replaced = {
            "loaded": table == "entity",
            "deleted": table != "bronze",
            "reset": True,
        }
        assert (row.freed_bytes > 0) == is_replaced.get(phase, False)


def test_purge_preserves_inputs_unowned_folders_and_data_within_grace_period(
    spark, tmp_path, root
):
    lake = create_lakehouse_in_place(
        spark, write_tables(tmp_path, silver_entity=[(1, "Ada")]), root
    )
    lake.bronze.append(make_df(spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), [])))
    changes = {"entity": make_df(spark, ENTITY_SCHEMA, [(2, "Zed")])}
    old_version = lake.silver.commit(lake.silver.current(), replace=changes)
    uncommitted_version = lake.silver.prepare(
        lake.silver.commit(old_version, replace=changes), replace=changes
    )
    replaced_dir, uncommitted_dir = (
        local_path(version.paths("entity")[0])
        for version in (old_version, uncommitted_version)
    )
    other_run_dir = shutil.copytree(
        replaced_dir, replaced_dir.with_name(f"folder=000002-{'0' * 12}-0")
    )
    backup_dir = shutil.copytree(replaced_dir, replaced_dir.with_name("backup"))
    assert purge(spark, root, timedelta(hours=1)) == []

    removed_by_path = {
        local_path(result.path): result.removed
        for result in purge(spark, root, NO_GRACE_PERIOD)
    }
    assert removed_by_path == {
        replaced_dir: True,
        uncommitted_dir: True,
        other_run_dir: False,
    }
    assert not replaced_dir.exists() and not uncommitted_dir.exists()
    assert to_multiset(lake.catalogue().entity.select("name")) == to_multiset(
        [("Zed",)]
    )

    Lakehouse.initialise(spark, root, reset=True)
    assert (
        purge(spark, root, timedelta(hours=1)) == [] and lake.bronze.read().count() == 1
    )
    assert sum(result.removed for result in purge(spark, root, NO_GRACE_PERIOD)) == 2
    assert other_run_dir.exists() and backup_dir.exists()
    assert len(read_table_rows(str(tmp_path), "silver_entity")) == 1
