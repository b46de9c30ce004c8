"""Tests that streaming jobs give the same results regardless of batching and restarts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterlake.model import BIGINT, PAGE_SCHEMA, schema
from rosterlake.queries import streams, streams_sql
from rosterlake.session import session_settings
from rosterlake.sources.formats import Table
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.store import TableStore
from rosterlake.sources.tables import SCHEMAS, read_silver, stream_table, get_table_path
from rosterlake.streaming.incremental import start_job
from rosterlake.streaming.responses import watch_fetch_health
from rosterlake.streaming.silver import follow_archive
from tests.support import (
    make_arrow_table,
    to_multiset,
    day,
    entry,
    make_df,
    run_sql,
    make_snapshot_rows,
    read_table_rows,
)

NUM_BATCHES = 3


def append_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a single Parquet file."""
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("name", "in_stage_order"),
    [
        ("stream_response_landing", False),
        ("stream_fetch_health", False),
        ("stream_category_distribution", False),
        ("stream_new_abilities", True),
        ("stream_orphan_abilities", False),
    ],
)
def test_results_match_reference_sql_across_restarts(
    spark, awkward_dir, tmp_path, name, in_stage_order
):
    data_dir = tmp_path / "data"
    for batch_index in range(NUM_BATCHES):
        for table in SCHEMAS:
            rows = read_table_rows(awkward_dir, table)
            if table.startswith(("staged", "api")):
                rows.sort(key=lambda row: row[0] if in_stage_order else 0)
                start, stop = (
                    len(rows) * n // NUM_BATCHES for n in (batch_index, batch_index + 1)
                )
                append_file(data_dir, table, rows[start:stop] + rows[:5])
            elif batch_index == 0:
                append_file(data_dir, table, rows)
        result_df = getattr(streams, name)(
            spark, str(data_dir), str(tmp_path / "state")
        )
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward_dir, getattr(streams_sql, name.upper()))[1]
    )


@pytest.mark.parametrize(
    "name",
    ["stream_response_landing", "stream_fetch_health", "stream_category_distribution"],
)
def test_small_batch_writes_one_file_per_folder(spark, sample_dir, tmp_path, name):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        getattr(streams, name)(spark, sample_dir, str(tmp_path))
    assert (
        max(Counter(file.parent for file in tmp_path.rglob("*.parquet")).values()) == 1
    )


def test_silver_loads_archive_incrementally_across_restarts(
    spark, awkward_dir, lake, root
):
    lake.silver.commit(
        lake.silver.current(), append=read_silver(spark, awkward_dir).tables()
    )
    pages = read_table_rows(awkward_dir, "bronze_pages")
    for snapshot_ids in ([1, 2], [3, 5, 6, 7, 8], [9, 10]):
        new_pages = [page for page in pages if page[0] in snapshot_ids]
        lake.bronze.append(make_df(spark, PAGE_SCHEMA, new_pages))
        version = follow_archive(Lakehouse.open(spark, root)).finish()

    _, expected = run_sql(awkward_dir, streams_sql.SILVER_STREAM)
    assert to_multiset(lake.catalogue().stacked()) == to_multiset(expected)
    skipped_df = (
        version.read("load_log")
        .filter("outcome != 'loaded'")
        .select("snapshot_id", "outcome")
    )
    assert to_multiset(skipped_df) == to_multiset(
        [(3, "late"), (7, "late"), (8, "refused"), (10, "late")]
    )
    assert follow_archive(lake).finish().number == version.number


def test_uncommitted_snapshot_is_not_loaded(spark, lake):
    uncommitted_df = make_df(
        spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), [entry(1)])
    )
    uncommitted_df.write.parquet((lake.bronze.root / "_draft-unfinished").uri)
    assert follow_archive(lake).finish().read("entity").isEmpty()


def test_snapshot_split_across_files_is_validated_as_a_whole(spark, tmp_path, root):
    def ingest_and_get_silver_ids(pages: list[tuple], is_complete: bool) -> set[int]:
        append_file(tmp_path, "bronze_pages", pages)
        if is_complete:
            Path(get_table_path(str(tmp_path), "bronze_pages"), "_SUCCESS").touch()
        return {
            row.id
            for row in streams.silver_stream(spark, str(tmp_path), root).collect()
        }

    for name in ("silver_entity", "silver_power", "silver_gadget"):
        append_file(tmp_path, name, [])
    # Synthetic snapshot whose second page is deliberately truncated.
    valid_page, corrupt_page = make_snapshot_rows(2, day(2), [entry(2)], '{"list": [')
    assert ingest_and_get_silver_ids(
        make_snapshot_rows(1, day(1), [entry(1)]), is_complete=True
    ) == {1}
    version_before = Lakehouse.open(spark, root).silver.current()
    assert ingest_and_get_silver_ids([valid_page], is_complete=False) == {1}
    assert ingest_and_get_silver_ids([corrupt_page], is_complete=True) == {1}
    version_after = Lakehouse.open(spark, root).silver.current()
    changed_tables = [
        name
        for name in version_after.folders
        if version_after.paths(name) != version_before.paths(name)
    ]
    assert changed_tables == ["load_log"]

    assert ingest_and_get_silver_ids(
        make_snapshot_rows(3, day(3), [entry(3)]), is_complete=True
    ) == {1, 3}
    assert Lakehouse.open(spark, root).bronze.read().count() == 4


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, root, crash_after_commit
):
    append_file(tmp_path, "entity_removals", [(1, 7, day(1))])
    store = TableStore(spark, root, {"seen": Table(schema(entity_id=BIGINT))})
    removals_df = stream_table(spark, str(tmp_path), "entity_removals")

    def commit_batch(base_version, batch_df, progress):
        store.commit(base_version, append={"seen": batch_df}, properties=progress)

    def simulate_crash(base_version, batch_df, progress):
        if crash_after_commit:
            commit_batch(base_version, batch_df, progress)
        raise OSError("machine lost")

    with pytest.raises(StreamingQueryException, match="machine lost"):
        start_job("record", removals_df, store, simulate_crash).finish()
    assert to_multiset(
        start_job("record", removals_df, store, commit_batch).finish().read("seen")
    ) == to_multiset([(7,)])


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, root):
    append_file(tmp_path, "api_responses", [(1, 1, "a", day(9), 200)])
    streams.stream_fetch_health(spark, str(tmp_path), root)

    late_file = Path(get_table_path(str(tmp_path), "api_responses"), "late.parquet")
    pq.write_table(
        make_arrow_table(SCHEMAS["api_responses"], [(2, 1, "a", day(9), 200)]),
        late_file,
    )
    os.utime(late_file, (0, 0))
    assert (
        streams.stream_fetch_health(spark, str(tmp_path), root).first().responses == 2
    )


def test_running_job_updates_table_as_files_arrive(spark, tmp_path, root):
    append_file(tmp_path, "api_responses", [(1, 1, "a", day(9), 200, "{}")])
    responses_df = stream_table(
        spark, str(tmp_path), "api_responses", files_per_batch=1
    )
    job = watch_fetch_health(responses_df, root, every="100 milliseconds")
    try:
        job.query.processAllAvailable()
        assert to_multiset(job.store.current().read("hourly")) == to_multiset(
            [("a", day(9), 1, 0, 0, 0, 0.0)]
        )
        append_file(
            tmp_path, "api_responses", [(2, 1, "a", day(9), 503), (3, 1, "a", day(1))]
        )
        job.query.processAllAvailable()
        assert to_multiset(job.store.current().read("hourly")) == to_multiset(
            [("a", day(9), 2, 0, 0, 1, 0.5), ("a", day(1), 1, 1, 0, 0, 1.0)]
        )
    finally:
        job.query.stop()
