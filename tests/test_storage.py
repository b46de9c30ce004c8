"""Tests for commits, appends, resets, scratch space and landing files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from rosterlake.model import (
    BIGINT,
    ENTITY_SCHEMA,
    PAGE_SCHEMA,
    RESPONSE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from rosterlake.sources.formats import Table
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.landing import (
    to_arrow_uri,
    read_landed_responses,
    read_landing,
    write_landing,
)
from rosterlake.sources.scratch import CHECKPOINT_DIR_KEY, create_scratch_folder
from rosterlake.sources.store import TableStore
from tests.support import to_multiset, day, make_df, make_snapshot_rows

TEST_TABLES = {"left": Table(schema(id=BIGINT)), "right": Table(schema(id=BIGINT))}


def _read_files(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def _inject_failure(df):
    return df.filter(raise_error(lit("disk full")).isNull())


def test_commit_replaces_appends_and_keeps_old_versions_readable(spark, root):
    store = TableStore(spark, root, TEST_TABLES)
    first_version = store.commit(
        store.current(), replace={"left": spark.range(2), "right": spark.range(2)}
    )
    store.commit(
        first_version,
        replace={"left": spark.range(5, 6)},
        append={"right": spark.range(5, 6)},
    )

    latest_version = TableStore(spark, root, TEST_TABLES).current()
    assert to_multiset(latest_version.read("left")) == to_multiset([(5,)])
    assert to_multiset(latest_version.read("right")) == to_multiset([(0,), (1,), (5,)])
    assert to_multiset(
        latest_version.written_since(first_version, "right")
    ) == to_multiset([(5,)])
    assert to_multiset(first_version.read("left")) == to_multiset([(0,), (1,)])


def test_prepared_rows_are_visible_only_to_writer_until_commit(spark, root):
    store = TableStore(spark, root, TEST_TABLES)
    pending_version = store.prepare(store.current(), append={"left": spark.range(2)})
    assert store.current().read("left").isEmpty()

    store.commit(
        pending_version,
        replace={"right": pending_version.read("left").selectExpr("id + 5 AS id")},
    )
    assert to_multiset(store.current().read("left")) == to_multiset([(0,), (1,)])
    assert to_multiset(store.current().read("right")) == to_multiset([(5,), (6,)])


def test_failed_write_leaves_tables_unchanged(spark, root):
    store = TableStore(spark, root, TEST_TABLES)
    changes = {"left": spark.range(3), "right": _inject_failure(spark.range(1))}
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(store.current(), append=changes)
    assert store.current().read("left").isEmpty()


def test_conflicting_commit_is_rejected(spark, root):
    store = TableStore(spark, root, TEST_TABLES)
    base_version = store.current()
    store.commit(base_version, append={"left": spark.range(1)})
    with pytest.raises(FileExistsError):
        store.commit(base_version, append={"left": spark.range(7, 8)})
    assert to_multiset(store.current().read("left")) == to_multiset([(0,)])


def test_compaction_preserves_rows_and_reduces_folder_count(spark, root):
    store = TableStore(spark, root, TEST_TABLES)
    version = store.current()
    for i in range(5):
        version = store.commit(version, append={"left": spark.range(i, i + 1)})
        version = store.compact(version, fan_in=2)
    assert to_multiset(store.current().read("left")) == to_multiset(spark.range(5))
    assert len(version.paths("left")) == 2
    assert all(
        store.is_own_folder(folder.name) for folder in Path(root, "left").iterdir()
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_values_round_trip_in_every_format(spark, root, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    texts += ["#", "null", "é🌀", "\t", "x" * 40_000]
    table_schema = schema(text=STRING, number=BIGINT, time=TIMESTAMP)
    rows = [
        (text, -(2**63), datetime(2024, 3, 10, 2, 30, 1, 123_456)) for text in texts
    ]
    store = TableStore(spark, root, {"values": Table(table_schema, file_format)})
    version = store.commit(
        store.current(), replace={"values": make_df(spark, table_schema, rows)}
    )
    assert to_multiset(version.read("values")) == to_multiset(rows)


def test_append_is_atomic(spark, lake):
    pages_df = make_df(spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), [], []))
    with pytest.raises(PySparkException, match="disk full"):
        lake.bronze.append(pages_df.union(_inject_failure(pages_df.repartition(1))))
    assert lake.bronze.read().isEmpty()

    base_paths = lake.bronze.paths()
    lake.bronze.append(pages_df, after=base_paths)
    with pytest.raises(FileExistsError):
        lake.bronze.append(pages_df, after=base_paths)
    assert to_multiset(lake.bronze.read()) == to_multiset(pages_df)


def test_reset_empties_tables_without_deleting_files(spark, lake, root):
    lake.silver.commit(
        lake.silver.current(),
        append={"entity": make_df(spark, ENTITY_SCHEMA, [(1, "Ada")])},
    )
    files_before = _read_files(root)
    Lakehouse.initialise(spark, root, reset=True)
    assert Lakehouse.open(spark, root).catalogue().stacked().isEmpty()
    assert files_before.items() <= _read_files(root).items()


def test_opening_uninitialised_root_raises(spark, root):
    with pytest.raises(FileNotFoundError, match="initialise"):
        Lakehouse.open(spark, root)


def test_scratch_folder_is_created_under_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_DIR_KEY: str(tmp_path)}.get)
    assert create_scratch_folder(spark, "trial").startswith(f"file:{tmp_path}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "trial"
        )


def test_landing_files_round_trip_byte_for_byte(spark, tmp_path):
    landing_dir = str(tmp_path / "landing zone")
    # Synthetic response bodies that a naive reader would trim, split or re-encode.
    bodies = {
        -1: "\ufeff{}",
        2: " \r\n{\n}\r",
        3: "\n",
        4: "<p>🌀\x00</p>",
        5: "",
        6: None,
    }
    rows = [
        (response_id, response_id % 2 - 1, "a", day(1), 500, body)
        for response_id, body in bodies.items()
    ]
    assert write_landing(make_df(spark, RESPONSE_SCHEMA, rows * 2), landing_dir) == 4
    assert Path(landing_dir, "-1", "2.json").read_bytes() == bodies[2].encode()
    assert to_multiset(
        read_landing(spark, landing_dir).select("response_id", "run_id", "payload")
    ) == to_multiset(
        (response_id, run_id, body) for response_id, run_id, *_, body in rows if body
    )


def test_arrow_uri_matches_session_filesystem_config(spark):
    assert to_arrow_uri(spark, "hdfs://node:8020/a b") == "hdfs://node:8020/a%20b"
    assert to_arrow_uri(spark, "s3a://bucket/in") == "s3://bucket/in"
    # Dummy endpoint; no connection is made.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.s3a.endpoint", "http://store.example")
    try:
        uri = to_arrow_uri(spark, "s3a://bucket/in")
    finally:
        hadoop_conf.unset("fs.s3a.endpoint")
    assert uri == "s3://bucket/in?scheme=http&endpoint_override=store.example"


def test_invalid_landing_file_name_raises(spark, tmp_path):
    (tmp_path / "notes.json").write_text("{}")
    with pytest.raises(PySparkException, match="notes.json"):
        read_landed_responses(spark, str(tmp_path), "catalog").collect()
