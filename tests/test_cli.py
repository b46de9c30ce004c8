"""End-to-end CLI tests, from landing files to reports."""

from __future__ import annotations

import json

import pytest

from rosterlake.cli import main
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.tables import get_table_path
from tests.support import to_multiset, day, entry, write_tables


def test_each_stage_runs_as_separate_command(spark, tmp_path, root, capsys):
    landing_dir = tmp_path / "landing"
    (landing_dir / "41").mkdir(parents=True)
    document = {"list": [entry(7, "Zed", "Epic", "Tank", powers=[(1, "Dash")])]}
    (landing_dir / "41" / "1.json").write_text(json.dumps(document, indent=2))

    assert main(["init", root]) == 0
    assert main(["extract", root, "--landing", str(landing_dir)]) == 0
    assert main(["load", root]) == 0
    assert (
        main(
            [
                "report",
                root,
                str(tmp_path / "reports"),
                "--now",
                "2024-07-01T02:00+02:00",
            ]
        )
        == 0
    )
    assert "2024-07-01 00:00:00" in capsys.readouterr().out

    output_path = str(tmp_path / "answer")
    sql = "SELECT name, powers FROM powers_per_entity"
    assert main(["publish", root, "--sql", sql, "--output", output_path]) == 0
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        [("Zed", "Dash")]
    )


def test_load_fails_with_message_when_archive_is_empty(lake, root, caplog):
    assert main(["load", root]) == 1
    assert "run an extraction first" in caplog.text


def test_query_runs_by_name(spark, sample_dir, capsys):
    assert main(["query", "full_kit_counts", sample_dir]) == 0
    assert "full_both" in capsys.readouterr().out


def test_query_accepts_parameters_as_options(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "answer")
    assert (
        main(["query", "top_entities", sample_dir, "--k", "3", "--output", output_path])
        == 0
    )
    assert to_multiset(spark.read.parquet(output_path).select("rank")) == to_multiset(
        [(1,), (2,), (3,)]
    )


def test_merge_and_remove_apply_to_adopted_tables(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        silver_entity=[(1, "Ada")],
        silver_power=[(10, 1, "Dash")],
        staged_entity=[(1, day(1), 2, "Zed")],
        staged_gadget=[(1, day(1), 20, 2, "Hook")],
        entity_removals=[(1, 1, day(2))],
    )
    assert main(["adopt", root, data_dir]) == 0
    assert main(["merge", root, data_dir]) == 0
    assert main(["remove", root, get_table_path(data_dir, "entity_removals")]) == 0
    remaining_df = Lakehouse.open(spark, root).catalogue().stacked()
    assert to_multiset(remaining_df.select("kind", "name")) == to_multiset(
        [("entity", "Zed"), ("gadget", "Hook")]
    )


def test_check_reports_violations_in_adopted_tables(spark, tmp_path, root):
    data_dir = write_tables(tmp_path, silver_power=[(10, 1, "Dash")])
    output_path = str(tmp_path / "answer")
    assert main(["adopt", root, data_dir]) == 0
    assert main(["check", root, "--output", output_path]) == 0
    violations_df = spark.read.parquet(output_path).filter("violations > 0")
    assert to_multiset(violations_df) == to_multiset(
        [("power", "entity_id", "foreign_key", 1)]
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["publish", "--sql", "SELECT nickname FROM entity"], "nickname"),
        (["extract", "--landing", "no-such-folder"], "no-such-folder"),
        (["adopt", "no-such-folder"], "bronze_pages"),
    ],
)
def test_invalid_arguments_fail_with_message(lake, root, caplog, arguments, message):
    assert main([arguments[0], root, *arguments[1:]]) == 1
    assert message in caplog.text
    assert Lakehouse.open(lake.spark, root).silver.root == lake.silver.root
