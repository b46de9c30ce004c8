"""Tests for the report export, the catalogue export and the end-to-end pipeline."""

from __future__ import annotations

import json

import pytest

from rosterlake.model import ENTITY_SCHEMA, ABILITY_KINDS, PAGE_SCHEMA, RESPONSE_SCHEMA
from rosterlake.operators import balance, reports, views
from rosterlake.plans.exporting import (
    REPORT_FORMATS,
    export_catalogue,
    export_reports,
    build_report_datasets,
)
from rosterlake.plans.medallion import run_all
from rosterlake.queries import jobs
from rosterlake.queries.workspace import create_lakehouse_in_place
from rosterlake.session import create_isolated_session
from rosterlake.sources.exports import SUPERSEDED_FOLDER
from rosterlake.sources.scratch import materialize
from rosterlake.sources.tables import read_silver
from tests import row_model
from tests.support import (
    to_multiset,
    catalogue,
    day,
    entry,
    make_df,
    make_snapshot_rows,
    read_table_rows,
)


def test_formats_match_and_reexport_supersedes_previous_export(
    spark, awkward_dir, lake, tmp_path
):
    output_dir = tmp_path / "out"
    isolated_spark = create_isolated_session(spark)
    export = export_reports(
        create_lakehouse_in_place(isolated_spark, awkward_dir), str(output_dir), day(1)
    )
    expected_points = to_multiset(
        reports.ability_points(views.compute_kit_sizes(read_silver(spark, awkward_dir)))
    )
    assert all(
        to_multiset(export.read(f"ability_points/{name}")) == expected_points
        for name in REPORT_FORMATS
    )

    (output_dir / "ability_points" / "notes.txt").write_text("mine")
    lake.silver.commit(
        lake.silver.current(),
        append={"entity": make_df(spark, ENTITY_SCHEMA, [(1, "Ada")])},
    )
    export_reports(lake, str(output_dir), day(2), formats=["parquet"])
    assert to_multiset(
        spark.read.parquet(f"{output_dir}/ability_points/parquet")
    ) == to_multiset([("Ada", 0, 0, 0)])
    assert sorted(path.name for path in output_dir.glob("ability_points/*")) == [
        "notes.txt",
        "parquet",
    ]
    assert not list(output_dir.glob("abilities_pivot/*"))
    assert (
        to_multiset(
            spark.read.parquet(
                f"{output_dir}/{SUPERSEDED_FOLDER}/*/ability_points/parquet"
            )
        )
        == expected_points
    )


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_chart_datasets_read_preaggregated_groups_and_match_kit_totals(spark, copies):
    entities = [
        (1, "Ada", "Rare", "Tank"),
        (2, "Bo", "rare ", "TANK"),
        (3, "", "Rare", "Tank"),
        (4, None, None, ""),
        (None, "Cy", "Epic", None),
    ]
    silver = catalogue(
        spark, entities * copies, [(1, 1), (2, 1), (3, 9), (4, None)], [(1, 2)]
    )
    kits_df = materialize(views.compute_kit_sizes(silver), "kits")
    groups_df = materialize(reports.aggregate_kit_groups(kits_df), "groups")
    summary_df = views.dashboard_summary(silver, make_df(spark, PAGE_SCHEMA, []))
    datasets = build_report_datasets(kits_df, groups_df, summary_df, day(1))
    expected_datasets = {
        "category_share": reports.category_share(kits_df),
        "tier_colours": reports.count_tiers_with_tags(kits_df),
        "ability_count_histograms": reports.ability_count_histograms(kits_df),
        "abilities_pivot": balance.build_heatmap_cells(
            balance.compute_average_abilities(kits_df)
        ),
    }
    for name, expected_df in expected_datasets.items():
        assert datasets[name].inputFiles() == groups_df.inputFiles()
        assert to_multiset(datasets[name]) == to_multiset(expected_df)


def test_export_does_not_replace_directory_it_did_not_create(spark, tmp_path):
    (tmp_path / "documents").mkdir()
    with pytest.raises(FileExistsError, match="not made by an export"):
        export_catalogue(catalogue(spark), str(tmp_path))


@pytest.mark.parametrize("run_length", [1, 2, 100])
def test_catalogue_export_splits_kits_into_chunks(
    spark, awkward_dir, as_if_large, run_length
):
    abilities = {
        kind: sorted(read_table_rows(awkward_dir, f"silver_{kind}"))
        for kind in ABILITY_KINDS
    }
    expected = []
    for entity_id, *values, _, _ in read_table_rows(awkward_dir, "silver_entity"):
        ids_by_kind = [
            [str(row[0]) for row in abilities[kind] if row[1] == entity_id]
            for kind in ABILITY_KINDS
        ]
        for chunk_index, start in enumerate(
            range(0, max(1, *map(len, ids_by_kind)), run_length)
        ):
            chunks = (",".join(ids[start : start + run_length]) for ids in ids_by_kind)
            expected.append((entity_id, chunk_index, *values, *chunks))

    entries = jobs.catalogue_export(spark, awkward_dir, run_length).collect()
    assert to_multiset(row[:-1] for row in entries) == to_multiset(expected)
    for row in entries:
        exported_entry = json.loads(row.entry_json)
        assert ("rarity" in exported_entry) == (row.tier is not None)
        assert ("class" in exported_entry) == (row.category is not None)
        assert (
            ",".join(str(power["id"]) for power in exported_entry["starPowers"])
            == row.power_ids
        )


def test_catalogue_export_round_trips(spark, awkward_dir, root):
    silver = read_silver(spark, awkward_dir)
    export_catalogue(catalogue(spark, entities=[(999, "Replaced")]), root)
    export_catalogue(silver, root, run_length=2)
    documents = [
        row.value for row in spark.read.text(root, recursiveFileLookup=True).collect()
    ]

    silver_rows = silver.stacked().collect()
    owner_ids = {None, *(row.id for row in silver_rows if row.kind == "entity")}
    loaded_rows = row_model.load_snapshots_sequentially(
        make_snapshot_rows(1, day(1), *documents)
    )
    non_orphan_rows = (row for row in silver_rows if row.entity_id in owner_ids)
    assert to_multiset(row[:-2] for row in loaded_rows) == to_multiset(
        row[:-2] for row in non_orphan_rows
    )


def test_pipeline_reports_unchanged_silver_when_snapshot_is_rejected(
    spark, lake, tmp_path
):
    lake.bronze.append(
        make_df(
            spark, PAGE_SCHEMA, make_snapshot_rows(1, day(1), [entry(1, powers=[(7,)])])
        )
    )
    reports_dir = str(tmp_path / "reports")
    resumed_summary = run_all(lake, None, reports_dir, day(2)).first()
    assert tuple(resumed_summary) == (
        1,
        1,
        0,
        0,
        0,
        day(1),
        "1.00",
        "0.00",
        "2024-03-02 00:00:00",
    )

    body = json.dumps({"list": [entry(2), entry(None)]})
    responses_df = make_df(spark, RESPONSE_SCHEMA, [(1, 1, "a", day(3), 200, body)])
    rejected_summary_df = run_all(lake, responses_df, reports_dir, day(4))
    assert tuple(rejected_summary_df.first()) == (
        1,
        1,
        0,
        0,
        0,
        day(3),
        "1.00",
        "0.00",
        "2024-03-04 00:00:00",
    )
