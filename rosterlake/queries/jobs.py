"""Batch jobs, from layer setup to report export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from rosterlake.functions.times import timestamp_literal
from rosterlake.model import union_tagged
from rosterlake.operators.nesting import MAX_ABILITIES_PER_ENTRY, parse_exported_entries
from rosterlake.operators.snapshots import get_latest_snapshot
from rosterlake.operators.totals import compute_control_totals
from rosterlake.plans import loading
from rosterlake.plans.exporting import export_catalogue, export_reports
from rosterlake.plans.extraction import extract
from rosterlake.plans.medallion import run_all
from rosterlake.plans.publishing import publish_gold
from rosterlake.plans.recovery import simulate_load_recovery
from rosterlake.plans.setup import set_up_layers
from rosterlake.queries.workspace import (
    RUN_TIME,
    create_lakehouse_in_place,
    create_lakehouse_from_copy,
)
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.tables import read_silver, read_table

# Column summed as the control total for each view and report dataset.
VIEW_MEASURES = {
    "entities_by_category": "entity_count",
    "entities_by_tier": "entity_count",
    "gadgets_per_entity": "gadget_count",
    "powers_per_entity": "power_count",
    "entity_statistics": "total_abilities",
    "dashboard_summary": "total_entities",
    "category_distribution": "count",
    "tier_distribution": "count",
}
DATASET_MEASURES = {
    "category_share": "entity_count",
    "tier_colours": "entity_count",
    "top_entities": "total_abilities",
    "ability_count_histograms": "entity_count",
    "ability_points": "total_abilities",
    "abilities_pivot": "avg_abilities",
    "summary_report": "total_entities",
}


def layers_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new lakehouse and return each table's row count and schema per lifecycle phase.

    The phases are ``created``, ``filled`` (inputs loaded), ``kept`` (setup rerun) and ``reset``.
    """
    root = create_scratch_folder(spark, "layers")
    phases = {"created": set_up_layers(spark, root).describe()}
    phases["filled"] = create_lakehouse_from_copy(spark, data_dir, root).describe()
    phases["kept"] = set_up_layers(spark, root).describe()
    phases["reset"] = set_up_layers(spark, root, reset=True).describe()
    return union_tagged("phase", phases)


def bronze_extract(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Ingest valid runs into bronze and return all pages, with payloads replaced by MD5 hashes.

    Each run with no failed responses becomes one snapshot, with the next snapshot id and the
    timestamp of its last response. Rejected runs are logged and stored in ``refused_runs``.
    """
    lake = create_lakehouse_in_place(spark, data_dir)
    extract(lake, read_table(spark, data_dir, "api_responses"), now)
    return lake.bronze.read().withColumn("payload_md5", md5("payload")).drop("payload")


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically merge the latest snapshot into silver and return the three silver tables.

    Entities are upserted from their last entry, and abilities are insert-only. Any corrupt page or
    invalid entry leaves silver unchanged. The tables are returned as a union, with one row per
    ``kind`` and ``id``.
    """
    lake = create_lakehouse_in_place(spark, data_dir)
    loading.load_latest(lake)
    return lake.catalogue().stacked()


def silver_mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync silver to exactly match the latest snapshot and return the three silver tables.

    Unlike a regular load, this also updates abilities and deletes rows missing from the snapshot.
    Retained rows keep their ``created_at``.
    """
    lake = create_lakehouse_in_place(spark, data_dir)
    loading.mirror_latest(lake)
    return lake.catalogue().stacked()


def silver_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all loadable bronze snapshots and return the three silver tables.

    The result, including audit timestamps, is equivalent to loading the snapshots sequentially into
    empty tables.
    """
    lake = create_lakehouse_in_place(spark, data_dir)
    loading.replay(lake)
    return lake.catalogue().stacked()


def silver_replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze, quarantining invalid records, and return the three silver tables.

    Corrupt pages, invalid entries and abilities with a null id are written to the ``quarantine``
    table with their source position and rejection reason. The rest of the snapshot is still loaded.
    """
    lake = create_lakehouse_in_place(spark, data_dir)
    loading.replay_with_quarantine(lake)
    return lake.catalogue().stacked()


def silver_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a load, counting the rows visible to readers and those it ``touched``.

    Returns one row per phase and table. If commits are atomic and idempotent, ``stopped`` equals
    ``before``, and both ``resumed`` and ``repeated`` match an uninterrupted load.
    """
    root = create_scratch_folder(spark, "layers")
    snapshot = get_latest_snapshot(
        create_lakehouse_in_place(spark, data_dir, root).bronze.read()
    )
    touched_flag = (
        col("updated_at") == timestamp_literal(snapshot.extraction_date)
    ).cast("bigint")
    tables = {
        (phase, kind): df.select(touched_flag)
        for phase, catalogue in simulate_load_recovery(spark, root).items()
        for kind, df in catalogue.tables().items()
    }
    return compute_control_totals(["phase", "kind"], tables).withColumnRenamed(
        "total", "touched"
    )


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and republish the gold views, then query each by name for its control totals.

    Returns one row per view, with ``row_count`` and the ``total`` of its ``VIEW_MEASURES`` column.
    """
    lake = create_lakehouse_in_place(spark, data_dir)
    publish_gold(lake)
    publish_gold(lake).verify()
    control_total_queries = (
        f"SELECT '{view}' AS view_name, count(*) AS row_count,"
        f" coalesce(sum({column}), 0) AS total FROM {view}"
        for view, column in VIEW_MEASURES.items()
    )
    return spark.sql(" UNION ALL ".join(control_total_queries))


def report_export(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Export the report datasets in every format and return control totals for the output files.

    There is one row per dataset and format, with the ``total`` of its ``DATASET_MEASURES`` column.
    ``written`` is false for empty datasets.
    """
    export = export_reports(
        create_lakehouse_in_place(spark, data_dir),
        create_scratch_folder(spark, "reports"),
        now,
    )
    measures = {}
    for table in export.tables:
        dataset, file_format = table.split("/")
        measure_expr = f"CAST({DATASET_MEASURES[dataset]} AS decimal(24, 4))"
        measures[dataset, file_format] = export.read(table).selectExpr(measure_expr)
    return compute_control_totals(["dataset", "file_format"], measures).selectExpr(
        "dataset",
        "file_format",
        "row_count > 0 AS written",
        "row_count",
        "double(total) AS total",
    )


def medallion_run(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the extract, load, gold and report stages in order and return the summary report.

    Each stage reads the persisted output of the previous one. If the load is rejected, the report
    reflects the unchanged silver tables.
    """
    responses = read_table(spark, data_dir, "api_responses")
    return run_all(
        create_lakehouse_in_place(spark, data_dir),
        responses,
        create_scratch_folder(spark, "reports"),
        now,
    )


def catalogue_export(
    spark: SparkSession, data_dir: str, run_length: int = MAX_ABILITIES_PER_ENTRY
) -> DataFrame:
    """Export silver as JSON in the source schema and return the entries read back from the files.

    Each entry holds at most ``run_length`` abilities of each kind. Larger kits are split across
    multiple entries, numbered by ``entry_no``. Loading the files reproduces the catalogue.
    """
    export_dir = create_scratch_folder(spark, "catalogue")
    return parse_exported_entries(
        export_catalogue(read_silver(spark, data_dir), export_dir, run_length)
    )
