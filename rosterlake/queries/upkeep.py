"""Lakehouse maintenance queries: serving, purging, column backfills and row-level lineage."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlake.model import Catalogue, union_all
from rosterlake.operators.new_fields import NewField
from rosterlake.operators.provenance import trace_provenance
from rosterlake.operators.totals import compute_control_totals
from rosterlake.plans.backfill import backfill_fields
from rosterlake.plans.exporting import export_reports
from rosterlake.plans.loading import load_latest
from rosterlake.plans.publishing import open_gold, publish_gold
from rosterlake.plans.retention import purge
from rosterlake.plans.staging import delete_entities
from rosterlake.queries.jobs import DATASET_MEASURES, VIEW_MEASURES
from rosterlake.queries.workspace import (
    RUN_TIME,
    create_lakehouse_in_place,
    create_lakehouse_from_copy,
)
from rosterlake.session import create_isolated_session
from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.paths import StoragePath
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.tables import read_bronze, read_silver, read_table

NEW_FIELDS = "entity.playable=playable:boolean entity.art_name=art.name:string gadget.charges=charges:bigint"


def _build_phase_actions(data_dir: str) -> dict[str, Callable[[Lakehouse], object]]:
    """Map each scenario phase to the action it runs on the lakehouse."""

    def delete_requested_entities(lake: Lakehouse) -> None:
        delete_entities(lake, read_table(lake.spark, data_dir, "entity_removals"))

    return {
        "published": lambda lake: publish_gold(lake).verify(),
        "loaded": load_latest,
        "deleted": delete_requested_entities,
        "repeated": lambda lake: None,
        "reset": lambda lake: Lakehouse.initialise(
            lake.spark, lake.root.uri, reset=True
        ),
    }


def _read_control_totals(
    reader_session: SparkSession, report_folder: str
) -> list[tuple]:
    """Return ``(channel, name, row_count, total)`` for each view and report dataset.

    Uses only plain SQL and file reads. Everything runs as a single query so that the views share
    their latest-commit lookups and reuse identical shuffles.
    """

    def compute_totals(target: tuple[str, str, str]) -> DataFrame:
        channel, name, measure = target
        folder = f"{report_folder}/{name}/parquet"
        key_exprs = f"'{channel}' AS channel", f"'{name}' AS name"
        if channel == "report" and not StoragePath(reader_session, folder).exists():
            return reader_session.sql(
                f"SELECT {', '.join(key_exprs)}, 0L AS row_count, 0D AS total"
            )
        df = (
            reader_session.sql(f"TABLE {name}")
            if channel == "view"
            else reader_session.read.parquet(folder)
        )
        total_expr = (
            f"double(coalesce(sum(CAST({measure} AS decimal(24, 4))), 0)) AS total"
        )
        return df.selectExpr(*key_exprs, "count(*) AS row_count", total_expr)

    channels = {"view": VIEW_MEASURES, "report": DATASET_MEASURES}
    targets = [
        (channel, *item) for channel in channels for item in channels[channel].items()
    ]
    return union_all(
        map_concurrently(reader_session, compute_totals, targets)
    ).collect()


def gold_serving(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Report what an external reader sees in the views and report files as other sessions write.

    The ``published``, ``loaded``, ``deleted`` and ``reset`` phases each run in a new session, which
    then exports the reports to the same folder. The reader opens the views once and never refreshes
    them. Returns one row per phase, ``channel`` (``view`` or ``report``) and name, with control
    totals that reveal stale or duplicated data.
    """
    root = create_lakehouse_from_copy(spark, data_dir).root.uri
    report_folder = create_scratch_folder(spark, "reports")
    reader_session = create_isolated_session(spark)
    phase_actions = _build_phase_actions(data_dir)
    rows = []
    for phase in ("published", "loaded", "deleted", "reset"):
        writer_session = create_isolated_session(spark)
        phase_actions[phase](Lakehouse.open(writer_session, root))
        export_reports(
            Lakehouse.open(writer_session, root),
            report_folder,
            now,
            formats=["parquet"],
        )
        if phase == "published":
            open_gold(reader_session, root)
        rows += [
            (phase, *totals)
            for totals in _read_control_totals(reader_session, report_folder)
        ]
    schema = "phase string, channel string, name string, row_count bigint, total double"
    return spark.createDataFrame(rows, schema)


def _count_table_rows(lake: Lakehouse) -> dict[tuple[str, str], int]:
    """Count each table's rows, both ``visible`` to readers and ``stored`` across all files."""
    visible_dfs = {"bronze": lake.bronze.read(), **lake.catalogue().tables()}
    dfs = {(name, "visible"): df for name, df in visible_dfs.items()}
    dfs |= {(name, "stored"): lake.all_stored_rows(name) for name in visible_dfs}
    count_inputs = {key: df.select(lit(1)) for key, df in dfs.items()}
    return {
        row[:2]: row.row_count
        for row in compute_control_totals(["table", "scope"], count_inputs).collect()
    }


def storage_purge(
    spark: SparkSession, data_dir: str, grace_hours: float = 0
) -> DataFrame:
    """Purge a new lakehouse after a load, a delete, a no-op and a reset, and count remaining rows.

    Returns one row per phase and table. ``visible_rows`` counts the rows a reader sees and
    ``stored_rows`` the rows in all files under the root. After the grace period they are equal, so
    no deleted rows or old versions remain. ``freed_bytes`` is the size of the files removed by that
    phase's purge.
    """
    root = create_lakehouse_from_copy(spark, data_dir).root.uri
    phase_actions = _build_phase_actions(data_dir)
    rows = []
    for phase in ("loaded", "deleted", "repeated", "reset"):
        phase_actions[phase](Lakehouse.open(spark, root))
        freed_bytes = Counter()
        for folder in purge(spark, root, timedelta(hours=grace_hours)):
            freed_bytes[folder.table_name] += folder.size_bytes if folder.removed else 0
        counts = _count_table_rows(Lakehouse.open(spark, root))
        for name in ("bronze", *Catalogue._fields):
            rows.append(
                (
                    phase,
                    name,
                    counts[name, "visible"],
                    counts[name, "stored"],
                    freed_bytes[name],
                )
            )
    metrics_schema = "visible_rows bigint, stored_rows bigint, freed_bytes bigint"
    return spark.createDataFrame(
        rows, f"phase string, table_name string, {metrics_schema}"
    )


def silver_field_backfill(
    spark: SparkSession,
    data_dir: str,
    fields: str = NEW_FIELDS,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill new silver columns from JSON keys the load ignores and return the three tables.

    ``fields`` lists the columns as ``table.column=key.key:type``. Each row gets the latest value of
    the expected JSON type among the valid archive entries for its id. If it receives a value, its
    ``updated_at`` is set to ``now``. No rows are inserted or deleted.
    """
    new_fields = list(map(NewField.parse, fields.split()))
    return backfill_fields(
        create_lakehouse_in_place(spark, data_dir), new_fields, now
    ).stacked()


def silver_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each silver row to the bronze archive to find rows that cannot be rebuilt from it.

    ``status`` is ``traced`` if a valid entry matches the stored values exactly, ``other_values`` if
    the id appears only with different values, and ``not_archived`` otherwise. Traced rows include
    the location of their first match and, as ``last_confirmed``, the date of their last match.
    """
    return trace_provenance(read_silver(spark, data_dir), read_bronze(spark, data_dir))
