"""Export jobs for the report datasets and the catalogue's JSON documents.

Each export overwrites the previous one at fixed paths, so any reader of the format can find it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame

from rosterlake.model import STRING, Catalogue, schema
from rosterlake.operators import balance, reports, views
from rosterlake.operators.nesting import (
    MAX_ABILITIES_PER_ENTRY,
    build_catalogue_documents,
)
from rosterlake.plans.notices import logger
from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.exports import ExportFolder
from rosterlake.sources.formats import Table
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.paths import StoragePath
from rosterlake.sources.scratch import cached, working_tables

REPORT_FORMATS = ("parquet", "csv", "json")
SUMMARY_TABLE = "summary_report/parquet"

# The per-entity dataset is split into several files only when it has more rows than this.
ROWS_PER_FILE = 100_000

# The only dataset with one row per entity. It is just a projection of the kits, so it is not cached.
_ABILITY_POINTS_DATASET = "ability_points"


def build_report_datasets(
    kits_df: DataFrame,
    groups_df: DataFrame,
    summary_df: DataFrame,
    generated_at: datetime,
) -> dict[str, DataFrame]:
    """Build the datasets for the charts and the summary report, keyed by name.

    Aggregate datasets are rolled up from ``groups_df``, the result of ``aggregate_kit_groups(kits_df)``.
    """
    weight_col = "entity_count"
    return {
        "category_share": reports.category_share(groups_df, weight_col),
        "tier_colours": reports.count_tiers_with_tags(groups_df, weight=weight_col),
        "top_entities": reports.top_entities(kits_df),
        "ability_count_histograms": reports.ability_count_histograms(
            groups_df, weight_col
        ),
        _ABILITY_POINTS_DATASET: reports.ability_points(kits_df),
        "abilities_pivot": balance.build_heatmap_cells(
            balance.compute_average_abilities(groups_df, weight_col)
        ),
        "summary_report": reports.summary_report(summary_df, generated_at),
    }


def export_reports(
    lake: Lakehouse,
    folder: str,
    generated_at: datetime,
    formats: Sequence[str] = REPORT_FORMATS,
) -> ExportFolder:
    """Write the report datasets of the gold views to ``<folder>/<dataset>/<format>``.

    The views are evaluated directly on the stored layers, so they need not be published in this
    session. Each dataset is computed once. Empty datasets and unrequested formats get no folder.
    """
    catalogue = lake.catalogue()
    summary_df = views.dashboard_summary(catalogue, lake.bronze.index())
    with working_tables(
        lake.spark, "reports"
    ) as materialize, ExitStack() as cache_stack:
        kits_df = materialize(views.compute_kit_sizes(catalogue))
        groups_df = materialize(reports.aggregate_kit_groups(kits_df))
        datasets = build_report_datasets(kits_df, groups_df, summary_df, generated_at)
        entity_count = groups_df.selectExpr("sum(entity_count)").first()[0]
        num_point_files = math.ceil(entity_count / ROWS_PER_FILE) if entity_count else 1

        tables, outputs = {}, {}
        for name, df in datasets.items():
            if name != _ABILITY_POINTS_DATASET and len(formats) > 1:
                cache_stack.enter_context(cached(df))
            coalesced_df = df.coalesce(
                num_point_files if name == _ABILITY_POINTS_DATASET else 1
            )
            tables |= {f"{name}/{fmt}": Table(df.schema, fmt) for fmt in REPORT_FORMATS}
            outputs |= {f"{name}/{fmt}": coalesced_df for fmt in formats}
        export = ExportFolder(StoragePath(lake.spark, folder), tables)
        export.replace(outputs, skip_empty=True)
    logger.info("Exported the reports to %s", folder)
    return export


def export_catalogue(
    catalogue: Catalogue, folder: str, run_length: int = MAX_ABILITIES_PER_ENTRY
) -> DataFrame:
    """Write the catalogue to ``<folder>/documents`` as JSON documents, one per line.

    Returns the documents read back from storage, in a single ``value`` column.
    """
    tables = {"documents": Table(schema(value=STRING), "text")}
    export = ExportFolder(StoragePath(catalogue.entity.sparkSession, folder), tables)
    export.replace({"documents": build_catalogue_documents(catalogue, run_length)})
    logger.info("Exported the catalogue to %s", folder)
    return export.read("documents")
