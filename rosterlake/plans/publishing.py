"""Gold publishing job: expose the layers and the eight gold views to SQL.

Publishing writes a script of view definitions under ``<root>/gold``. A later session runs it once,
as ``open_gold`` does, and from then on sees all commits made by any process.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from rosterlake.model import Catalogue
from rosterlake.operators import views
from rosterlake.plans.notices import logger
from rosterlake.sources.lakehouse import Lakehouse, stop_watching
from rosterlake.sources.live_tables import write_schema_files, build_live_definitions
from rosterlake.sources.paths import StoragePath

_SCRIPTS_FOLDER = "gold"
_STATEMENT_SEPARATOR = ";\n\n"


def _build_view_statements(definitions: Mapping[str, str]) -> list[str]:
    return [
        f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}"
        for name, sql in definitions.items()
    ]


def _execute_statements(spark: SparkSession, statements: Iterable[str]) -> None:
    for statement in filter(None, statements):
        spark.sql(statement)


def _register_tables(
    archive_df: DataFrame, index_df: DataFrame, catalogue: Catalogue
) -> None:
    snapshots_df = index_df.select(
        "source", "snapshot_id", "extraction_date"
    ).distinct()
    for name, df in {
        "bronze": archive_df,
        "snapshots": snapshots_df,
        **catalogue.tables(),
    }.items():
        df.createOrReplaceTempView(name)


def _register_layers(lake: Lakehouse) -> None:
    paths = lake.bronze.paths()
    _register_tables(
        lake.bronze.read(paths), lake.bronze.index(paths), lake.catalogue()
    )


def register_views(archive_df: DataFrame, catalogue: Catalogue) -> None:
    """Create or replace temp views for the layer tables and gold views over the given DataFrames."""
    stop_watching(archive_df.sparkSession)
    _register_tables(archive_df, archive_df, catalogue)
    _execute_statements(
        archive_df.sparkSession, _build_view_statements(views.build_view_definitions())
    )


def _read_latest_script(folder: StoragePath) -> str | None:
    file_names = folder.children()
    return (folder / file_names[-1]).read_text() if file_names else None


@dataclass(frozen=True)
class GoldViews:
    """A handle to a lakehouse's gold views in the session that published them."""

    lake: Lakehouse

    def sql(self, text: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query against the current state of the layers; ``:name`` marks a parameter."""
        _register_layers(Lakehouse.open(self.lake.spark, self.lake.root.uri))
        return self.lake.spark.sql(text, args=dict(parameters or {}))

    def verify(self) -> Row:
        """Read, log and return the dashboard summary as a smoke test of all the tables."""
        summary = self.lake.spark.table("dashboard_summary").first()
        logger.info("Gold layer: %s", summary.asDict())
        return summary


def publish_gold(lake: Lakehouse) -> GoldViews:
    """Write the view definitions under the root, and create or replace the views in this session.

    This session's views avoid looking up the latest commit on each query. Instead, they are refreshed
    whenever this application commits to the root, from any handle or session.
    """
    gold_statements = _build_view_statements(views.build_view_definitions())
    folder = lake.root / _SCRIPTS_FOLDER
    script = "".join(
        text + _STATEMENT_SEPARATOR
        for text in _build_view_statements(build_live_definitions(lake))
        + gold_statements
    )
    if script != _read_latest_script(folder):
        write_schema_files(lake)
        folder.publish(f"views-{len(folder.children()) + 1:06d}.sql", script.encode())
    _register_layers(lake)
    _execute_statements(lake.spark, gold_statements)
    lake.watch(_register_layers)
    return GoldViews(lake)


def open_gold(spark: SparkSession, root: str) -> None:
    """Register the views published at ``root`` in a session. They never need a refresh."""
    script = _read_latest_script(StoragePath(spark, root) / _SCRIPTS_FOLDER)
    if script is None:
        raise FileNotFoundError(f"No views have been published at {root}")
    stop_watching(spark)
    _execute_statements(spark, script.split(_STATEMENT_SEPARATOR))
