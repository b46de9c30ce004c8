"""Export tables to fixed paths for downstream consumers that do not use this library."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.formats import Table
from rosterlake.sources.paths import StoragePath

SUPERSEDED_FOLDER = "_superseded"

# The leading underscore makes data file readers ignore the marker.
_MARKER_FILE = "_EXPORTED"


@dataclass(frozen=True)
class ExportFolder:
    """An output folder in which ``<root>/<name>`` holds exactly the current rows of each table."""

    root: StoragePath
    tables: Mapping[str, Table]

    def replace(
        self, dataframes: Mapping[str, DataFrame], skip_empty: bool = False
    ) -> None:
        """Overwrite the exported tables. Tables missing from ``dataframes`` end up with no folder.

        With ``skip_empty``, empty tables also end up with no folder.
        All tables are staged before any is swapped in, so a failed write changes nothing.
        The previous export is moved to ``_superseded``; nothing else in the folder is modified.
        Raises ``FileExistsError`` if a table's path exists but was not created by an export.
        """
        existing_tables = {name for name in self.tables if (self.root / name).exists()}
        for name in sorted(existing_tables):
            if not (self.root / name / _MARKER_FILE).exists():
                raise FileExistsError(
                    f"{(self.root / name).uri} was not made by an export"
                )
        backup_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

        with self.root.passing_child("_draft") as staging_folder:

            def stage_table(name: str) -> None:
                self.tables[name].write(dataframes[name], (staging_folder / name).uri)
                (staging_folder / name / _MARKER_FILE).create(b"")

            def should_skip(name: str) -> bool:
                staged_paths = [(staging_folder / name).uri]
                return (
                    skip_empty
                    and self.tables[name].scan(self.root.spark, staged_paths).isEmpty()
                )

            def swap_table(name: str) -> None:
                if name in existing_tables:
                    (self.root / name).move_to(
                        self.root / SUPERSEDED_FOLDER / backup_id / name
                    )
                if name in dataframes and not skip_by_table[name]:
                    (staging_folder / name).move_to(self.root / name)

            map_concurrently(self.root.spark, stage_table, dataframes)
            skip_flags = map_concurrently(self.root.spark, should_skip, dataframes)
            skip_by_table = dict(zip(dataframes, skip_flags, strict=True))
            map_concurrently(self.root.spark, swap_table, self.tables)

    def read(self, name: str) -> DataFrame:
        """Read an exported table, returning an empty DataFrame if its folder does not exist."""
        folder = self.root / name
        return self.tables[name].scan(
            self.root.spark, [folder.uri] if folder.exists() else []
        )
