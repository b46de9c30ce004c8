"""Retention job: purge the obsolete data left by loads, deletes and resets.

It finds the folders under a root that no reader needs any more: superseded table versions, whole
generations from before a reset, and orphaned output of interrupted jobs. It deletes only those
written by this application. Any other folder is just reported, so a wrong root or a corrupt
manifest can never cause it to delete data that it did not write.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from rosterlake.plans.notices import logger
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.paths import StoragePath

GRACE_PERIOD = timedelta(days=7)


class PurgedFolder(NamedTuple):
    """An obsolete folder, and whether the purge ``removed`` it."""

    table_name: str
    path: str
    size_bytes: int
    removed: bool


PURGED_FOLDER_SCHEMA = (
    "table_name string, path string, size_bytes bigint, removed boolean"
)


def _get_retained_paths(generations: list[Lakehouse], cutoff_millis: int) -> set[str]:
    """Return the folders of every version that was current at any time after ``cutoff_millis``."""
    retained_paths = set()
    for lake in reversed(generations):
        retained_paths.update(lake.bronze.paths())
        for version_number in range(lake.silver.current().number, 0, -1):
            version = lake.silver.version(version_number)
            retained_paths.update(
                path for table in version.folders for path in version.paths(table)
            )
            if lake.silver.committed_millis(version_number) <= cutoff_millis:
                return retained_paths
    return retained_paths


def _list_data_folders(lake: Lakehouse) -> Iterator[tuple[str, StoragePath]]:
    table_roots = {"bronze": lake.bronze.root}
    table_roots |= {table: lake.silver.root / table for table in lake.silver.tables}
    for table, table_root in table_roots.items():
        for name in table_root.children(hidden=True):
            if (lake.bronze if table == "bronze" else lake.silver).is_own_folder(name):
                yield table, table_root / name


def purge(
    spark: SparkSession, root: str, grace_period: timedelta = GRACE_PERIOD
) -> list[PurgedFolder]:
    """Delete or report table data at ``root`` that has been unused for at least ``grace_period``.

    The grace period must exceed the longest-running query and write. Current folders are never
    touched, so an interrupted purge leaves the tables intact. Adopted tables are never listed.
    """
    cutoff_millis = int(1000 * (time.time() - grace_period.total_seconds()))
    generations = Lakehouse.open(spark, root).generations()
    retained_paths = _get_retained_paths(generations, cutoff_millis)
    purged = [
        PurgedFolder(
            table, folder.uri, folder.size_bytes(), folder.remove_if_made_here()
        )
        for lake in generations
        for table, folder in _list_data_folders(lake)
        if folder.uri not in retained_paths
        and folder.modified_millis() <= cutoff_millis
    ]
    if skipped_count := sum(not folder.removed for folder in purged):
        logger.warning(
            "%d unused folders were written by other runs; they are only listed",
            skipped_count,
        )
    return purged
