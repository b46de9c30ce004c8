"""The bronze layer: an append-only archive with one Parquet folder per append.

Each append is written to a hidden staging folder and then renamed, so batch and streaming readers
never see a partial snapshot. This requires a file system with atomic folder renames.

Each append also stores a cumulative snapshot *index*. Jobs use it to prune the folders they read,
so their cost scales with the size of the snapshot rather than the size of the archive.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from rosterlake.functions.sql_text import format_literals
from rosterlake.model import (
    BIGINT,
    INT,
    PAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
    union_all,
)
from rosterlake.sources.formats import Table
from rosterlake.sources.paths import StoragePath

APPEND_PREFIX = "append-"

_ADOPTED = "_adopted"
_COMPLETION_MARKER = "_SUCCESS"
_INDEX_FOLDER = "_index/snapshots"
_PAGES_TABLE = Table(PAGE_SCHEMA)
_ORIGINS_TABLE = Table(
    schema(snapshot_id=BIGINT, page_no=BIGINT, source=STRING, run_id=BIGINT)
)
_INDEX_TABLE = Table(
    schema(
        source=STRING,
        snapshot_id=BIGINT,
        extraction_date=TIMESTAMP,
        run_id=BIGINT,
        delivered_file=STRING,
        folder_no=INT,
    )
)


def _file_name_filter(file_names: Iterable[str]) -> str:
    return f"_metadata.file_name IN ({format_literals(file_names)})"


class ExternalTable(NamedTuple):
    """An external table that seeds the archive, with its file names at registration time."""

    path: str
    files: list[str]

    @property
    def condition(self) -> str:
        """SQL predicate matching rows from the registered files."""
        return _file_name_filter(self.files)


class Archive:
    """Append-only archive of raw pages stored under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._on_change = on_change

    def adopt(self, path: str) -> None:
        """Seed the archive by registering an external table's current files, without copying."""
        table_path = StoragePath(self.spark, path)
        files = (
            _PAGES_TABLE.scan(self.spark, [path]).inputFiles()
            if table_path.exists()
            else []
        )
        external_table = ExternalTable(
            table_path.qualified(), sorted({file.rpartition("/")[2] for file in files})
        )
        self.root.publish(_ADOPTED, json.dumps(external_table._asdict()).encode())

    def adoption(self) -> ExternalTable | None:
        """Return the registered external table, if any."""
        metadata_file = self.root / _ADOPTED
        return (
            ExternalTable(**json.loads(metadata_file.read_text()))
            if metadata_file.exists()
            else None
        )

    def paths(self) -> list[str]:
        """List the archive's data folders, oldest first."""
        append_paths = [(self.root / name).uri for name in self.root.children()]
        return (
            [external_table.path, *append_paths]
            if (external_table := self.adoption())
            else append_paths
        )

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """Read the pages in ``paths``, defaulting to the entire archive."""
        return self._scan(_PAGES_TABLE, self.paths() if paths is None else paths)

    def origins(self, paths: list[str]) -> DataFrame:
        """Read page lineage from ``paths``, without payloads. Extracted pages have a ``run_id``."""
        return self._scan(_ORIGINS_TABLE, paths)

    def index(self, paths: list[str] | None = None) -> DataFrame:
        """Read the snapshot index (sources, lineage and folders) as of the last of ``paths``."""
        paths = self.paths() if paths is None else paths
        if paths and paths[-1].startswith((self.root / APPEND_PREFIX).uri):
            return _INDEX_TABLE.scan(self.spark, [f"{paths[-1]}/{_INDEX_FOLDER}"])
        return self._index_of(paths, folder_no=0)

    def paths_of(self, index_df: DataFrame) -> list[str]:
        """Return the folders referenced by the given ``index`` rows."""
        paths = self.paths()
        if len(paths) < 2:
            return paths
        return [
            paths[folder_no]
            for folder_no in index_df.agg(collect_set("folder_no")).first()[0]
        ]

    def stream(self) -> DataFrame:
        """Stream existing and new pages. An append is never split across micro-batches."""
        appends_df = _PAGES_TABLE.stream(
            self.spark, (self.root / f"{APPEND_PREFIX}*").uri
        )
        if external_table := self.adoption():
            return (
                _PAGES_TABLE.stream(self.spark, external_table.path)
                .filter(external_table.condition)
                .union(appends_df)
            )
        return appends_df

    def append(self, pages_df: DataFrame, after: list[str] | None = None) -> None:
        """Append complete snapshots, sorted by ``snapshot_id`` to enable row group skipping.

        ``after`` is the ``paths`` result the caller used to assign snapshot IDs. If another writer
        has appended since, this raises ``FileExistsError`` and leaves the archive unchanged.
        """
        existing_paths = self.paths() if after is None else after
        staging_folder = self.root / f"_draft-{uuid.uuid4().hex}"
        staging_folder.claim()
        _PAGES_TABLE.write(
            pages_df.sortWithinPartitions("snapshot_id"), staging_folder.uri
        )
        index_df = self.index(existing_paths).union(
            self._index_of([staging_folder.uri], len(existing_paths))
        )
        _INDEX_TABLE.write(index_df.coalesce(1), (staging_folder / _INDEX_FOLDER).uri)
        staging_folder.move_to(self.root / f"{APPEND_PREFIX}{len(existing_paths):08d}")
        self._on_change()

    def take_deliveries(self) -> None:
        """Incrementally ingest new, fully written files from the external table's folder.

        A snapshot may span multiple files, so a file is ingested only once the folder has a
        ``_SUCCESS`` marker, as written by Spark, that is at least as recent as the file.
        """
        external_table = self.adoption()
        marker = (
            external_table
            and StoragePath(self.spark, external_table.path) / _COMPLETION_MARKER
        )
        if not (marker and marker.exists()):
            return
        existing_paths = self.paths()
        ingested_files = (
            self.index(existing_paths).agg(collect_set("delivered_file")).first()[0]
        )
        is_complete = f"unix_millis(_metadata.file_modification_time) <= {marker.modified_millis()}"
        pages_df = _PAGES_TABLE.scan(self.spark, [external_table.path])
        pages_df = pages_df.filter(
            f"{is_complete} AND NOT {_file_name_filter([*external_table.files, *ingested_files])}"
        )
        if not pages_df.isEmpty():
            self.append(
                pages_df.selectExpr("*", "_metadata.file_name AS delivered_file"),
                existing_paths,
            )

    @staticmethod
    def is_own_folder(name: str) -> bool:
        """Return whether ``name`` is a committed or staged append folder."""
        return bool(
            re.fullmatch(rf"{APPEND_PREFIX}[0-9]{{8}}|_draft-[0-9a-f]{{32}}", name)
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        external_table = self.adoption()
        if not external_table or external_table.path not in paths:
            return table.scan(self.spark, paths)
        external_df = table.scan(self.spark, [external_table.path]).filter(
            external_table.condition
        )
        append_paths = [path for path in paths if path != external_table.path]
        return (
            union_all([external_df, table.scan(self.spark, append_paths)])
            if append_paths
            else external_df
        )

    def _index_of(self, paths: list[str], folder_no: int) -> DataFrame:
        return (
            self._scan(_INDEX_TABLE, paths)
            .withColumn("folder_no", lit(folder_no))
            .distinct()
        )
