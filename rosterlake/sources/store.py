"""A versioned store with atomic commits across multiple tables.

Spark writes each change to a separate folder. A numbered JSON manifest, published last, lists the
folders that make up every table. Readers use the latest manifest, so they never see partial output
from a failed job, and an append writes only the new rows. A commit never overwrites or deletes
files.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from rosterlake.model import schema
from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.formats import Table
from rosterlake.sources.paths import StoragePath

# Commit metadata, such as a job's progress. Later commits inherit it.
Properties = Mapping[str, Any]

# Rows to write, keyed by table name.
Changes = Mapping[str, DataFrame | None]

_EMPTY_MAPPING: Mapping[str, Any] = MappingProxyType({})

COMPACTION_FAN_IN = 16

# Data folders use partition-style names so that SQL can prune those not listed in a manifest.
MANIFESTS, FOLDER = "_commits", "folder="

_ADDED_COLUMNS_KEY = "added_columns"


@dataclass(frozen=True)
class Version:
    """A snapshot of a store. It remains readable after later commits, until it is purged."""

    store: TableStore
    number: int
    folders: Mapping[str, list[str]]
    properties: Properties

    def with_folders(self, folders: Mapping[str, list[str]]) -> Version:
        """Return a copy of this version with the given tables' folder lists replaced."""
        return Version(
            self.store, self.number, {**self.folders, **folders}, self.properties
        )

    def with_column(self, table: str, column: str, data_type: str) -> Version:
        """Return a copy of this version with a column added. Files without it read as null."""
        added_columns = self.properties.get(_ADDED_COLUMNS_KEY, {})
        column_types = dict(added_columns.get(table, {}))
        if column_types.setdefault(column, data_type) != data_type:
            raise ValueError(f"{table}.{column} is already a {column_types[column]}")
        properties = {
            **self.properties,
            _ADDED_COLUMNS_KEY: {**added_columns, table: column_types},
        }
        return Version(self.store, self.number, self.folders, properties)

    def paths(self, table: str) -> list[str]:
        """Return the paths of the table's data folders."""
        return [self.store.locate(folder) for folder in self.folders.get(table, [])]

    def read(self, table: str) -> DataFrame:
        """Read the table as of this version."""
        return self.scan(table, self.paths(table))

    def written_since(self, previous_version: Version, table: str) -> DataFrame:
        """Read the rows written to the table after ``previous_version``."""
        previous_paths = set(previous_version.paths(table))
        return self.scan(
            table, [path for path in self.paths(table) if path not in previous_paths]
        )

    def scan(self, table: str, paths: list[str]) -> DataFrame:
        """Read the given paths using the table's schema as of this version."""
        table_def = self.store.tables[table]
        added_columns = self.properties.get(_ADDED_COLUMNS_KEY, {}).get(table, {})
        read_schema = schema(
            table_def.schema,
            **{name: DataType.fromDDL(added_columns[name]) for name in added_columns},
        )
        return Table(read_schema, table_def.file_format).scan(self.store.spark, paths)


def is_adopted(folder: str) -> bool:
    """Return whether a manifest entry is an external URI rather than a store-relative path."""
    return ":" in folder


def _format_manifest_name(version_number: int) -> str:
    return f"{version_number:012d}"


def _generate_folder_name(base: Version, level: int) -> str:
    """Generate a unique folder name ending in its compaction level (number of compactions)."""
    return f"{FOLDER}{base.number + 1:06d}-{uuid.uuid4().hex[:12]}-{level}"


class TableStore:
    """A set of versioned ``tables`` stored under ``root``, empty until the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Table],
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.tables = tables
        self._on_change = on_change
        self._manifests = self.root / MANIFESTS
        self._last_seen = 0

    def locate(self, folder: str) -> str:
        """Resolve a folder listed in a manifest to its full path."""
        return folder if is_adopted(folder) else (self.root / folder).uri

    def empty(self) -> Version:
        """Return the empty version that precedes the first commit."""
        return Version(self, 0, {}, {})

    def current(self) -> Version:
        """Return the latest committed version."""
        version_number = self._last_seen or max(
            map(int, self._manifests.children()), default=0
        )
        while (self._manifests / _format_manifest_name(version_number + 1)).exists():
            version_number += 1
        if not version_number:
            return self.empty()
        self._last_seen = version_number
        return self.version(version_number)

    def version(self, version_number: int) -> Version:
        """Load a committed version. Version numbers start at 1."""
        return Version(
            self,
            **json.loads(
                (self._manifests / _format_manifest_name(version_number)).read_text()
            ),
        )

    def committed_millis(self, version_number: int) -> int:
        """Return a version's commit timestamp in epoch milliseconds."""
        return (
            self._manifests / _format_manifest_name(version_number)
        ).modified_millis()

    def adopt(self, paths: Mapping[str, str]) -> Version:
        """Register external files as table contents. The files are never copied or modified."""
        uris = {
            name: [StoragePath(self.spark, path).qualified()]
            for name, path in paths.items()
        }
        return self.commit(self.current().with_folders(uris))

    def prepare(
        self,
        base: Version,
        *,
        replace: Changes = _EMPTY_MAPPING,
        append: Changes = _EMPTY_MAPPING,
    ) -> Version:
        """Write the changes concurrently and return an uncommitted version based on ``base``.

        Other readers cannot see the changes until that version is committed. Until then, the job
        can read back its own writes and derive other tables from them. Replacing a table with
        ``None`` truncates it.
        """
        folder_name = _generate_folder_name(base, level=0)
        changes = {
            name: df for name, df in {**replace, **append}.items() if df is not None
        }

        def write_table(name: str) -> None:
            self.write_folder(name, changes[name], f"{name}/{folder_name}")

        map_concurrently(self.spark, write_table, changes)
        truncated_version = base.with_folders({name: [] for name in replace})
        return truncated_version.with_folders(
            {
                name: [
                    *truncated_version.folders.get(name, []),
                    f"{name}/{folder_name}",
                ]
                for name in changes
            }
        )

    def commit(
        self,
        base: Version,
        *,
        replace: Changes = _EMPTY_MAPPING,
        append: Changes = _EMPTY_MAPPING,
        properties: Properties = _EMPTY_MAPPING,
    ) -> Version:
        """Write the changes and atomically commit them with any already prepared in ``base``.

        Uses optimistic concurrency control: if another writer has committed since ``base``, this
        raises ``FileExistsError`` and the tables are unchanged.
        """
        version_number = base.number + 1
        manifest = {
            "number": version_number,
            "folders": self.prepare(base, replace=replace, append=append).folders,
            "properties": {**base.properties, **properties},
        }
        self._manifests.publish(
            _format_manifest_name(version_number),
            json.dumps(manifest, indent=1).encode(),
        )
        self._on_change()
        return Version(self, **manifest)

    def compact(self, base: Version, fan_in: int = COMPACTION_FAN_IN) -> Version:
        """Compact each table's latest ``fan_in`` folders if they share a compaction level.

        Calling this after every append keeps the number of folders a read must list logarithmic in
        the number of appends. Most calls are no-ops and commit nothing.
        """
        for table, folders in base.folders.items():
            latest_folders = [
                folder for folder in folders[-fan_in:] if folder.startswith(f"{table}/")
            ]
            levels = {folder.rpartition("-")[2] for folder in latest_folders}
            if len(latest_folders) == fan_in and len(levels) == 1:
                compacted_folder = (
                    f"{table}/{_generate_folder_name(base, int(levels.pop()) + 1)}"
                )
                self.write_folder(
                    table,
                    base.scan(table, base.paths(table)[-fan_in:]),
                    compacted_folder,
                )
                compacted_version = self.commit(
                    base.with_folders({table: [*folders[:-fan_in], compacted_folder]})
                )
                return self.compact(compacted_version, fan_in)
        return base

    @staticmethod
    def is_own_folder(name: str) -> bool:
        """Return whether ``name`` matches the store's data folder pattern, committed or not."""
        return bool(re.fullmatch(rf"{FOLDER}[0-9]{{6,}}-[0-9a-f]{{12}}-[0-9]+", name))

    def write_folder(self, table: str, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder of ``table``. Readers see it only once it is committed."""
        (self.root / folder).claim()
        self.tables[table].write(df, self.locate(folder))
