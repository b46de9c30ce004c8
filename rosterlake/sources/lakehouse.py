"""A storage root containing the bronze archive and the silver tables.

The current layers are stored in the highest ``generation=N`` folder. A reset starts a new
generation, which empties all tables at once and leaves the old files for the retention job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rosterlake.model import (
    ABILITY_SCHEMA,
    BIGINT,
    ENTITY_SCHEMA,
    INT,
    STAGED_ENTITY_SCHEMA,
    STRING,
    TIMESTAMP,
    Catalogue,
    schema,
    union_tagged,
)
from rosterlake.sources.archive import Archive
from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.formats import Table
from rosterlake.sources.paths import StoragePath
from rosterlake.sources.store import TableStore, Version

_GENERATION_PREFIX = "generation="

LOAD_LOG_SCHEMA = schema(
    snapshot_id=BIGINT,
    extraction_date=TIMESTAMP,
    outcome=STRING,
    corrupt_pages=BIGINT,
    entry_count=BIGINT,
    invalid_entries=BIGINT,
    idless_abilities=BIGINT,
)
QUARANTINE_SCHEMA = schema(
    snapshot_id=BIGINT,
    extraction_date=TIMESTAMP,
    page_no=BIGINT,
    pos=INT,
    kind=STRING,
    ability_pos=INT,
    reason=STRING,
)
SILVER_TABLES = {
    "entity": Table(ENTITY_SCHEMA),
    "power": Table(ABILITY_SCHEMA),
    "gadget": Table(ABILITY_SCHEMA),
    "load_log": Table(LOAD_LOG_SCHEMA),
    "quarantine": Table(QUARANTINE_SCHEMA),
    "set_aside": Table(schema(STAGED_ENTITY_SCHEMA, fault=STRING)),
}
REJECTED_RUN_SCHEMA = schema(
    run_id=BIGINT, extraction_date=TIMESTAMP, reject_reason=STRING, refused_at=TIMESTAMP
)

# Maps each session to the root URI it watches and the callback to run when those layers change.
_change_listeners: WeakKeyDictionary[SparkSession, tuple[str, Callable]] = (
    WeakKeyDictionary()
)


def read_catalogue(version: Version) -> Catalogue:
    """Read the entity, power and gadget tables at the given silver version."""
    return Catalogue(*(version.read(name) for name in Catalogue._fields))


def _get_latest_generation(root: StoragePath) -> int:
    names = (name for name in root.children() if name.startswith(_GENERATION_PREFIX))
    return max(
        (int(name.removeprefix(_GENERATION_PREFIX)) for name in names), default=0
    )


def get_generation_folder(root: StoragePath, generation: int) -> StoragePath:
    """Return the folder containing the layers of the given generation."""
    return root / f"{_GENERATION_PREFIX}{generation:04d}"


def stop_watching(spark: SparkSession) -> None:
    """Unregister the session's ``Lakehouse.watch`` listener, if any."""
    _change_listeners.pop(spark, None)


def _notify_listeners(root: StoragePath) -> None:
    for session, (watched_uri, callback) in list(_change_listeners.items()):
        if watched_uri == root.uri and session.sparkContext is root.spark.sparkContext:
            callback(Lakehouse.open(session, watched_uri))


@dataclass(frozen=True)
class Lakehouse:
    """A handle to the stored layers. No data is cached: every read goes to storage.

    The extraction job commits to a separate ``journal`` store to avoid write conflicts with loads.
    """

    spark: SparkSession
    root: StoragePath
    generation: int
    bronze: Archive
    silver: TableStore
    journal: TableStore

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Lakehouse:
        """Open the latest generation under an initialised root."""
        path = StoragePath(spark, root)
        generation = _get_latest_generation(path)
        if not generation:
            raise FileNotFoundError(f"No layers at {root}; initialise them first")
        return cls._at(path, generation)

    @classmethod
    def initialise(
        cls, spark: SparkSession, root: str, reset: bool = False
    ) -> Lakehouse:
        """Create the four typed, empty tables. Existing data is kept unless ``reset`` is set."""
        path = StoragePath(spark, root)
        generation = _get_latest_generation(path)
        lake = cls._at(path, generation + 1 if reset or not generation else generation)
        if not lake.bronze.paths():
            lake.bronze.append(lake.bronze.read())
        version = lake.silver.current()
        if not version.number:
            lake.silver.commit(version, replace=read_catalogue(version).tables())
        return lake

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, bronze: str, silver: Mapping[str, str]
    ) -> Lakehouse:
        """Start a new generation from external Parquet tables, which are read in place."""
        path = StoragePath(spark, root)
        lake = cls._at(path, _get_latest_generation(path) + 1)
        lake.bronze.adopt(bronze)
        lake.silver.adopt(silver)
        return lake

    @classmethod
    def _at(cls, root: StoragePath, generation: int) -> Lakehouse:
        spark = root.spark
        root = StoragePath(root.spark, root.qualified())
        folder = get_generation_folder(root, generation)
        on_change = partial(_notify_listeners, root)
        return cls(
            spark,
            root,
            generation,
            Archive(spark, (folder / "bronze").uri, on_change),
            TableStore(spark, (folder / "silver").uri, SILVER_TABLES, on_change),
            TableStore(
                spark,
                (folder / "journal").uri,
                {"refused_runs": Table(REJECTED_RUN_SCHEMA)},
            ),
        )

    def generations(self) -> list[Lakehouse]:
        """Return a handle for each generation up to and including this one, oldest first."""
        return [
            self._at(self.root, generation)
            for generation in range(1, self.generation + 1)
        ]

    def watch(self, callback: Callable[[Lakehouse], None]) -> None:
        """Run ``callback`` in this session after each change this application makes to the layers.

        A session has at most one listener, so this replaces any existing one.
        """
        _change_listeners[self.spark] = self.root.uri, callback

    def all_stored_rows(self, table: str) -> DataFrame:
        """Read all of a table's data files under the root, including superseded ones."""
        relative_path = "bronze" if table == "bronze" else f"silver/{table}"
        glob_path = self.root / f"{_GENERATION_PREFIX}*" / relative_path
        return self.spark.read.parquet(glob_path.uri, recursiveFileLookup=True)

    def catalogue(self) -> Catalogue:
        """Read a consistent view of the three silver tables as of the latest commit."""
        return read_catalogue(self.silver.current())

    def describe(self) -> DataFrame:
        """Return each table's ``table_name``, ``row_count`` and ``column_types`` from its files."""
        version = self.silver.current()
        paths = {"bronze": self.bronze.paths()}
        paths |= {name: version.paths(name) for name in Catalogue._fields}

        def profile_table(name: str) -> DataFrame:
            df = self.spark.read.parquet(*paths[name])
            column_types = ",".join(
                f"{column}:{dtype}" for column, dtype in sorted(df.dtypes)
            )
            return df.agg(
                count("*").alias("row_count"), lit(column_types).alias("column_types")
            )

        profiles = map_concurrently(self.spark, profile_table, paths)
        return union_tagged("table_name", dict(zip(paths, profiles, strict=True)))
