"""Failure recovery simulation: interrupt a load between table writes, inspect silver, and retry."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import ABILITY_KINDS, Catalogue
from rosterlake.plans.loading import load_latest
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.store import TableStore


class SimulatedLoadError(RuntimeError):
    """The failure injected to interrupt a load."""


class _FailingStore(TableStore):
    """A store that writes the entity table and fails on the ability tables."""

    def write_folder(self, table: str, df: DataFrame, folder: str) -> None:
        if table in ABILITY_KINDS:
            raise SimulatedLoadError(f"Stopped before writing the {table} table")
        super().write_folder(table, df, folder)


def simulate_load_recovery(spark: SparkSession, root: str) -> dict[str, Catalogue]:
    """Return silver as a new reader sees it in each phase of an interrupted ``load_latest``.

    The phases are ``before``, ``stopped``, ``resumed`` and ``repeated``. Each step reopens the root,
    so it sees only persisted state. This is not a dry run: the latest snapshot ends up loaded.
    """
    lake = Lakehouse.open(spark, root)
    catalogue_by_phase = {"before": lake.catalogue()}

    failing_store = _FailingStore(spark, lake.silver.root.uri, lake.silver.tables)
    with suppress(SimulatedLoadError):
        load_latest(replace(lake, silver=failing_store))
    catalogue_by_phase["stopped"] = Lakehouse.open(spark, root).catalogue()

    for phase in ("resumed", "repeated"):
        load_latest(Lakehouse.open(spark, root))
        catalogue_by_phase[phase] = Lakehouse.open(spark, root).catalogue()
    return catalogue_by_phase
