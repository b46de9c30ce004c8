"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rosterlake.session import session_settings
from rosterlake.sources.paths import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    shared_folder = StoragePath(spark, _get_shared_folder(spark))
    return shared_folder.make_temporary_child(f"rosterlake-{purpose}").qualified()


def _write_and_scan(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, prevents recomputation and allows column pruning on later reads.
    Use it for lazily consumed results, where no caller would unpersist a cached DataFrame.
    """
    return _write_and_scan(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    A materialized table no longer needs its upstream shuffles, so each action in the context
    cleans up its shuffle files. Peak disk usage then depends on the largest step of a job rather
    than the sum of all steps.
    """
    shared_folder = StoragePath(spark, _get_shared_folder(spark))
    table_ids = itertools.count()
    with shared_folder.passing_child(f"rosterlake-{purpose}") as folder:
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield lambda rows: _write_and_scan(
                rows, f"{folder.qualified()}/{next(table_ids)}"
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
