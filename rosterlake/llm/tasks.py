"""Helpers for running vectorised code in Spark tasks over size-bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from rosterlake.llm.arrays import RaggedArray, run_start_mask
from rosterlake.sources.paths import StoragePath
from rosterlake.sources.scratch import create_scratch_folder

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

# Keep batches small: the JVM and Python hold several off-heap copies of each batch and its result.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "1m"
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = StoragePath(spark, create_scratch_folder(spark, "library"))
    scratch_dir.publish("rosterlake-tasks.zip", buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_dir / "rosterlake-tasks.zip").uri)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and set a small Arrow batch size if none is set."""
    if _PACKAGE_DIR.is_dir() and spark.sparkContext not in _prepared_contexts:
        _ship_package(spark)
        _prepared_contexts.add(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)


def utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def iter_chunk_ranges(
    rows: RaggedArray, chunk_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of at most ``chunk_size`` values each, not counting the last row."""
    chunk_starts = np.flatnonzero(run_start_mask(rows.starts // chunk_size))
    return pairwise([*chunk_starts.tolist(), len(rows)])


def apply_in_chunks(
    func: Callable[[RaggedArray], RaggedArray], texts: RaggedArray
) -> RaggedArray:
    """Apply ``func`` one chunk at a time to bound memory use. Requires at least one text."""
    results = [func(texts.rows(start, end)) for start, end in iter_chunk_ranges(texts)]
    lengths = np.concatenate([result.lengths for result in results])
    return RaggedArray.of_lengths(
        np.concatenate([result.values for result in results]), lengths
    )


def map_batches(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to batches of ``columns`` as an Arrow UDF, evaluating each row once.

    The UDF is marked nondeterministic so Catalyst does not duplicate it in a filter on its result.
    """

    @arrow_udf(result_type)
    def process_batch(*batch: pa.Array) -> pa.Array:
        return func(*batch)

    return process_batch.asNondeterministic()(*columns)


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text_col: str = "text",
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to chunks of whole texts, as ``RaggedArray`` bytes."""

    def process_chunks(data, *columns):
        texts = RaggedArray.of_binary(data)
        return pa.concat_arrays(
            func(texts.rows(start, end), *(column[start:end] for column in columns))
            for start, end in iter_chunk_ranges(texts, chunk_bytes)
        )

    return map_batches(process_chunks, result_type, utf8_bytes(text_col), *extra_cols)
