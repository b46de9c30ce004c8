"""A bounded-size hash bitmap for filtering out most non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_get, expr, get, pmod, shiftright

MAX_BITMAP_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class HashBitmap:
    """A single-hash Bloom filter: no false negatives, but more false positives as it fills up."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, size_bytes: int) -> HashBitmap:
        """Build a bitmap from the 64-bit ``hash_col`` of ``df``, aggregating each word in Spark."""
        words = np.zeros(min(size_bytes, MAX_BITMAP_BYTES) // 8 + 1, np.int64)
        nonzero_words = (
            df.select(hash_col.alias("hash"))
            .groupBy(pmod(shiftright("hash", 6), len(words)).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
            .toArrow()
        )
        words[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    @property
    def fill(self) -> float:
        """The fraction of bits that are set, which equals the false positive rate."""
        return np.bitwise_count(self.cells.view(np.uint64)).mean() / 64

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether the bit for each hash is set."""
        return self.cells[(hashes >> 6) % len(self.cells)] >> (hashes & 63) & 1 == 1

    def may_hold_column(self, spark: SparkSession, hash_col: Column) -> Column:
        """Return the ``may_hold`` membership test as a Spark expression."""
        single_row_array = pa.ListArray.from_arrays([0, len(self.cells)], self.cells)
        words = spark.createDataFrame(pa.table({"cells": single_row_array})).scalar()
        word = get(words, pmod(shiftright(hash_col, 6), len(self.cells)).cast("int"))
        return bit_get(word, hash_col.bitwiseAND(63).cast("int")) == 1
