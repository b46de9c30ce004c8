"""Logging helpers for records that a job rejects or quarantines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("rosterlake")


def log_row_warnings(message: str, df: DataFrame) -> int:
    """Log a warning for each row, such as a run or a snapshot, and return the row count."""
    count = 0
    for count, row in enumerate(df.toLocalIterator(), 1):
        details = ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        logger.warning("%s: %s", message, details)
    return count
