"""UTC timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, make_dt_interval


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop fractional seconds. Avoids ``date_trunc``, which converts via the session time zone."""
    return timestamp - make_dt_interval(secs=extract(lit("SECOND"), timestamp) % 1)
