"""Source freshness and duplicate payload metrics, computed without parsing the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    row_number,
    struct,
)

from rosterlake.model import SNAPSHOT_KEY


def compute_source_freshness(archive: DataFrame) -> DataFrame:
    """Return each source's latest snapshot, lag, longest gap and late-arriving snapshot count."""
    source_window = Window.partitionBy("source")
    preceding_window = source_window.orderBy(
        "snapshot_id", "extraction_date"
    ).rowsBetween(Window.unboundedPreceding, -1)
    snapshots = (
        archive.select("source", *SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "previous": lag("extraction_date").over(
                    source_window.orderBy(*SNAPSHOT_KEY)
                ),
                "late": F.max("extraction_date").over(preceding_window)
                > col("extraction_date"),
            }
        )
    )
    source_stats = snapshots.groupBy("source").agg(
        count("*").alias("snapshot_count"),
        max_by("snapshot_id", struct(*SNAPSHOT_KEY)).alias("latest_snapshot_id"),
        F.max("extraction_date").alias("last_update"),
        expr("max(extraction_date - previous) AS longest_gap"),
        count_if("late").alias("late_snapshots"),
    )
    return source_stats.selectExpr(
        "source",
        "snapshot_count",
        "latest_snapshot_id",
        "last_update",
        "(max(last_update) OVER () - last_update) div INTERVAL 1 SECOND AS behind_seconds",
        "longest_gap div INTERVAL 1 SECOND AS longest_gap_seconds",
        "late_snapshots",
    )


def count_duplicate_payloads(archive: DataFrame) -> DataFrame:
    """Count the pages and bytes per snapshot, and how many of them duplicate an earlier page.

    Pages are compared by SHA-256 to avoid shuffling payloads. Duplicates within a snapshot are
    aggregated first, so even a very frequent payload contributes only one row per snapshot.
    """
    digest_counts = archive.groupBy(
        *SNAPSHOT_KEY,
        expr("unhex(sha2(payload, 256)) AS digest"),
        expr("octet_length(payload) AS size"),
    ).count()
    is_first_occurrence = (
        row_number().over(Window.partitionBy("digest").orderBy(*SNAPSHOT_KEY)) == 1
    )
    return (
        digest_counts.withColumn(
            "repeats", col("count") - is_first_occurrence.cast("bigint")
        )
        .groupBy("snapshot_id", "extraction_date")
        .agg(
            expr("sum(count) AS page_count"),
            expr("sum(count * size) AS payload_bytes"),
            expr("sum(repeats) AS repeated_pages"),
            expr("sum(repeats * size) AS repeated_bytes"),
        )
    )
