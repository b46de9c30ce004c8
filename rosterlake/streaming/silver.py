"""Incremental updates to the silver layer as snapshots land in the bronze archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from rosterlake.operators.snapshots import parse_entries_with_checks
from rosterlake.plans.loading import (
    filter_accepted_entries,
    commit_merge,
    build_load_log,
    merge_backlog,
)
from rosterlake.sources.lakehouse import Lakehouse, read_catalogue
from rosterlake.sources.scratch import working_tables
from rosterlake.sources.store import Properties, Version
from rosterlake.streaming.incremental import RunningJob, start_job


def _flag_late_snapshots(log_df: DataFrame, previous_log_df: DataFrame) -> DataFrame:
    """Set ``outcome`` to ``late`` for snapshots that arrived after one with a later date."""
    previous_max_date = previous_log_df.agg(F.max("extraction_date")).scalar()
    running_max_date = F.max("extraction_date").over(
        Window.orderBy("snapshot_id", "extraction_date")
    )
    is_late = col("extraction_date") < greatest(previous_max_date, running_max_date)
    return log_df.withColumn("outcome", when(is_late, "late").otherwise(col("outcome")))


def _load_new_snapshots(base: Version, pages: DataFrame, progress: Properties) -> None:
    with working_tables(pages.sparkSession, "arrivals") as materialize:
        entries_df = materialize(parse_entries_with_checks(pages))
        log_df = materialize(
            _flag_late_snapshots(build_load_log(entries_df), base.read("load_log"))
        )
        accepted_df = filter_accepted_entries(entries_df, log_df)
        if log_df.filter("outcome = 'loaded'").isEmpty():
            base.store.commit(base, append={"load_log": log_df}, properties=progress)
        else:
            commit_merge(
                base, merge_backlog(read_catalogue(base), accepted_df), log_df, progress
            )


def follow_archive(lake: Lakehouse, every: str | None = None) -> RunningJob:
    """Merge each snapshot into silver as it arrives, in ``snapshot_id`` order.

    A snapshot is skipped if it fails load validation or arrives after a newer one; the ``load_log``
    table records the reason. The archive emits only fully written snapshots, and the result does
    not depend on micro-batch boundaries. Complete deliveries to an adopted (external) folder are
    ingested when the job starts.
    """
    lake.bronze.take_deliveries()
    return start_job(
        "follow_archive", lake.bronze.stream(), lake.silver, _load_new_snapshots, every
    )
