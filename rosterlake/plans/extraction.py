"""Extraction job: ingest fetched responses into the bronze archive as snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rosterlake.functions.times import timestamp_literal
from rosterlake.operators.responses import (
    assign_snapshot_ids,
    convert_responses_to_pages,
    exclude_archived_runs,
)
from rosterlake.plans.notices import log_row_warnings
from rosterlake.sources.concurrency import map_concurrently
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.scratch import materialize


def extract(lake: Lakehouse, responses_df: DataFrame, now: datetime) -> DataFrame:
    """Append each run with no failed responses to the archive as one snapshot.

    Returns one row per run with its ``snapshot_id``, or its ``reject_reason`` if it was rejected.
    Rejected runs are also logged and appended to the journal's ``refused_runs`` table. Runs whose
    responses this job has already fully archived are skipped, so it is safe to rerun after a crash
    or on a landing folder that retains old files.
    """
    archived_paths = lake.bronze.paths()
    index_df = lake.bronze.index(archived_paths)
    last_snapshot_id, extracted_count = index_df.selectExpr(
        "max(snapshot_id)", "count(run_id)"
    ).first()
    if extracted_count:
        matched_index_df = index_df.join(
            responses_df.select("run_id").distinct(), "run_id", "left_semi"
        )
        origins_df = lake.bronze.origins(lake.bronze.paths_of(matched_index_df))
        responses_df = exclude_archived_runs(responses_df, origins_df)
    runs_df = materialize(
        assign_snapshot_ids(responses_df, last_snapshot_id or 0), "runs"
    )

    def archive_accepted_runs() -> None:
        if not runs_df.filter("snapshot_id IS NOT NULL").isEmpty():
            lake.bronze.append(
                convert_responses_to_pages(responses_df, runs_df, now),
                after=archived_paths,
            )

    def record_rejected_runs() -> None:
        rejected_df = runs_df.filter("snapshot_id IS NULL").drop("snapshot_id")
        if log_row_warnings("Run refused", rejected_df):
            timestamped_df = rejected_df.withColumn(
                "refused_at", timestamp_literal(now)
            )
            lake.journal.commit(
                lake.journal.current(), append={"refused_runs": timestamped_df}
            )

    map_concurrently(
        lake.spark, lambda step: step(), [archive_accepted_runs, record_rejected_runs]
    )
    return runs_df
