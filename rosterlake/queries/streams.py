"""Streaming jobs that run until all available input in the data folder has been processed.

``folder`` holds a job's tables and checkpoints. Rerunning with the same folder processes only new
files. If it is omitted, the job starts from the beginning in a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import ABILITY_KINDS
from rosterlake.queries.workspace import create_lakehouse_in_place
from rosterlake.sources.lakehouse import Lakehouse, read_catalogue
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.tables import (
    read_abilities,
    read_entities,
    stream_staged,
    stream_table,
)
from rosterlake.streaming.feeds import (
    announce_new_abilities,
    track_categories,
    watch_orphans,
)
from rosterlake.streaming.responses import (
    land_responses,
    summarize_landed_runs,
    watch_fetch_health,
)
from rosterlake.streaming.silver import follow_archive

# Maximum files per micro-batch, for jobs where arrival order does not matter.
FILES_PER_BATCH = 5000


def silver_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge snapshots into silver in arrival order and return the union of the three tables.

    A snapshot is skipped if it fails load validation or arrives after one with a later date. Files
    added after the first call are held back until there is a ``_SUCCESS`` marker at least as recent.
    """
    root = folder or create_scratch_folder(spark, "layers")
    try:
        lake = Lakehouse.open(spark, root)
    except FileNotFoundError:
        lake = create_lakehouse_in_place(spark, data_dir, root)
    return read_catalogue(follow_archive(lake).finish()).stacked()


def stream_response_landing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land valid responses, quarantine failed ones and return a summary per run.

    Responses are deduplicated regardless of how late a duplicate arrives. A run is ``archivable``
    as long as none of its responses was rejected.
    """
    responses_df = stream_table(spark, data_dir, "api_responses", FILES_PER_BATCH)
    job = land_responses(
        responses_df, folder or create_scratch_folder(spark, "landing")
    )
    return summarize_landed_runs(job.finish())


def stream_fetch_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count responses, timeouts and HTTP errors per source and hour.

    Each response is counted once, in the hour it was fetched, no matter how late it arrives.
    """
    responses_df = stream_table(spark, data_dir, "api_responses", FILES_PER_BATCH)
    job = watch_fetch_health(
        responses_df, folder or create_scratch_folder(spark, "health")
    )
    return job.finish().read("hourly")


def stream_category_distribution(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the category distribution of the silver entities after applying the staged stream.

    Each entity takes the category of its latest row, so late data never overwrites a newer value.
    """
    job = track_categories(
        read_entities(spark, data_dir),
        stream_table(spark, data_dir, "staged_entity", FILES_PER_BATCH),
        folder or create_scratch_folder(spark, "categories"),
    )
    return job.finish().read("distribution")


def stream_new_abilities(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit one announcement for each power or gadget that is new to the catalogue.

    The first row to arrive is emitted and is never updated or emitted again.
    """
    job = announce_new_abilities(
        read_abilities(spark, data_dir, "silver"),
        stream_staged(spark, data_dir, ABILITY_KINDS),
        folder or create_scratch_folder(spark, "announcements"),
    )
    return job.finish().read("announcements")


def stream_orphan_abilities(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return staged ability rows that have no parent entity row in the same staged batch.

    The two rows can arrive in either order, since unmatched abilities never expire.
    """
    staged_df = stream_staged(
        spark, data_dir, ("entity", *ABILITY_KINDS), FILES_PER_BATCH
    )
    job = watch_orphans(staged_df, folder or create_scratch_folder(spark, "orphans"))
    return job.finish().read("unmatched")
