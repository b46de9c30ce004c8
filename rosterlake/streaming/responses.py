"""Streaming jobs that land fetched API responses and monitor source health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    isnull,
    octet_length,
    when,
    window,
)

from rosterlake.functions.aggregates import conditional_counts, sums
from rosterlake.model import (
    BIGINT,
    DOUBLE,
    INT,
    RESPONSE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
    union_all,
)
from rosterlake.operators.joins import prefilter_by_keys
from rosterlake.operators.responses import reject_reason
from rosterlake.sources.formats import Table
from rosterlake.sources.scratch import cached
from rosterlake.sources.store import Properties, TableStore, Version
from rosterlake.streaming.incremental import RunningJob, start_job

LANDING_TABLES = {
    "landed": Table(RESPONSE_SCHEMA),
    "quarantine": Table(schema(RESPONSE_SCHEMA, reject_reason=STRING)),
}

_HEALTH_COUNTS = {
    "responses": "true",
    "timeouts": "status IS NULL",
    "client_errors": "status BETWEEN 400 AND 499",
    "server_errors": "status BETWEEN 500 AND 599",
}
_FAILURE_RATE = "(timeouts + client_errors + server_errors) / responses"

_HEADER = schema(response_id=BIGINT, source=STRING, fetched_at=TIMESTAMP, status=INT)

HEALTH_TABLES = {
    "counted": Table(_HEADER),
    "hourly": Table(
        schema(
            source=STRING,
            hour_start=TIMESTAMP,
            **dict.fromkeys(_HEALTH_COUNTS, BIGINT),
            failure_rate=DOUBLE,
        )
    ),
}


def _get_unprocessed_responses(
    responses_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Deduplicate responses by ``response_id`` and drop those already in ``processed_df``."""
    processed_ids_df = prefilter_by_keys(
        processed_df.select("response_id"), responses_df, ["response_id"]
    )
    return responses_df.dropDuplicates(["response_id"]).join(
        processed_ids_df, "response_id", "left_anti"
    )


def _land_batch(base: Version, batch: DataFrame, progress: Properties) -> None:
    # Cache the validation results so each body is read and validated once, not once per table.
    with cached(batch.select("*", reject_reason())) as validated_df:
        dfs_by_table = {
            "landed": validated_df.filter("reject_reason IS NULL").drop(
                "reject_reason"
            ),
            "quarantine": validated_df.filter("reject_reason IS NOT NULL"),
        }
        # Duplicates get the same validation result, so each table can be deduplicated separately.
        new_rows_by_table = {
            name: _get_unprocessed_responses(df, base.read(name))
            for name, df in dfs_by_table.items()
        }
        base.store.commit(base, append=new_rows_by_table, properties=progress)


def land_responses(
    responses_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Write each response exactly once to ``landed``, or to ``quarantine`` with a reject reason."""
    store = TableStore(responses_df.sparkSession, folder, LANDING_TABLES)
    return start_job("land_responses", responses_df, store, _land_batch, every)


def summarize_landed_runs(landing_version: Version) -> DataFrame:
    """Summarize each run's landed and rejected responses so far, and whether it is archivable."""
    is_landed = isnull("reject_reason")
    return (
        union_all(map(landing_version.read, LANDING_TABLES))
        .groupBy("run_id")
        .agg(
            count_if(is_landed).alias("landed"),
            count("reject_reason").alias("rejected"),
            F.sum(when(is_landed, octet_length("body")).otherwise(0)).alias(
                "landed_bytes"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
            F.every(is_landed).alias("archivable"),
        )
    )


def _update_hourly_counts(hourly_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    new_counts_df = responses_df.groupBy(
        "source", window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(*conditional_counts(_HEALTH_COUNTS))
    return (
        union_all([hourly_df, new_counts_df])
        .groupBy("source", "hour_start")
        .agg(*sums(_HEALTH_COUNTS))
        .withColumn("failure_rate", expr(_FAILURE_RATE))
    )


def _update_health_metrics(
    base: Version, batch: DataFrame, progress: Properties
) -> None:
    new_responses_df = _get_unprocessed_responses(batch, base.read("counted"))
    pending_version = base.store.prepare(base, append={"counted": new_responses_df})
    hourly_df = _update_hourly_counts(
        base.read("hourly"), pending_version.written_since(base, "counted")
    )
    base.store.commit(
        pending_version, replace={"hourly": hourly_df}, properties=progress
    )


def watch_fetch_health(
    responses_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain response, timeout and HTTP error counts per source and hour in ``hourly``."""
    store = TableStore(responses_df.sparkSession, folder, HEALTH_TABLES)
    headers_df = responses_df.select(*_HEADER.names)
    return start_job(
        "watch_fetch_health", headers_df, store, _update_health_metrics, every
    )
