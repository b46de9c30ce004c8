"""Validation of fetched responses and their conversion to archive pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    when,
)

from rosterlake.functions.json_text import is_valid_json
from rosterlake.functions.times import timestamp_literal, truncate_to_seconds
from rosterlake.model import PAGE_SCHEMA
from rosterlake.operators.joins import SkewAwareLookup, prefilter_by_keys
from rosterlake.sources.scratch import materialize


def reject_reason() -> Column:
    """Return the first of ``no_response``, ``http_error``, ``invalid_json`` to apply, else null."""
    status = col("status")
    return (
        when(status.isNull(), "no_response")
        .when(status.between(400, 599), "http_error")
        .when(~is_valid_json(col("body")), "invalid_json")
        .alias("reject_reason")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response with its ``reject_reason`` and whether its whole run passed."""
    checked_df = responses.select("response_id", "run_id", "status", reject_reason())
    validation_results = materialize(checked_df.distinct(), "verdicts")
    runs = validation_results.groupBy("run_id").agg(
        expr("count(reject_reason) = 0 AS run_accepted")
    )
    joined_df = SkewAwareLookup(runs, ["run_id"]).join(validation_results)
    return joined_df.select(*validation_results.columns, "run_accepted")


def exclude_archived_runs(responses: DataFrame, archived_pages: DataFrame) -> DataFrame:
    """Filter out the runs whose responses are all present in ``archived_pages``.

    If a late response arrived after a run was archived, all of that run's responses are kept.
    """
    join_keys = ["run_id", "response_id", "source"]
    archived_df = prefilter_by_keys(
        archived_pages.withColumnRenamed("page_no", "response_id"), responses, join_keys
    )
    unarchived_keys = (
        responses.select(join_keys).distinct().join(archived_df, join_keys, "left_anti")
    )
    pending_runs = materialize(unarchived_keys.select("run_id").distinct(), "runs")
    return SkewAwareLookup(pending_runs, ["run_id"]).join(responses, "left_semi")


def assign_snapshot_ids(responses: DataFrame, last_snapshot_id: int) -> DataFrame:
    """Return each run's ``extraction_date`` and either a ``snapshot_id`` or a ``reject_reason``.

    Runs with no failed responses are numbered in ``run_id`` order after ``last_snapshot_id``.
    """
    # min() on strings would force Spark to sort the response bodies; the set has at most 3 values.
    runs = responses.groupBy("run_id").agg(
        truncate_to_seconds(F.max("fetched_at")).alias("extraction_date"),
        array_min(collect_set(reject_reason())).alias("reject_reason"),
    )
    is_accepted = isnull("reject_reason")
    running_count = count_if(is_accepted).over(Window.orderBy("run_id"))
    return runs.withColumn(
        "snapshot_id", when(is_accepted, running_count + last_snapshot_id)
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by run and response id, shuffling only the bodies of duplicates."""
    keys = ["run_id", "response_id"]
    duplicate_lookup = SkewAwareLookup(
        materialize(responses.groupBy(keys).count().filter("count > 1"), "ids"), keys
    )
    deduplicated_df = duplicate_lookup.join(responses, "left_semi").dropDuplicates(keys)
    return duplicate_lookup.join(responses, "left_anti").unionByName(deduplicated_df)


def convert_responses_to_pages(
    responses: DataFrame, runs: DataFrame, archived_at: datetime
) -> DataFrame:
    """Convert each distinct response of the accepted ``runs`` to a page with its body unchanged."""
    snapshots = runs.filter("snapshot_id IS NOT NULL").drop("reject_reason")
    return (
        SkewAwareLookup(snapshots, ["run_id"])
        .join(_deduplicate_responses(responses))
        .withColumnsRenamed({"response_id": "page_no", "body": "payload"})
        .withColumn("created_at", timestamp_literal(archived_at))
        .select(*PAGE_SCHEMA.names, "run_id")
    )
