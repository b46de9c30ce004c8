"""End-to-end pipeline: extraction, normalisation, gold views and reports, in that order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rosterlake.plans.exporting import SUMMARY_TABLE, export_reports
from rosterlake.plans.extraction import extract
from rosterlake.plans.loading import load_latest
from rosterlake.plans.publishing import publish_gold
from rosterlake.sources.lakehouse import Lakehouse


def run_all(
    lake: Lakehouse, responses_df: DataFrame | None, report_folder: str, now: datetime
) -> DataFrame:
    """Run the four stages and return the exported summary report.

    The stages are idempotent and share state only through storage, so an interrupted run can simply
    be restarted. Extraction is skipped if ``responses_df`` is None. A rejected snapshot does not
    fail the run: the reports then reflect the existing silver tables.
    """
    if responses_df is not None:
        extract(lake, responses_df, now)
    load_latest(lake)
    publish_gold(lake).verify()
    return export_reports(lake, report_folder, now).read(SUMMARY_TABLE)
