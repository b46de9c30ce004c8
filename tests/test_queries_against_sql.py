"""Tests that each query with a DuckDB reference statement returns the same columns and rows."""

from __future__ import annotations

from importlib import import_module

import pytest

from rosterlake.operators.snapshots import EmptyArchiveError
from rosterlake.session import session_settings
from tests.support import to_multiset, run_sql

QUERY_MODULES = (
    "jobs",
    "upkeep",
    "archive",
    "staging",
    "gold",
    "reports",
    "history",
    "streams",
)
QUERIES_REQUIRING_SNAPSHOT = {
    "bronze_latest",
    "gold_serving",
    "medallion_run",
    "silver_load",
    "silver_load_recovery",
    "silver_mirror_sync",
}


def _iter_query_cases():
    for module_name in QUERY_MODULES:
        query_module = import_module(f"rosterlake.queries.{module_name}")
        for name, statement in vars(
            import_module(f"rosterlake.queries.{module_name}_sql")
        ).items():
            if name.isupper() and hasattr(query_module, name.lower()):
                yield pytest.param(
                    getattr(query_module, name.lower()), statement, id=name.lower()
                )


parametrize_all_queries = pytest.mark.parametrize(
    ("query", "statement"), list(_iter_query_cases())
)


def assert_matches_sql(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    expected_columns, expected_rows = run_sql(data_dir, statement)
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)
    return expected_rows


@parametrize_all_queries
def test_matches_sql_on_generated_tables(spark, sample_dir, query, statement):
    assert assert_matches_sql(spark, sample_dir, query, statement)


@parametrize_all_queries
def test_matches_sql_on_edge_case_tables_with_large_data_settings(
    spark, awkward_dir, as_if_large, query, statement
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert assert_matches_sql(spark, awkward_dir, query, statement)


@parametrize_all_queries
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, query, statement):
    if query.__name__ in QUERIES_REQUIRING_SNAPSHOT:
        with pytest.raises(EmptyArchiveError):
            query(spark, empty_dir)
    else:
        assert_matches_sql(spark, empty_dir, query, statement)
