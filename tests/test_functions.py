"""Tests for the rounding, timestamp, collation and SQL quoting helpers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import expr

from rosterlake.functions.collation import label_rank_sql
from rosterlake.functions.numbers import exact_ratio_sql, percentage, format_ratio
from rosterlake.functions.sql_text import quote_identifier, literal
from rosterlake.functions.times import timestamp_literal, truncate_to_seconds
from rosterlake.model import BIGINT, STRING, TIER_ORDER, schema
from rosterlake.session import session_settings
from tests.support import make_df, collect_rows

PAIR_SCHEMA = schema(n=BIGINT, d=BIGINT)
PAIRS = [
    (n, d) for d in (1, 3, 8, 16, 20, 32, 40, 200, 2000, 20_000) for n in range(260)
]
PAIRS += [(10**15 + 1, 2 * 10**15), (123_456_789, 8)]


def _divide_half_up(numerator: int, denominator: int, places: int) -> float:
    return float(
        (Decimal(numerator) / denominator).quantize(
            Decimal(10) ** -places, ROUND_HALF_UP
        )
    )


def test_percentage_and_ratio_are_exact_and_round_half_up(spark):
    result_df = make_df(spark, PAIR_SCHEMA, PAIRS).selectExpr(
        percentage("n", "d"), exact_ratio_sql("n", "d", 4)
    )
    assert collect_rows(result_df) == [
        (_divide_half_up(100 * n, d, 2), _divide_half_up(n, d, 4)) for n, d in PAIRS
    ]


def test_format_ratio_matches_printf(spark):
    result_df = make_df(spark, PAIR_SCHEMA, PAIRS).select(
        format_ratio("n", "d", 1), format_ratio("n", "d", 2)
    )
    assert collect_rows(result_df) == [
        (f"{n / d:.1f}", f"{n / d:.2f}") for n, d in PAIRS
    ]


def test_division_by_zero_returns_null(spark):
    ratio_cols = expr(percentage("n", "d")), format_ratio("n", "d", 2)
    result_df = make_df(spark, PAIR_SCHEMA, [(1, 0)]).select(*ratio_cols)
    assert collect_rows(result_df) == [(None, None)]


def test_timestamps_ignore_session_time_zone(spark):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    berlin_time = datetime(2024, 3, 10, 3, 30, tzinfo=timezone(timedelta(hours=1)))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result_df = spark.range(1).select(
            truncate_to_seconds(timestamp_literal(new_york_dst_gap_time)),
            timestamp_literal(berlin_time),
        )
        assert collect_rows(result_df) == [
            (datetime(2024, 3, 10, 2, 30, 59), datetime(2024, 3, 10, 2, 30))
        ]


def test_tier_rank_ignores_case_accents_and_trailing_but_not_leading_spaces(spark):
    expected = {
        "Common": 1,
        "épic  ": 4,
        "ULTRA LEGENDARY": 7,
        " Epic": 0,
        "": 0,
        None: 0,
    }
    tiers_df = make_df(spark, schema(tier=STRING), [(tier,) for tier in expected])
    assert (
        dict(tiers_df.selectExpr("tier", label_rank_sql("tier", TIER_ORDER)).collect())
        == expected
    )


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's \\ `a`;\n\n{line}"
    result_df = spark.sql(f"SELECT {literal(text)} AS {quote_identifier(text)}")
    assert result_df.first().asDict() == {text: text}
