"""Ratios with explicit rounding: exact half-up in views, floating-point half-even in text.

Operands are SQL expressions that evaluate to non-negative integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exact_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for the ratio rounded half up; null if the denominator is 0.

    Rounding uses integer arithmetic because a double cannot represent a tie such as 1.005 exactly.
    """
    scale = 10**places
    scaled_numerator = (
        f"CAST({numerator} AS decimal(20, 0)) * {2 * scale} + ({denominator})"
    )
    return f"(({scaled_numerator}) div nullif(2 * ({denominator}), 0)) / {scale}D"


def percentage(count: str, total: str) -> str:
    """Return SQL for ``count`` as a percentage of ``total``, rounded half up to two decimals."""
    return exact_ratio_sql(f"100 * ({count})", total, places=2)


def format_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Format the floating-point ratio as ``printf`` would; null if the denominator is 0."""
    return expr(
        f"format_number(try_divide({numerator}, {denominator}), '0.{'0' * places}')"
    )
