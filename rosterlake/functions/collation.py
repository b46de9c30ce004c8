"""String comparison that ignores case, accents and trailing spaces.

The collation is applied only to grouping and sort keys. Stored and returned strings keep the
default collation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import collate

from rosterlake.functions.sql_text import format_literals

COLLATION = "UNICODE_CI_AI_RTRIM"


def folded(text: Column | str) -> Column:
    """Return ``text`` as a collated key that ignores case, accents and trailing spaces."""
    return collate(text, COLLATION)


def label_rank_sql(label: str, ordered_labels: Sequence[str]) -> str:
    """Return SQL for the 1-based rank of ``label`` in ``ordered_labels``; 0 if null or absent."""
    labels_sql = f"CAST(array({format_literals(ordered_labels)}) AS array<string collate {COLLATION}>)"
    return f"coalesce(array_position({labels_sql}, {label} COLLATE {COLLATION}), 0)"
