"""Tests for tracing silver rows back to their source pages in bronze."""

from __future__ import annotations

from pyspark.sql.functions import length

from rosterlake.model import PAGE_SCHEMA
from rosterlake.operators.provenance import _with_digest, trace_provenance
from tests.support import (
    to_multiset,
    catalogue,
    day,
    entry,
    make_df,
    make_snapshot_rows,
)


def test_digest_is_sixteen_bytes_regardless_of_value_length(spark):
    silver = catalogue(spark, [(1, None)], [(1, 1, "Dash", "long " * 1000)])
    assert to_multiset(
        _with_digest(silver.stacked()).select(length("digest"))
    ) == to_multiset([(16,), (16,)])


def test_provenance_distinguishes_nulls_duplicates_and_near_identical_values(spark):
    long_text = "long " * 1000
    silver = catalogue(
        spark,
        entities=[(1, "Ada"), (1, "Ada"), (2, "Bo", ""), (None, "Cy")],
        powers=[(1, 1, "", None), (2, 1, "Dash", long_text + "a")],
        gadgets=[(1, 1, "", None)],
    )
    ada = entry(1, powers=[(1,), (2, "Dash", long_text + "b"), (None, "Idless")])
    pages = make_snapshot_rows(
        1, day(1), [entry(2, "Bo"), ada, ada]
    ) + make_snapshot_rows(2, day(2), [], [ada])
    provenance = ("catalog", 1, 0, 1, day(2))
    null_provenance = (None,) * 5
    assert to_multiset(
        trace_provenance(silver, make_df(spark, PAGE_SCHEMA, pages))
    ) == to_multiset(
        [
            ("entity", 1, "traced", 3, 3, *provenance),
            ("entity", 2, "other_values", 1, 0, *null_provenance),
            ("entity", None, "not_archived", 0, 0, *null_provenance),
            ("power", 1, "traced", 3, 3, *provenance),
            ("power", 2, "other_values", 3, 0, *null_provenance),
            ("gadget", 1, "not_archived", 0, 0, *null_provenance),
        ]
    )
