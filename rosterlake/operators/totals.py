"""Control totals for table reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def compute_control_totals(
    keys: Sequence[str], measures: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Compute ``row_count`` and ``total`` for each single-column DataFrame, labelled by ``keys``.

    All DataFrames share one aggregation. An empty DataFrame still produces a row of zeros.
    """
    combined_df = reduce(
        lambda acc, df: acc.union(df),
        (df.selectExpr(str(index), "*") for index, df in enumerate(measures.values())),
    ).toDF("frame_no", "value")
    totals = combined_df.groupBy("frame_no").agg(
        count("*").alias("rows"), F.sum("value").alias("sum")
    )
    key_table = pa.table(
        [range(len(measures)), *zip(*measures, strict=True)], ["frame_no", *keys]
    )
    return (
        combined_df.sparkSession.createDataFrame(key_table)
        .join(totals, "frame_no", "left")
        .selectExpr(
            *keys, "coalesce(rows, 0) AS row_count", "coalesce(sum, 0) AS total"
        )
    )
