"""Helpers for joining per-document results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from rosterlake.operators.bitmaps import HashBitmap
from rosterlake.operators.joins import get_broadcast_threshold, fits_broadcast


def document_key() -> Column:
    """Build the ``doc`` join key from the id and text hash, so ids may be null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    remaining = dict(result_columns)
    columns = [
        (
            remaining.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining
            else col("row").getField(name).alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in remaining.items())
    )


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``rows`` as a top-level column."""
    packed = rows.select(pack_row(), struct_col.alias("result"))
    field_names = packed.schema["result"].dataType.names
    return unpack_rows(
        packed, **{name: col("result").getField(name) for name in field_names}
    )


def join_doc_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Pack ``docs`` and join them to ``results``, a materialized table with one row per ``doc``.

    If the measured size of ``results`` allows a broadcast join, no text is shuffled. Otherwise its
    ids are hashed into a broadcast-sized bitmap, which lets most unmatched documents skip the
    shuffle. All documents are shuffled only when the bitmap is too saturated to be selective.
    """
    rows = docs.select(pack_row(), document_key())
    if fits_broadcast(results):
        return rows.join(broadcast(results), "doc", how)
    id_hash = xxhash64("doc.doc_id")
    hinted_results = results.hint("merge")
    bitmap = HashBitmap.of(results, id_hash, get_broadcast_threshold(docs.sparkSession))
    if bitmap.fill > 0.5:
        return rows.join(hinted_results, "doc", how)
    may_match = bitmap.may_hold_column(docs.sparkSession, id_hash)
    joined = rows.filter(may_match).join(hinted_results, "doc", how)
    if how == "inner":
        return joined
    return joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys of the materialized ``rejected`` table."""
    return unpack_rows(join_doc_results(docs, rejected.select("doc"), "left_anti"))
