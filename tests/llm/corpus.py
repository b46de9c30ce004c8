"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlake.sources.tables import get_table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's   WE'LL  they'd.\n\n  x  y  z  　end  ",
    "ΟΔΥΣΣΕΥΣ İ. İstanbul, ǅ é ́ ß ﬁ 123 ٣ ½ x\x1c y\x85 z",
    "日本語のテキスト。 😀👩‍👩‍👧 \x00 nul",
    "a  <|endoftext|>  b<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "stop., go,. é, à. ... ,,, 1.5, x.'s",
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "row",
    "doc",
    "result",
    "data",
    "offset",
    "count",
    "start",
    "node",
    "shard",
    "cut",
]


def prose(seed: int, num_words: int) -> str:
    """Generate random words varied enough that texts with different seeds share no phrases."""
    rng, alphabet = Random(seed), "abcdefghé"
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and ``output_cols``."""
    return df.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *output_cols]}
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(get_table_path(data_dir, name), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return conn.sql(statement).fetchall()
