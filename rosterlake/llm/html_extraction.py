"""Extract the main text of web pages by classifying text blocks with a decision tree.

See Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010).
Each block is classified using the word counts and link densities of the block and its two
neighbours, plus a few markup features. Python is only used to parse pages into blocks. The tree and
its features are Spark expressions, and training and inference share the same feature definitions.
"""

from __future__ import annotations

from importlib.resources import files

import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rosterlake.llm.arrays import RaggedArray
from rosterlake.llm.decision_tree import Tree, fit_tree, verdict
from rosterlake.llm.html_blocks import TextBlock, extract_text_blocks
from rosterlake.llm.rows import pack_row, unpack_rows
from rosterlake.llm.tasks import map_texts, prepare_workers

MAX_TRAINING_BLOCKS = 100_000

_BLOCK_METRICS = TextBlock._fields[1:]
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string()} | dict.fromkeys(_BLOCK_METRICS, pa.float64()))
)


def _page_has_article(blocks_col: str) -> Column:
    """Check whether any block is mostly inside article markup and not mostly boilerplate or links."""
    return exists(
        blocks_col,
        lambda block: (block.article > 0.5)
        & (block.furniture + block.link_density < 0.5),
    )


def _build_block_features(block: Column, position: Column) -> dict[str, Column]:
    """Build the feature expressions for the ``block`` at ``position`` in the ``blocks`` column."""
    features = {name: block[name] for name in _BLOCK_METRICS}
    features["beside_article"] = when(col("has_article"), 1 - block.article).otherwise(
        0
    )
    for prefix, offset in (("previous", -1), ("next", 1)):
        neighbour = get("blocks", position + offset)
        features[f"{prefix}_words"] = coalesce(neighbour.words, lit(0))
        features[f"{prefix}_link_density"] = coalesce(neighbour.link_density, lit(0))
    return features


def load_example_blocks(spark: SparkSession) -> DataFrame:
    """Load a small dataset of synthetic, hand-labelled blocks covering common page layouts."""
    with files(__package__).joinpath("labelled_blocks.csv").open("rb") as csv_file:
        return spark.createDataFrame(pyarrow.csv.read_csv(csv_file))


def train_block_tree(
    labelled_df: DataFrame,
    max_depth: int = 8,
    min_samples_leaf: int = 2,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> Tree:
    """Train a tree to predict ``content`` from a hash-based sample of up to ``max_blocks`` blocks.

    ``labelled_df`` must contain every block of its pages, with ``page``, ``position``, ``content``
    and the numeric fields of ``TextBlock``. Unlabelled blocks are only used for neighbour features.
    If there are no labels, the tree classifies every block as content.
    """
    blocks_col = sort_array(
        collect_list(struct("position", "content", *_BLOCK_METRICS))
    )
    features = _build_block_features(col("block"), col("place"))
    sample = (
        labelled_df.groupBy("page")
        .agg(blocks_col.alias("blocks"))
        .withColumn("has_article", _page_has_article("blocks"))
        .select("*", posexplode("blocks").alias("place", "block"))
        .withColumns(features | {"content": col("block.content").cast("boolean")})
        .select(xxhash64("page", "place").alias("draw"), "content", *features)
        .dropna()
        .orderBy("draw")
        .limit(max_blocks)
        .toArrow()
    )
    feature_arrays = {name: sample[name].to_numpy() for name in features}
    return fit_tree(
        feature_arrays, sample["content"].to_numpy(), max_depth, min_samples_leaf
    )


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the content blocks of each page's full ``html``, one per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    No shuffle is required. Null or empty pages and pages without content produce an empty string,
    and malformed markup is parsed on a best-effort basis. Each row, including duplicates, is
    processed independently, and no other columns are read. An existing ``text`` column is
    replaced. Empty input returns an empty DataFrame.
    """
    prepare_workers(pages_df.sparkSession)

    def parse_pages(html_batch: RaggedArray) -> pa.Array:
        decoded = (
            raw_html.tobytes().decode("utf-8-sig", "replace") for raw_html in html_batch
        )
        return pa.array(
            [extract_text_blocks(html) for html in decoded], _BLOCKS_ARROW_TYPE
        )

    blocks_col = map_texts(
        parse_pages, from_arrow_type(_BLOCKS_ARROW_TYPE).simpleString(), "html"
    )
    parsed_df = pages_df.select(pack_row(), blocks_col.alias("blocks"))
    content_blocks = F.filter(
        "blocks",
        lambda block, position: verdict(tree, _build_block_features(block, position)),
    )
    # Use a generator (explode) so this is evaluated once per page. Spark would inline a plain
    # projection into the filter predicate and re-evaluate it for every block.
    has_article = explode(array(_page_has_article("blocks")))
    text_col = array_join(content_blocks.getField("text"), "\n")
    return unpack_rows(parsed_df.withColumn("has_article", has_article), text=text_col)
