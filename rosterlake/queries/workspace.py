"""Scratch lakehouses seeded from a data folder, for running jobs without modifying their inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from rosterlake.model import Catalogue
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.tables import read_bronze, read_silver, get_table_path

# Default run timestamp for the queries, fixed so that results are reproducible.
RUN_TIME = datetime(2024, 7, 1)


def create_lakehouse_from_copy(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Lakehouse:
    """Create a lakehouse at ``root`` or in a scratch folder, copying in the input tables."""
    lake = Lakehouse.initialise(spark, root or create_scratch_folder(spark, "layers"))
    lake.bronze.append(read_bronze(spark, data_dir))
    lake.silver.commit(
        lake.silver.current(), append=read_silver(spark, data_dir).tables()
    )
    return lake


def create_lakehouse_in_place(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Lakehouse:
    """Create a lakehouse at ``root`` or in a scratch folder, reading the input tables in place."""
    return Lakehouse.adopt(
        spark,
        root or create_scratch_folder(spark, "layers"),
        bronze=get_table_path(data_dir, "bronze_pages"),
        silver={
            name: get_table_path(data_dir, f"silver_{name}")
            for name in Catalogue._fields
        },
    )
