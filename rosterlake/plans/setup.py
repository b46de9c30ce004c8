"""Setup job: initialise the lakehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rosterlake.plans.publishing import publish_gold
from rosterlake.sources.lakehouse import Lakehouse


def set_up_layers(spark: SparkSession, root: str, reset: bool = False) -> Lakehouse:
    """Create the layer tables at ``root`` and the gold views over them. Idempotent."""
    lake = Lakehouse.initialise(spark, root, reset)
    publish_gold(lake)
    return lake
