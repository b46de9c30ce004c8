"""Exactly-once processing of a stream into stored tables.

Rows and their duplicates can arrive months late, so no watermark could safely evict state. The
jobs therefore persist their state in Parquet tables instead of on the executors. This also lets
each micro-batch combine duplicate keys map-side before the shuffle, which the streaming
deduplication and join operators do not do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlake.sources.store import Properties, TableStore, Version

# Commits a micro-batch on top of a version, together with the given progress properties.
BatchHandler = Callable[[Version, DataFrame, Properties], object]


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and the table store it writes to."""

    query: StreamingQuery
    store: TableStore

    def finish(self) -> Version:
        """Wait for the query to terminate and return the store's latest version."""
        self.query.awaitTermination()
        return self.store.current()


def start_job(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    batch_handler: BatchHandler,
    every: str | None = None,
) -> RunningJob:
    """Run ``batch_handler`` on each micro-batch, resuming from the progress saved in the store.

    ``every`` is a trigger interval such as ``1 minute``. If omitted, the job processes all
    available data and stops. The batch ID is committed atomically with the tables, so a batch that
    Spark replays after a crash is detected and skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        base = store.compact(store.current())
        if batch_id > base.properties.get(name, -1):
            batch_handler(base, batch, {name: batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (store.root / "_progress" / name).uri)
        .trigger(**trigger)
        .start()
    )
    return RunningJob(query, store)
