"""Start and await streaming queries, and write their micro-batches exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quaymart.session import settings, state_settings
from quaymart.storage.versioned import VersionedTable
from quaymart.storage.warehouse import Warehouse

STREAMS = "streams"
BatchSink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled jobs. Setting `every` to
    an interval such as "5 minutes" uses a processing-time trigger that polls for new files until stopped.
    """

    files_per_batch: int = 2000
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_queries(
    warehouse: Warehouse, job_name: str, pace: Pace, **writers: DataStreamWriter
) -> None:
    """Run a job's queries concurrently, each checkpointed under its own name. If one fails, stop them all."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    active_queries = []
    try:
        with settings(warehouse.spark, state_settings(warehouse.spark)):
            for name, writer in writers.items():
                checkpoint_path = warehouse.folder(
                    STREAMS, job_name, "checkpoints", name
                )
                active_queries.append(
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(**trigger)
                    .start()
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def make_upsert_sink(table: VersionedTable) -> BatchSink:
    """Return a sink for update-mode aggregations that upserts each micro-batch in a single commit."""
    return _make_idempotent_sink(table, table.upsert)


def make_overwrite_sink(table: VersionedTable) -> BatchSink:
    """Return a sink for complete-mode aggregations that overwrites the table with each micro-batch."""
    return _make_idempotent_sink(table, table.replace)


def make_append_writer(df: DataFrame, uri: str) -> DataStreamWriter:
    """Return a writer that appends to a Parquet directory exactly once. Readers see only committed batches."""
    return df.writeStream.format("parquet").option("path", uri)


def _make_idempotent_sink(table: VersionedTable, commit: BatchSink) -> BatchSink:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_commit():
            commit(batch_df, batch_id)
        else:
            # This batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()

    return write_batch
