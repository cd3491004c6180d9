"""Helpers for building and running the streaming queries that maintain a live table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources.batch_tables import KeyedTable, Partitioning


@dataclass(frozen=True)
class LiveTable:
    """A table and the stream writers that maintain it. `read` returns its rows as of the last committed batch."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger and return them. They run until stopped."""
        return [writer.trigger(processingTime=every).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process all available data, then stop the queries."""
        queries = []
        try:
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in self.writers
            )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def open_keyed_table(
    spark: SparkSession,
    target: str,
    keys: Sequence[str],
    partitioning: Partitioning | None = None,
) -> KeyedTable:
    """Open the keyed table in a job's `target` directory, which also holds its checkpoint."""
    return KeyedTable(spark, f"{target}/table", keys, partitioning)


def _checkpointed_writer(df: DataFrame, target: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{target}/checkpoint")


def for_each_batch(
    df: DataFrame, target: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each cached batch and its ID to `process_batch`. Interrupted batches are replayed."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return _checkpointed_writer(df, target).foreachBatch(process_cached_batch)


def live_aggregate(
    agg_df: DataFrame, target: str, keys: Sequence[str], partitioning: Partitioning
) -> LiveTable:
    """Materialise a streaming aggregation by `keys`. Spark manages the state, and each batch upserts changed rows."""
    table = open_keyed_table(agg_df.sparkSession, target, keys, partitioning)
    return LiveTable(
        [
            _checkpointed_writer(agg_df, target)
            .outputMode("update")
            .foreachBatch(table.upsert)
        ],
        table.read,
    )
