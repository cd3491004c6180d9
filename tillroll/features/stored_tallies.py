"""Persisted daily and per-store aggregates of all processed scans, used to update scan features incrementally.

Medians and rankings cannot be updated from their previous values, but the underlying aggregates can be merged.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.features.preferences import merge_store_visits, tally_store_visits
from tillroll.features.scan_activity import build_features_from_aggregates
from tillroll.features.visits import merge_visit_days, tally_visit_days
from tillroll.operators.frames import union_by_name
from tillroll.rules import CUSTOMER
from tillroll.sources.batch_tables import BatchLog, Partitioning
from tillroll.sources.tables import Sources

# The kept scan columns required to compute the aggregates.
AGGREGATE_INPUT_COLUMNS = (
    CUSTOMER,
    "createdAt",
    "visitDate",
    "response",
    "accepted",
    "amount",
    "retailerId",
    "mallId",
)


class AggregateStore:
    """Stores daily and per-store aggregates in two batch logs under `base_path`, partitioned by customer."""

    def __init__(self, spark: SparkSession, base_path: str, partitioning: Partitioning):
        self._partitioning = partitioning
        self._logs = {
            tally_visit_days: BatchLog(
                spark, f"{base_path}/visit_days", partitioning, merge_visit_days
            ),
            tally_store_visits: BatchLog(
                spark, f"{base_path}/store_visits", partitioning, merge_store_visits
            ),
        }

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the id of the latest batch committed to both logs, or None if there is none."""
        batch_ids = [log.last_batch(before) for log in self._logs.values()]
        return None if None in batch_ids else min(batch_ids)

    def add(self, scans: DataFrame, batch_id: int) -> None:
        for aggregate_fn, log in self._logs.items():
            log.append(aggregate_fn(scans), batch_id)

    def features_with(
        self, scans: DataFrame, batch_id: int, tables: Sources
    ) -> DataFrame:
        """Compute features for the customers in `scans` from those kept scans and all batches before `batch_id`.

        Only the partitions containing these customers are read. A high-volume customer is not a hot key here: each of
        the few stored runs has at most one row for that customer per day, or per store and mall.
        """
        customers = scans.select(CUSTOMER).distinct()
        partitions = self._partitioning.touched_by(scans)

        def union_with_history(new_aggregates: DataFrame, log: BatchLog) -> DataFrame:
            if log.last_batch(before=batch_id) is None:
                return new_aggregates
            return union_by_name(
                [
                    new_aggregates,
                    log.read(batch_id, partitions).join(
                        customers, CUSTOMER, "left_semi"
                    ),
                ]
            )

        visit_days, store_visits = (
            union_with_history(aggregate_fn(scans), log)
            for aggregate_fn, log in self._logs.items()
        )
        return build_features_from_aggregates(
            merge_visit_days(visit_days), merge_store_visits(store_visits), tables
        )
