"""Streaming tables built from the scan stream. Retailers and categories are static lookup tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.retailers import with_category
from tillroll.features.scans import (
    BILL_KEYS,
    KEPT_SCAN_COLUMNS,
    KEPT_STATUSES,
    accepted_amount,
    filter_identified_bills,
    filter_mall_scans,
    keep_scans,
    with_fate,
)
from tillroll.features.stored_tallies import AGGREGATE_INPUT_COLUMNS, AggregateStore
from tillroll.functions.dates import (
    hour_start,
    interval_literal,
    month_label,
    time_bucket,
)
from tillroll.functions.numbers import money_sum
from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import deduplicate_within_batches
from tillroll.operators.timeline import sessionise
from tillroll.rules import CUSTOMER, NO_CUTOFF, REJECTED
from tillroll.sources.batch_tables import BUCKETS, Partitioning
from tillroll.sources.tables import Sources
from tillroll.streaming.live_table import (
    LiveTable,
    for_each_batch,
    open_keyed_table,
    live_aggregate,
)

# Session gap: a longer interval between consecutive scans starts a new trip.
TRIP_GAP = timedelta(hours=2)

MALL_HOUR_KEYS = ("mallId", "hourStart")

_STORED_TRIP_KEYS = (CUSTOMER, "tripStart", "week")
_WEEK = timedelta(weeks=1)


def live_kept_scans(
    scans: DataFrame, tables: Sources, target: str, cutoff: date = NO_CUTOFF
) -> LiveTable:
    """Append valid scans to `<target>/table` by month, and the rest with their status to `<target>/quarantine`."""
    valid_scans = with_category(
        keep_scans(scans, tables["retailers"], cutoff), tables["categories"]
    )
    valid_scans = valid_scans.select(
        *KEPT_SCAN_COLUMNS, month_label(F.col("createdAt")).alias("scanMonth")
    )
    quarantined_scans = with_fate(scans, tables["retailers"], cutoff).where(
        ~F.col("fate").isin(*KEPT_STATUSES)
    )

    def build_parquet_writer(name: str, df: DataFrame):
        options = {
            "path": f"{target}/{name}",
            "checkpointLocation": f"{target}/checkpoint/{name}",
        }
        return df.writeStream.format("parquet").options(**options)

    return LiveTable(
        [
            build_parquet_writer("table", valid_scans).partitionBy("scanMonth"),
            build_parquet_writer("quarantine", quarantined_scans),
        ],
        lambda: scans.sparkSession.read.schema(valid_scans.schema).parquet(
            f"{target}/table"
        ),
    )


def live_scan_activity(
    scans: DataFrame,
    tables: Sources,
    target: str,
    cutoff: date = NO_CUTOFF,
    buckets: int = BUCKETS,
) -> LiveTable:
    """Maintain the 25 scan features per customer, recomputed from stored aggregates for each batch's customers."""
    table = open_keyed_table(
        scans.sparkSession,
        target,
        [CUSTOMER],
        Partitioning.by_hash([CUSTOMER], buckets),
    )
    aggregate_store = AggregateStore(scans.sparkSession, target, table.partitioning)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            aggregate_store.features_with(batch_df, batch_id, tables), batch_id
        )
        aggregate_store.add(batch_df, batch_id)

    valid_scans = keep_scans(scans, tables["retailers"], cutoff).select(
        *AGGREGATE_INPUT_COLUMNS
    )
    return LiveTable([for_each_batch(valid_scans, target, process_batch)], table.read)


def live_mall_hours(
    scans: DataFrame, tables: Sources, target: str, cutoff: date = NO_CUTOFF
) -> LiveTable:
    """Aggregate bills, distinct customers, rejections and accepted spend per mall and clock hour.

    Distinct customers are counted by deduplicating on mall, hour and customer. The state store therefore holds
    one small row per customer and mall-hour, rather than a set of all the customers of a busy mall.
    """
    mall_scans = filter_mall_scans(keep_scans(scans, tables["retailers"], cutoff))
    mall_scans = mall_scans.withColumn("hourStart", hour_start(F.col("createdAt")))
    bills = mall_scans.select(
        *MALL_HOUR_KEYS, "response", accepted_amount().alias("amount")
    )
    hourly_totals = (
        union_by_name(
            [
                bills,
                deduplicate_within_batches(
                    mall_scans.select(*MALL_HOUR_KEYS, CUSTOMER)
                ).dropDuplicates(),
            ]
        )
        .groupBy(*MALL_HOUR_KEYS)
        .agg(
            F.count("response").alias("scans"),
            F.count(CUSTOMER).alias("customers"),
            F.count_if(F.col("response").isin(*REJECTED)).alias("rejected"),
            money_sum(F.col("amount")).alias("acceptedAmount"),
        )
    )
    return live_aggregate(
        hourly_totals, target, MALL_HOUR_KEYS, Partitioning.by_time("hourStart", 28)
    )


def live_first_claims(
    scans: DataFrame,
    tables: Sources,
    target: str,
    cutoff: date = NO_CUTOFF,
    buckets: int = BUCKETS,
) -> LiveTable:
    """Track each bill's first claim and claim count. A late-arriving earlier scan replaces the first claim."""
    first_claims = (
        filter_identified_bills(keep_scans(scans, tables["retailers"], cutoff))
        .groupBy(*BILL_KEYS)
        .agg(
            F.min(F.struct("createdAt", "id", CUSTOMER)).alias("first"),
            F.count("*").alias("claims"),
        )
        .select(
            *BILL_KEYS,
            F.col("first.id").alias("scanId"),
            f"first.{CUSTOMER}",
            "first.createdAt",
            "claims",
        )
    )
    return live_aggregate(
        first_claims, target, BILL_KEYS, Partitioning.by_hash(BILL_KEYS, buckets)
    )


def live_shopping_trips(
    scans: DataFrame, tables: Sources, target: str, cutoff: date = NO_CUTOFF
) -> LiveTable:
    """Sessionise each customer's scans into trips. A late-arriving scan can extend a trip or merge two trips.

    Spark's session windows either require a watermark or rewrite the entire result, so each batch is merged with
    the stored trips instead. A trip is stored in every weekly partition it overlaps, and a batch reads only the
    weeks within `TRIP_GAP` of its scans.
    """
    table = open_keyed_table(
        scans.sparkSession, target, _STORED_TRIP_KEYS, Partitioning("week")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate: a customer's scans in the same TRIP_GAP-sized time bucket always belong to the same trip.
        intervals = batch_df.groupBy(
            CUSTOMER, time_bucket(F.col("createdAt"), TRIP_GAP).alias("slice")
        ).agg(
            F.min("createdAt").alias("tripStart"),
            F.max("createdAt").alias("tripEnd"),
            F.count("*").alias("scans"),
            money_sum(F.col("amount")).alias("acceptedAmount"),
            F.lit(False).alias("stored"),
        )
        if table.last_batch(before=batch_id) is not None:
            affected_keys = (
                _explode_by_week(intervals, TRIP_GAP)
                .select(CUSTOMER, "week")
                .distinct()
            )
            partitions = table.partitioning.touched_by(affected_keys)
            stored_trips = table.read(
                batch_id,
                partitions,
                lambda trips: trips.join(
                    affected_keys, affected_keys.columns, "left_semi"
                ),
            )
            intervals = union_by_name(
                [
                    stored_trips.drop("week")
                    .distinct()
                    .withColumn("stored", F.lit(True)),
                    intervals,
                ]
            )
        table.upsert(
            _explode_by_week(_compute_trip_changes(intervals)),
            batch_id,
            removed="merged",
        )

    valid_scans = keep_scans(scans, tables["retailers"], cutoff)
    bills = valid_scans.select(CUSTOMER, "createdAt", accepted_amount().alias("amount"))
    return LiveTable(
        [for_each_batch(bills, target, process_batch)],
        lambda: read_shopping_trips(scans.sparkSession, target),
    )


def read_shopping_trips(spark: SparkSession, target: str) -> DataFrame:
    """Read the `live_shopping_trips` table at `target`, deduplicating trips that span multiple weeks."""
    stored_trips = open_keyed_table(spark, target, _STORED_TRIP_KEYS).read()
    return stored_trips.where(
        F.col("week") == time_bucket(F.col("tripStart"), _WEEK)
    ).drop("week")


def _explode_by_week(trips: DataFrame, margin: timedelta = timedelta()) -> DataFrame:
    """Explode each trip into one row per `week` it overlaps when padded by `margin` at both ends."""
    bounds = F.col("tripStart") - interval_literal(margin), F.col(
        "tripEnd"
    ) + interval_literal(margin)
    return trips.withColumn(
        "week", F.explode(F.sequence(*(time_bucket(bound, _WEEK) for bound in bounds)))
    )


def _compute_trip_changes(intervals: DataFrame) -> DataFrame:
    """Return the trips that contain a new interval, plus the stored trips they supersede, flagged as `merged`."""
    trip_window = Window.partitionBy(CUSTOMER, "session")
    is_stored = F.col("stored")
    return (
        sessionise(intervals, CUSTOMER, "tripStart", "tripEnd", TRIP_GAP)
        .select(
            CUSTOMER,
            "tripStart",
            F.max("tripEnd").over(trip_window).alias("tripEnd"),
            F.sum("scans").over(trip_window).alias("scans"),
            money_sum(F.col("acceptedAmount"), over=trip_window).alias(
                "acceptedAmount"
            ),
            (
                F.row_number().over(trip_window.orderBy("tripStart", is_stored.desc()))
                > 1
            ).alias("merged"),
            F.bool_and(is_stored).over(trip_window).alias("untouched"),
            is_stored,
        )
        .where(~F.col("untouched") & (is_stored | ~F.col("merged")))
        .drop("untouched", "stored")
    )
