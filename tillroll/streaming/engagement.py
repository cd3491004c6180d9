"""Streaming tables built from game plays, app activity, ledger entries and coupon events."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.counters import sum_increments
from tillroll.features.engagement import compute_engagement_increments
from tillroll.features.offers import filter_eligible_unlocks, get_funnel_columns
from tillroll.features.scans import keep_scans
from tillroll.functions.dates import interval_literal, time_bucket
from tillroll.operators.frames import alias_columns, union_by_name
from tillroll.operators.skew import skew_safe_join
from tillroll.operators.timeline import greatest_until
from tillroll.rules import CUSTOMER, NO_CUTOFF
from tillroll.sources.batch_tables import BUCKETS, BatchLog, Partitioning
from tillroll.sources.folders import IterationState
from tillroll.sources.tables import Sources
from tillroll.streaming.live_table import (
    LiveTable,
    for_each_batch,
    open_keyed_table,
    live_aggregate,
)

# 'unlock' events populate every column. 'redemption' events carry only the transaction ID and redemption time.
COUPON_EVENT_SCHEMA = "event string, id bigint, customer_id bigint, coupon_id bigint, created_at timestamp_ntz"

# Attribution window: the maximum time between a click and a purchase attributed to it.
CONVERSION_WINDOW = timedelta(hours=24)

_TIME_BUCKETS_PER_PARTITION = 7


def live_engagement_counters(
    plays: DataFrame,
    activity: DataFrame,
    ledger: DataFrame,
    target: str,
    cutoff: date = NO_CUTOFF,
    buckets: int = BUCKETS,
) -> LiveTable:
    """Aggregate three streams into one row of game, contest, app, gem and referral counters per customer."""
    totals = sum_increments(
        compute_engagement_increments(plays, activity, ledger, cutoff)
    )
    return live_aggregate(
        totals, target, [CUSTOMER], Partitioning.by_hash([CUSTOMER], buckets)
    )


def live_coupon_funnel(
    events: DataFrame,
    tables: Sources,
    target: str,
    cutoff: date = NO_CUTOFF,
    buckets: int = BUCKETS,
) -> LiveTable:
    """Count unlocked, used and expired coupons per customer, tolerating duplicate and out-of-order events.

    A stream-stream join buffers each redemption until its unlock arrives. Expiry does not emit an event, so
    each customer's row stores counts by end date, and expiry is evaluated at read time.
    """
    table = open_keyed_table(
        events.sparkSession,
        target,
        [CUSTOMER],
        Partitioning.by_hash([CUSTOMER], buckets),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def filter_batch_customers(df: DataFrame) -> DataFrame:
            return df.join(batch_df.select(CUSTOMER).distinct(), CUSTOMER, "left_semi")

        count_dfs = [batch_df]
        if table.last_batch(before=batch_id) is not None:
            stored_counts = table.read(
                batch_id,
                table.partitioning.touched_by(batch_df),
                filter_batch_customers,
            )
            count_dfs.append(stored_counts.select(CUSTOMER, F.inline("byEndDate")))
        customer_counts = (
            union_by_name(count_dfs)
            .groupBy(CUSTOMER, "endDate")
            .agg(F.sum("unlocked").alias("unlocked"), F.sum("used").alias("used"))
            .groupBy(CUSTOMER)
            .agg(
                F.collect_list(F.struct("endDate", "unlocked", "used")).alias(
                    "byEndDate"
                )
            )
        )
        table.upsert(customer_counts, batch_id)

    transactions = events.where(F.col("event") == "unlock").withColumn(
        "coupon_redeem_date_time", F.lit(None)
    )
    unlocks = (
        filter_eligible_unlocks(transactions, tables["coupons"], "coupon", cutoff)
        .select("unlockId", CUSTOMER, "endDate")
        .dropDuplicates(["unlockId"])
    )
    redemptions = (
        events.where(F.col("event") == "redemption")
        .select(F.col("id").alias("unlockId"))
        .dropDuplicates()
    )
    increments = [
        unlocks.select(CUSTOMER, "endDate", *alias_columns({"unlocked": 1, "used": 0})),
        unlocks.join(redemptions, "unlockId").select(
            CUSTOMER, "endDate", *alias_columns({"unlocked": 0, "used": 1})
        ),
    ]
    writer = for_each_batch(union_by_name(increments), target, process_batch)
    return LiveTable([writer], lambda: read_coupon_funnel(events.sparkSession, target))


def read_coupon_funnel(
    spark: SparkSession, target: str, today: date | None = None
) -> DataFrame:
    """Read the `live_coupon_funnel` table at `target`, evaluating expiry as of `today` (default: current date)."""
    return (
        open_keyed_table(spark, target, [CUSTOMER])
        .read()
        .select(CUSTOMER, *alias_columns(_funnel_counts(today or date.today())))
    )


def _funnel_counts(today: date) -> dict[str, Column]:
    """Build the coupon output columns from a customer's counts by end date."""

    def sum_counts(get_count: Callable[[Column], Column]) -> Column:
        return F.nullifzero(
            F.aggregate(
                "byEndDate", F.lit(0).cast("bigint"), lambda acc, x: acc + get_count(x)
            )
        )

    unlocked_col, used_col, expired_col = get_funnel_columns("coupon")
    return {
        unlocked_col: sum_counts(lambda x: x["unlocked"]),
        used_col: sum_counts(lambda x: x["used"]),
        expired_col: sum_counts(
            lambda x: F.when(
                x["endDate"] <= today, x["unlocked"] - x["used"]
            ).otherwise(0)
        ),
    }


def live_click_conversions(
    scans: DataFrame,
    activity: DataFrame,
    tables: Sources,
    target: str,
    cutoff: date = NO_CUTOFF,
) -> LiveTable:
    """Attribute each accepted scan to the customer's latest notification click in the preceding 24 hours, if any.

    A stream-stream join would pair every purchase with every click in the window. Instead, both are appended to a
    log, and each batch runs an as-of join for its new purchases and any stored purchases its clicks could affect.
    The log is partitioned by time, so a batch reads only the days it contains and the adjacent ones.
    """
    spark = scans.sparkSession
    table = open_keyed_table(
        spark, target, ["scanId"], Partitioning.by_time("createdAt", 28)
    )
    event_log = BatchLog(
        spark,
        f"{target}/purchases_and_clicks",
        Partitioning(f"floor(slice / {_TIME_BUCKETS_PER_PARTITION})"),
    )
    candidate_state = IterationState(spark, "conversion-candidates")
    event_time = F.col("createdAt")
    is_click = F.col("scanId").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_buckets = {
            bucket + offset
            for (bucket,) in batch_df.select("slice").distinct().collect()
            for offset in (-1, 0, 1)
        }
        partitions = {bucket // _TIME_BUCKETS_PER_PARTITION for bucket in time_buckets}
        in_time_range = F.col("slice").isin(time_buckets)
        event_log.append(batch_df, batch_id)
        clicks = event_log.read(partitions=partitions).where(is_click & in_time_range)
        purchases = _filter_purchases_after_clicks(batch_df.where(~is_click), clicks)
        if event_log.last_batch(before=batch_id) is not None:
            stored_purchases = event_log.read(batch_id, partitions).where(
                ~is_click & in_time_range
            )
            purchases = union_by_name(
                [
                    _filter_purchases_after_clicks(
                        stored_purchases, batch_df.where(is_click)
                    ),
                    purchases,
                ]
            )
        candidates = candidate_state.save(purchases)
        matched = greatest_until(
            candidates,
            clicks,
            CUSTOMER,
            "createdAt",
            "createdAt",
            {"clickAt": event_time},
        )
        conversions = matched.where(
            event_time - F.col("clickAt") <= interval_literal(CONVERSION_WINDOW)
        )
        table.upsert(
            conversions.select("scanId", CUSTOMER, "createdAt", "clickAt", "amount"),
            batch_id,
        )

    accepted_scans = keep_scans(scans, tables["retailers"], cutoff).where("accepted")
    click_events = (
        activity.where(F.col("kind") == "notification_click")
        .select("user_id", "created_at")
        .dropna()
    )
    events = union_by_name(
        [
            accepted_scans.select(
                F.col("id").alias("scanId"), CUSTOMER, "createdAt", "amount"
            ),
            click_events.toDF(CUSTOMER, "createdAt"),
        ]
    ).withColumn("slice", time_bucket(event_time, CONVERSION_WINDOW))
    return LiveTable([for_each_batch(events, target, process_batch)], table.read)


def _filter_purchases_after_clicks(
    purchases: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return purchases made at or after a click by the same customer, in the click's time bucket or the next."""
    exploded_clicks = clicks.withColumn(
        "slice", F.explode(F.array("slice", F.col("slice") + 1))
    )
    first_clicks = exploded_clicks.groupBy(CUSTOMER, "slice").agg(
        F.min("createdAt").alias("first")
    )
    joined = skew_safe_join(purchases, first_clicks, [CUSTOMER, "slice"], "inner")
    return joined.where(F.col("createdAt") >= F.col("first")).drop("first")
