"""Visit frequency and regularity features per customer.

Scans are first aggregated by customer and day. Shuffling on that key spreads even high-volume customers across
the cluster, and leaves at most one row per calendar day for the per-customer operations downstream.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.scans import (
    accepted_amount,
    read_accepted_scans,
    read_kept_scans,
)
from tillroll.functions.arrays import array_median
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import money_sum, rounded_rate
from tillroll.rules import (
    CUSTOMER,
    CUTOFF,
    OUTCOME_COLUMNS,
    RISKY_LOST_SHARE,
    RISKY_MAX_VISITS,
)
from tillroll.sources.tables import Source, open_sources

# A repeat visitor has at least this many visit days.
REPEAT_VISIT_THRESHOLD = 3

# The mean length of a Gregorian month.
DAYS_PER_MONTH = 30.436875


def tally_visit_days(kept: DataFrame) -> DataFrame:
    """Aggregate scans by customer and day: counts by outcome, first and last scan time, and accepted spend."""
    return kept.groupBy(CUSTOMER, "visitDate").agg(
        *(
            F.count_if(F.col("response") == code).alias(name)
            for code, name in OUTCOME_COLUMNS.items()
        ),
        F.count("*").alias("scans"),
        F.count_if("accepted").alias("acceptedScans"),
        F.count(accepted_amount()).alias("pricedScans"),
        money_sum(accepted_amount()).alias("spend"),
        F.min("createdAt").alias("firstScan"),
        F.max("createdAt").alias("lastScan"),
    )


def merge_visit_days(days: DataFrame) -> DataFrame:
    """Merge partial daily aggregates computed from disjoint sets of scans."""
    return days.groupBy(CUSTOMER, "visitDate").agg(*_rollup_expressions())


def _rollup_expressions() -> list[Column]:
    return [
        *(
            F.sum(name).alias(name)
            for name in (
                *OUTCOME_COLUMNS.values(),
                "scans",
                "acceptedScans",
                "pricedScans",
            )
        ),
        money_sum(F.col("spend")).alias("spend"),
        F.min("firstScan").alias("firstScan"),
        F.max("lastScan").alias("lastScan"),
    ]


def with_gap_days(days: DataFrame) -> DataFrame:
    """Add `gapDays`, the days since the previous visit (null for the first). Expects one row per customer and day."""
    previous_visit_date = F.lag("visitDate").over(
        Window.partitionBy(CUSTOMER).orderBy("visitDate")
    )
    return days.withColumn("gapDays", F.datediff("visitDate", previous_visit_date))


def risk_flag(
    lost_dispute_count: Column, scan_count: Column, visit_count: Column
) -> Column:
    """Return 1 for a high lost-dispute rate over few visit days, else 0. Uses the rounded rate, as published."""
    return (
        (rounded_rate(lost_dispute_count, scan_count) >= RISKY_LOST_SHARE)
        & (visit_count <= RISKY_MAX_VISITS)
    ).cast("int")


def summarise_visits(days: DataFrame) -> DataFrame:
    """Compute each customer's outcome, cadence, spend and risk features from their daily aggregates.

    The median is computed from a collected array of the customer's gaps, which has at most one entry per calendar day.
    """
    customer_totals = (
        with_gap_days(days)
        .groupBy(CUSTOMER)
        .agg(
            *_rollup_expressions(),
            F.count("*").alias("visits"),
            F.sort_array(F.collect_list("gapDays")).alias("gaps"),
        )
    )
    return customer_totals.select(
        CUSTOMER,
        *OUTCOME_COLUMNS.values(),
        F.col("visits").alias("userVisitCount"),
        F.col("scans").alias("scanCount"),
        F.zeroifnull(F.rint(array_median(F.col("gaps")))).alias("shoppingInterval"),
        "firstScan",
        "lastScan",
        F.col("spend").alias("totalScanAmount"),
        F.zeroifnull(F.try_divide("spend", "pricedScans")).alias("averageScanAmount"),
        risk_flag(F.col("refuteReject"), F.col("scans"), F.col("visits")).alias(
            "isRisky"
        ),
        rounded_rate(F.col("refuteSuccess"), F.col("scans")).alias("refuteSuccessRate"),
        rounded_rate(F.col("refuteReject"), F.col("scans")).alias(
            "refuteRejectPercent"
        ),
    )


def visit_day_gaps(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's visit days with the daily scan count and the days since the previous visit."""
    days = tally_visit_days(read_kept_scans(open_sources(spark, source), cutoff))
    return with_gap_days(days).select(CUSTOMER, "visitDate", "scans", "gapDays")


def repeat_visitor_intervals(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return repeat visitors and their mean number of days between visits with an accepted scan."""
    days = tally_visit_days(read_kept_scans(open_sources(spark, source), cutoff))
    accepted_day = F.when(F.col("acceptedScans") > 0, F.col("visitDate"))
    # Consecutive gaps sum to the overall date range, so the mean can be computed without sorting.
    mean_gap = F.try_divide(
        F.datediff(F.max(accepted_day), F.min(accepted_day)), F.count(accepted_day) - 1
    )
    return (
        days.groupBy(CUSTOMER)
        .agg(
            F.count("*").alias("userVisitCount"),
            F.count(accepted_day).alias("acceptedDays"),
            F.rint(mean_gap).alias("meanInterval"),
        )
        .where(F.col("userVisitCount") >= REPEAT_VISIT_THRESHOLD)
    )


def accepted_scan_gaps(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return every accepted scan with the calendar days since the customer's previous one (0 for the first).

    Only the first scan of a day can have a non-zero gap, so gaps are computed per day and joined back on
    scan id. This avoids sorting all of a customer's scans in a single partition.
    """
    accepted_scans = read_accepted_scans(open_sources(spark, source), cutoff)
    first_daily_scans = accepted_scans.groupBy(CUSTOMER, "visitDate").agg(
        F.min(F.struct("createdAt", "id"))["id"].alias("id")
    )
    gaps = with_gap_days(first_daily_scans).select("id", "gapDays").dropna()
    return (
        accepted_scans.select("id", CUSTOMER, "createdAt")
        .join(gaps, "id", "left")
        .fillna({"gapDays": 0})
    )


def shopping_regularity(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute months with a scan as a percentage of the months between each customer's first and last scan."""
    active_months = (
        read_kept_scans(open_sources(spark, source), cutoff)
        .groupBy(CUSTOMER, month_start(F.col("visitDate")))
        .agg(F.min("visitDate").alias("firstDay"), F.max("visitDate").alias("lastDay"))
    )
    month_span = F.rint(
        F.datediff(F.max("lastDay"), F.min("firstDay")) / DAYS_PER_MONTH
    ).cast("bigint")
    return (
        active_months.groupBy(CUSTOMER)
        .agg(F.count("*").alias("monthsScanned"), month_span.alias("monthSpan"))
        .withColumn(
            "regularity", F.try_divide(F.col("monthsScanned") * 100, "monthSpan")
        )
    )
