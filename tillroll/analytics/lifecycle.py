"""Customer lifecycle reports: activation, retention, lapse and churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.activity import read_profiles
from tillroll.features.devices import read_tokens
from tillroll.features.offers import read_unlocks
from tillroll.features.scans import (
    filter_mall_scans,
    read_accepted_scans,
    read_kept_scans,
)
from tillroll.features.visits import (
    REPEAT_VISIT_THRESHOLD,
    summarise_visits,
    tally_visit_days,
)
from tillroll.functions.dates import (
    to_day,
    month_start,
    calendar_months_between,
    is_on_or_before,
)
from tillroll.functions.numbers import money_sum
from tillroll.operators.frames import alias_columns
from tillroll.operators.skew import skew_safe_join
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources

# A repeat visitor is overdue after this multiple of their usual shopping interval.
OVERDUE_FACTOR = 2

# Length in days of the comparison windows before and after an uninstall.
UNINSTALL_DAYS = 30


def signup_cohort_retention(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the share of each monthly sign-up cohort that scans a bill in that month and in each later month."""
    tables = open_sources(spark, source)
    cohort = F.col("cohortMonth")
    members = (
        read_profiles(tables)
        .where(is_on_or_before(F.col("signupAt"), cutoff))
        .select(CUSTOMER, month_start(F.col("signupAt")).alias("cohortMonth"))
    )
    active_counts = (
        read_kept_scans(tables, cutoff)
        .select(CUSTOMER, month_start(F.col("visitDate")).alias("scanMonth"))
        .distinct()
        .join(members, CUSTOMER)
        .groupBy(
            cohort,
            calendar_months_between(F.col("scanMonth"), cohort).alias("monthOffset"),
        )
        .agg(F.count("*").alias("activeCustomers"))
    )
    return (
        members.groupBy(cohort)
        .agg(F.count("*").alias("cohortSize"))
        .withColumn(
            "monthOffset",
            F.explode(
                F.sequence(F.lit(0), calendar_months_between(F.lit(cutoff), cohort))
            ),
        )
        .join(active_counts, ["cohortMonth", "monthOffset"], "left")
        .fillna({"activeCustomers": 0})
        .withColumn("retention", F.col("activeCustomers") / F.col("cohortSize"))
    )


def monthly_customer_flow(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Count active, new, retained, returned and lapsed customers per mall and month."""
    month = F.col("scanMonth")
    month_gap = calendar_months_between(
        month, F.lag(month).over(Window.partitionBy("mallId", CUSTOMER).orderBy(month))
    )
    counts = {
        "activeCustomers": F.count("*"),
        "newCustomers": F.count_if(F.col("away").isNull()),
        "retainedCustomers": F.count_if(F.col("away") == 1),
        "returnedCustomers": F.count_if(F.col("away") > 1),
    }
    active_months = (
        filter_mall_scans(read_kept_scans(open_sources(spark, source), cutoff))
        .select("mallId", CUSTOMER, month_start(F.col("visitDate")).alias("scanMonth"))
        .distinct()
        .withColumn("away", month_gap)
        .groupBy("mallId", month)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    mall_window = Window.partitionBy("mallId").orderBy(month)
    next_active_month = F.coalesce(
        F.lead(month).over(mall_window), F.add_months(F.lit(cutoff), 1)
    )
    all_months = (
        active_months.withColumn(
            "quiet", calendar_months_between(next_active_month, month) - 1
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("quiet"))))
        .select(
            "mallId",
            F.add_months(month, F.col("ahead")).alias("scanMonth"),
            *(
                F.when(F.col("ahead") == 0, F.col(name)).otherwise(0).alias(name)
                for name in counts
            ),
        )
    )
    previous_active_count = F.lag("activeCustomers", 1, 0).over(mall_window)
    return all_months.withColumn(
        "lapsedCustomers", previous_active_count - F.col("retainedCustomers")
    )


def overdue_customers(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Build a win-back list of active repeat visitors absent for over twice their usual interval, with push status."""
    tables = open_sources(spark, source)
    latest_tokens = (
        read_tokens(tables, cutoff)
        .groupBy(CUSTOMER)
        .agg(
            F.max("createdAt").alias("lastToken"),
            F.max(F.when(F.col("uninstalled"), F.col("createdAt"))).alias(
                "lastUninstall"
            ),
        )
    )
    push_state = (
        F.when(F.col("lastToken").isNull(), "no_token")
        .when(F.col("lastUninstall") == F.col("lastToken"), "uninstalled")
        .otherwise("reachable")
    )
    return (
        summarise_visits(tally_visit_days(read_kept_scans(tables, cutoff)))
        .withColumn("daysAway", F.datediff(F.lit(cutoff), to_day(F.col("lastScan"))))
        .where(F.col("userVisitCount") >= REPEAT_VISIT_THRESHOLD)
        .where(F.col("daysAway") > OVERDUE_FACTOR * F.col("shoppingInterval"))
        .join(
            read_profiles(tables).where(F.col("isActive") == 1), CUSTOMER, "left_semi"
        )
        .join(latest_tokens, CUSTOMER, "left")
        .withColumn("pushState", push_state)
        .select(
            CUSTOMER,
            "userVisitCount",
            "shoppingInterval",
            "lastScan",
            "daysAway",
            "totalScanAmount",
            "pushState",
        )
    )


def activation_funnel(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Track each member through the funnel of sign-up, first accepted bill, coupon unlock and redemption."""
    tables = open_sources(spark, source)
    members = (
        read_profiles(tables)
        .where(is_on_or_before(F.col("signupAt"), cutoff))
        .select(CUSTOMER, "signupAt")
    )
    scan_step = {"scanAt": F.col("createdAt")}
    first_scans = _with_min_since(
        members, read_accepted_scans(tables, cutoff), "signupAt", "createdAt", scan_step
    )
    unlocked_at = F.col("unlockedAt")
    redeemed_at = F.col("redeemedAt")
    coupon_steps = {
        "unlockAt": unlocked_at,
        "redeemAt": F.when(
            (redeemed_at >= unlocked_at) & is_on_or_before(redeemed_at, cutoff),
            redeemed_at,
        ),
    }
    unlocks = read_unlocks(tables, cutoff, ("coupon",))
    funnel = _with_min_since(
        materialise(first_scans, "first-scans"),
        unlocks,
        "scanAt",
        "unlockedAt",
        coupon_steps,
    )
    return funnel.withColumn(
        "stepsDone", F.size(F.array_compact(F.array(*scan_step, *coupon_steps)))
    )


def _with_min_since(
    members: DataFrame,
    events: DataFrame,
    since_col: str,
    time_col: str,
    values: dict[str, Column],
) -> DataFrame:
    """Add the minimum of each value over each member's events at or after `since_col`, without sorting."""
    event_values = events.select(CUSTOMER, time_col, *alias_columns(values))
    joined = skew_safe_join(
        event_values, members.select(CUSTOMER, since_col).dropna(), [CUSTOMER], "inner"
    )
    min_values = (
        joined.where(F.col(time_col) >= F.col(since_col))
        .groupBy(CUSTOMER)
        .agg(*(F.min(name).alias(name) for name in values))
    )
    return members.join(min_values, CUSTOMER, "left")


def uninstall_impact(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare accepted scans and spend in the 30 days before and after each customer's first uninstall.

    Uninstalls less than 30 days before the cutoff are excluded.
    """
    tables = open_sources(spark, source)
    uninstalls = (
        read_tokens(tables, cutoff - timedelta(days=UNINSTALL_DAYS))
        .where("uninstalled")
        .groupBy(CUSTOMER)
        .agg(to_day(F.min("createdAt")).alias("uninstallDate"))
    )
    day_offset = F.datediff("visitDate", "uninstallDate")
    periods = {
        "Before": day_offset.between(-UNINSTALL_DAYS, -1),
        "After": day_offset.between(1, UNINSTALL_DAYS),
    }
    return (
        uninstalls.join(
            tally_visit_days(read_accepted_scans(tables, cutoff)), CUSTOMER, "left"
        )
        .groupBy(CUSTOMER, "uninstallDate")
        .agg(
            *(
                F.sum(F.when(in_period, F.col("scans")).otherwise(0)).alias(
                    f"scans{period}"
                )
                for period, in_period in periods.items()
            ),
            *(
                money_sum(F.when(in_period, F.col("spend"))).alias(f"amount{period}")
                for period, in_period in periods.items()
            ),
        )
    )
