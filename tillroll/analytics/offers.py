"""Coupon and reward reports: performance, outstanding offers and purchase attribution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.activity import read_profiles
from tillroll.features.offers import (
    OFFER_KINDS,
    filter_eligible_offers,
    is_expired,
    is_used,
    read_unlocks,
)
from tillroll.features.scans import read_accepted_scans
from tillroll.functions.dates import (
    MICROS_PER_HOUR,
    to_day,
    epoch_micros,
    interval_literal,
    is_on_or_before,
)
from tillroll.operators.frames import explode_rows, alias_columns, union_by_name
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.timeline import least_since
from tillroll.rules import CUSTOMER, CUTOFF, TODAY
from tillroll.sources.tables import Source, open_sources

# Days before expiry that an offer qualifies for a reminder, and the window for attributing a purchase to a redemption.
REMINDER_DAYS = 14
ATTRIBUTION_WINDOW = timedelta(hours=24)

_OFFER_KEYS = ["offerKind", "offerId"]


def offer_performance(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Compute funnel metrics per coupon and reward: unlocks, usage, expiry and the exact median time to use."""
    tables = open_sources(spark, source)
    unlocks = read_unlocks(tables, cutoff)
    offers = union_by_name(
        filter_eligible_offers(tables[f"{kind}s"]).withColumn("offerKind", F.lit(kind))
        for kind in OFFER_KINDS
    )
    counts = {
        "unlocks": F.count("*"),
        "customers": F.count_distinct(CUSTOMER),
        "usedUnlocks": F.count_if(is_used()),
        "expiredUnlocks": F.count_if(is_expired(today)),
    }
    hours_to_use = (
        epoch_micros(F.col("redeemedAt")) - epoch_micros(F.col("unlockedAt"))
    ) / MICROS_PER_HOUR
    redemptions = unlocks.where(F.col("redeemedAt") >= F.col("unlockedAt")).withColumn(
        "hours", hours_to_use
    )
    return (
        offers.join(
            unlocks.groupBy(*_OFFER_KEYS).agg(*alias_columns(counts)),
            _OFFER_KEYS,
            "left",
        )
        .join(
            exact_quantiles(
                redemptions, _OFFER_KEYS, "hours", {"medianHoursToUse": 0.5}
            ),
            _OFFER_KEYS,
            "left",
        )
        .select(
            *_OFFER_KEYS,
            *counts,
            (F.col("usedUnlocks") / F.col("unlocks")).alias("useRate"),
            "medianHoursToUse",
        )
        .fillna(0, list(counts))
    )


def expiring_offer_audience(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Return the reminder audience: active customers with unused offers that expire within two weeks."""
    tables = open_sources(spark, source)
    days_left = F.datediff("endDate", F.lit(today))
    return (
        read_unlocks(tables, cutoff)
        .where(~is_used() & days_left.between(1, REMINDER_DAYS))
        .groupBy(CUSTOMER, *_OFFER_KEYS, "endDate")
        .agg(F.count("*").alias("openUnlocks"))
        .join(read_profiles(tables).where(F.col("isActive") == 1), CUSTOMER)
        .select(
            CUSTOMER,
            *_OFFER_KEYS,
            "openUnlocks",
            "endDate",
            days_left.alias("daysLeft"),
            "email",
        )
    )


def open_offers_daily(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Count the unlocked offers still usable at the end of each day (the programme's liability) and their holders.

    To avoid exploding each unlock into one row per open day, it contributes a delta of +1 on its open date
    and -1 on its close date. A customer counts as a holder while the running sum of their deltas is
    positive.
    """
    day, delta = F.col("day"), F.col("change")
    day_after_cutoff = F.lit(cutoff + timedelta(days=1))
    open_date = to_day(F.col("unlockedAt"))
    close_date = F.greatest(
        open_date,
        F.least(to_day(F.col("redeemedAt")), F.col("endDate"), day_after_cutoff),
    )
    open_count = F.sum(delta).over(
        Window.partitionBy("offerKind", CUSTOMER).orderBy(day)
    )
    daily_deltas = (
        read_unlocks(open_sources(spark, source), cutoff)
        .select(
            "offerKind",
            CUSTOMER,
            explode_rows(
                {"day": open_date, "change": 1}, {"day": close_date, "change": -1}
            ),
        )
        .where(day <= cutoff)
        .groupBy("offerKind", CUSTOMER, day)
        .agg(F.sum(delta).alias("change"))
        .withColumn(
            "holderChange",
            (open_count > 0).cast("int") - (open_count - delta > 0).cast("int"),
        )
        .groupBy("offerKind", day)
        .agg(F.sum(delta).alias("change"), F.sum("holderChange").alias("holderChange"))
    )
    running_window = Window.partitionBy("offerKind").orderBy(day)
    running_totals = daily_deltas.withColumns(
        {
            "openUnlocks": F.sum(delta).over(running_window),
            "holders": F.sum("holderChange").over(running_window),
            "lastDay": F.date_sub(
                F.coalesce(F.lead(day).over(running_window), day_after_cutoff), 1
            ),
        }
    )
    forward_filled = running_totals.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.datediff("lastDay", day)))
    )
    return forward_filled.select(
        "offerKind",
        F.date_add(day, F.col("ahead")).alias("reportDate"),
        "openUnlocks",
        "holders",
    )


def redemption_scan_attribution(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Match each redeemed offer to the customer's first accepted bill in the following 24 hours, if any."""
    tables = open_sources(spark, source)
    redemption_cols = ["offerKind", "unlockId", CUSTOMER, "redeemedAt"]
    redemptions = (
        read_unlocks(tables, cutoff)
        .where(is_on_or_before(F.col("redeemedAt"), cutoff))
        .select(*redemption_cols)
    )
    purchase = {
        "purchase": F.struct(
            "createdAt", F.col("id").alias("scanId"), "retailerId", "amount"
        )
    }
    within_window = F.col("purchase.createdAt") - F.col(
        "redeemedAt"
    ) <= interval_literal(ATTRIBUTION_WINDOW)
    return (
        least_since(
            redemptions,
            read_accepted_scans(tables, cutoff),
            CUSTOMER,
            "redeemedAt",
            "createdAt",
            purchase,
        )
        .withColumn("purchase", F.when(within_window, F.col("purchase")))
        .select(
            *redemption_cols,
            "purchase.scanId",
            "purchase.retailerId",
            "purchase.amount",
        )
    )
