"""Coupon and reward features: counts of unlocked, used and expired offers.

Coupons and rewards are stored in separate tables but follow the same rules. An unlock is *eligible* when
it has a customer, was created on or before the cutoff and references an offer in the eligible class.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.counters import CounterSpec, compute_increments, sum_increments
from tillroll.functions.dates import is_on_or_before
from tillroll.operators.frames import union_by_name
from tillroll.rules import CUSTOMER, CUTOFF, ELIGIBLE_OFFER_CLASS, TODAY
from tillroll.sources.tables import Source, Sources, open_sources

OFFER_KINDS = ("coupon", "reward")


def get_funnel_columns(kind: str) -> tuple[str, str, str]:
    """Return the output column names for the unlocked, used and expired counts of one offer kind."""
    return f"{kind}UnlockCount", f"{kind}UsedCount", f"{kind}Expired"


OFFER_FEATURES = tuple(
    name for kind in OFFER_KINDS for name in get_funnel_columns(kind)
)


def filter_eligible_offers(offers: DataFrame) -> DataFrame:
    """Return the id and end date of each offer in the eligible class."""
    return offers.where(F.col("categorization") == ELIGIBLE_OFFER_CLASS).select(
        F.col("id").alias("offerId"), F.col("end_date").alias("endDate")
    )


def filter_eligible_unlocks(
    transactions: DataFrame, offers: DataFrame, kind: str, cutoff: date
) -> DataFrame:
    """Filter batch or streaming transactions to eligible unlocks and add each offer's end date."""
    return (
        transactions.where(
            F.col("customer_id").isNotNull()
            & is_on_or_before(F.col("created_at"), cutoff)
        )
        .select(
            F.lit(kind).alias("offerKind"),
            F.col(f"{kind}_id").alias("offerId"),
            F.col("id").alias("unlockId"),
            F.col("customer_id").alias(CUSTOMER),
            F.col("created_at").alias("unlockedAt"),
            F.col(f"{kind}_redeem_date_time").alias("redeemedAt"),
        )
        .join(filter_eligible_offers(offers), "offerId")
    )


def read_unlocks(
    tables: Sources, cutoff: date, kinds: tuple[str, ...] = OFFER_KINDS
) -> DataFrame:
    """Read the eligible unlocks of the given offer kinds created on or before `cutoff`."""
    return union_by_name(
        filter_eligible_unlocks(
            tables[f"{kind}_transactions"], tables[f"{kind}s"], kind, cutoff
        )
        for kind in kinds
    )


def is_used() -> Column:
    """Return whether an unlock was redeemed, regardless of the redemption time."""
    return F.col("redeemedAt").isNotNull()


def is_expired(today: date) -> Column:
    """Return whether an unlock is unused and its offer ends on or before `today`. Open-ended offers never expire."""
    return ~is_used() & (F.col("endDate") <= today)


def compute_funnel_increments(
    tables: Sources, kind: str, cutoff: date, today: date
) -> DataFrame:
    """Compute the customer's funnel counter increments for each eligible unlock of one offer kind."""
    unlocked_col, used_col, expired_col = get_funnel_columns(kind)
    counters = [
        CounterSpec(unlocked_col, F.lit(True)),
        CounterSpec(used_col, is_used()),
        CounterSpec(expired_col, is_expired(today)),
    ]
    return compute_increments(read_unlocks(tables, cutoff, (kind,)), CUSTOMER, counters)


def offer_unlocks(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Return the eligible unlocks underlying the funnel counts, with a `status` of 'used', 'expired' or 'open'."""
    status = (
        F.when(is_used(), "used")
        .when(is_expired(today), "expired")
        .otherwise("open")
        .alias("status")
    )
    unlocks = read_unlocks(open_sources(spark, source), cutoff)
    return unlocks.select(
        "offerKind",
        "offerId",
        "unlockId",
        CUSTOMER,
        "unlockedAt",
        "redeemedAt",
        "endDate",
        status,
    )


def coupon_features(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Count unlocked, used and expired coupons per customer. Used and expired counts are null instead of 0."""
    return sum_increments(
        [
            compute_funnel_increments(
                open_sources(spark, source), "coupon", cutoff, today
            )
        ]
    )


def reward_features(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Count unlocked, used and expired rewards per customer. Used and expired counts are null instead of 0."""
    return sum_increments(
        [
            compute_funnel_increments(
                open_sources(spark, source), "reward", cutoff, today
            )
        ]
    )
