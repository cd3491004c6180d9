"""The wide activity table: customer profiles joined with all feature families."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.features.counters import sum_increments
from tillroll.features.devices import DEVICE_FEATURES, device_features
from tillroll.features.engagement import (
    ENGAGEMENT_FEATURES,
    compute_engagement_increments,
)
from tillroll.features.offers import (
    OFFER_FEATURES,
    OFFER_KINDS,
    compute_funnel_increments,
)
from tillroll.features.scan_activity import SCAN_FEATURES, scan_features
from tillroll.functions.dates import to_day
from tillroll.functions.numbers import finite
from tillroll.rules import CUSTOMER, CUTOFF, TODAY
from tillroll.sources.tables import Source, Sources, open_sources

# Maps source names to published names for the profile columns whose values pass through unchanged.
PROFILE_COLUMNS = {
    "preferred_mall_id": "preferredMallId",
    "user_name": "userName",
    "first_name": "firstName",
    "last_name": "lastName",
    "last_login": "lastLogin",
    "email": "email",
    "gender": "gender",
    "dob": "dob",
    "signup_source": "source",
    "tier_id": "tierId",
    "is_active": "isActive",
}

FEATURES = (*SCAN_FEATURES, *DEVICE_FEATURES, *OFFER_FEATURES, *ENGAGEMENT_FEATURES)


def read_profiles(tables: Sources) -> DataFrame:
    """Read customer profiles with their published column names and the sign-up timestamp as `signupAt`."""
    return tables["customer_users"].withColumnsRenamed(
        {"id": CUSTOMER, "created_at": "signupAt", **PROFILE_COLUMNS}
    )


def build_feature_families(
    spark: SparkSession, tables: Sources, cutoff: date, today: date
) -> list[DataFrame]:
    """Build all features as three DataFrames with one row per customer: scans, devices and summed counters."""
    increments = [
        *(
            compute_funnel_increments(tables, kind, cutoff, today)
            for kind in OFFER_KINDS
        ),
        *compute_engagement_increments(
            tables["game_plays"],
            tables["app_activity"],
            tables["ledger_entries"],
            cutoff,
        ),
    ]
    return [
        scan_features(spark, tables, cutoff),
        device_features(spark, tables, cutoff),
        sum_increments(increments),
    ]


def join_feature_families(profiles: DataFrame, families: list[DataFrame]) -> DataFrame:
    """Join the feature families to the profiles, keeping profiles that match at least one family.

    Missing families and non-finite values become null. Left joins from the profiles preserve the
    families' existing partitioning by customer, which chained full outer joins would lose at every step.
    """
    indicator_cols = [f"inFamily{index}" for index in range(len(families))]
    wide_df = profiles
    for indicator_col, family in zip(indicator_cols, families):
        wide_df = wide_df.join(
            family.withColumn(indicator_col, F.lit(True)), CUSTOMER, "left"
        )
    finite_cols = {
        name: finite(F.col(name)) for name, dtype in wide_df.dtypes if dtype == "double"
    }
    return (
        wide_df.where(F.coalesce(*indicator_cols))
        .drop(*indicator_cols)
        .withColumns(finite_cols)
    )


def customer_profiles(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the published profile columns and days since sign-up for all customers, even those with no activity."""
    lifetime = (
        F.datediff(F.lit(today), to_day(F.col("signupAt")))
        .cast("bigint")
        .alias("customerLifetime")
    )
    return read_profiles(open_sources(spark, source)).select(
        CUSTOMER, lifetime, *PROFILE_COLUMNS.values()
    )


def activity_features(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Build the 56-column wide activity table for profiles with any activity, without publishing it."""
    tables = open_sources(spark, source)
    return join_feature_families(
        customer_profiles(spark, tables, today),
        build_feature_families(spark, tables, cutoff, today),
    )


def get_numeric_feature_columns(wide_df: DataFrame) -> list[str]:
    """Return the names of the wide table's numeric feature columns, excluding ids, labels and timestamps."""
    return [
        name
        for name in ("customerLifetime", *FEATURES)
        if isinstance(wide_df.schema[name].dataType, NumericType)
    ]


def point_in_time_features(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute all features as of the cutoff date, for model training without data leakage.

    The published table includes events after the cutoff, such as clicks and redemptions. This version
    excludes them and drops the profile attributes, which have no change history.
    """
    as_of_tables = open_sources(spark, source).as_of(cutoff)
    return activity_features(spark, as_of_tables, cutoff, today=cutoff).drop(
        *PROFILE_COLUMNS.values()
    )
