"""Scan feature group: 25 features for each customer with at least one kept scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.features.preferences import (
    BREADTH_COLUMNS,
    PREFERENCE_COLUMNS,
    summarise_stores,
    tally_store_visits,
)
from tillroll.features.scans import read_kept_scans
from tillroll.features.visits import summarise_visits, tally_visit_days
from tillroll.rules import CUSTOMER, CUTOFF, OUTCOME_COLUMNS
from tillroll.sources.tables import Source, Sources, open_sources

SCAN_FEATURES = (
    *OUTCOME_COLUMNS.values(),
    "userVisitCount",
    "scanCount",
    "shoppingInterval",
    "firstScan",
    "lastScan",
    *BREADTH_COLUMNS,
    "totalScanAmount",
    "averageScanAmount",
    "isRisky",
    "refuteSuccessRate",
    "refuteRejectPercent",
    *PREFERENCE_COLUMNS,
)


def build_features_from_aggregates(
    visit_days: DataFrame, store_visits: DataFrame, tables: Sources
) -> DataFrame:
    """Build the scan features for the customers in `visit_days` from their daily and per-store aggregates.

    The aggregates can be filtered and merged, so full runs, merges, backfills and streams all use this function.
    Both sides of the join are already partitioned by customer, so it needs no additional shuffle.
    """
    store_features = summarise_stores(
        store_visits, tables["retailers"], tables["categories"]
    )
    return (
        summarise_visits(visit_days)
        .join(store_features, CUSTOMER, "left")
        .fillna(0, list(BREADTH_COLUMNS))
        .select(CUSTOMER, *SCAN_FEATURES)
    )


def summarise_scans(scans: DataFrame, tables: Sources) -> DataFrame:
    """Compute the scan features from the given kept scans."""
    return build_features_from_aggregates(
        tally_visit_days(scans), tally_store_visits(scans), tables
    )


def scan_features(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each customer's outcome, cadence, breadth, spend, risk and preference features without publishing."""
    tables = open_sources(spark, source)
    return summarise_scans(read_kept_scans(tables, cutoff), tables)
