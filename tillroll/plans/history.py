"""Scan feature history: monthly snapshots, diffs between runs, and risk flag validity periods."""

import calendar
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.preferences import (
    PREFERENCE_COLUMNS,
    merge_store_visits,
    tally_store_visits,
)
from tillroll.features.scan_activity import (
    SCAN_FEATURES,
    build_features_from_aggregates,
)
from tillroll.features.scans import read_kept_scans
from tillroll.features.visits import risk_flag, tally_visit_days
from tillroll.operators.frames import explode_rows
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import (
    list_committed_folders,
    materialise,
    new_temp_path,
    write_folder,
)
from tillroll.sources.tables import Source, Sources, open_sources

# Default backfill range, and the default baseline cutoff for snapshot diffs.
FIRST_SNAPSHOT = date(2021, 8, 31)
LAST_SNAPSHOT = date(2022, 7, 31)
EARLIER_CUTOFF = date(2022, 7, 17)

# Features whose changes downstream campaign systems act on.
WATCHED_FEATURES = ("isRisky", *PREFERENCE_COLUMNS)

_SNAPSHOTS_PER_BATCH = 4


def month_ends(first: date, last: date) -> list[date]:
    """Return the month-end dates between `first` and `last`, inclusive."""
    months = (
        divmod(index, 12)
        for index in range(
            first.year * 12 + first.month - 1, last.year * 12 + last.month
        )
    )
    end_dates = (
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    )
    return [end_date for end_date in end_dates if end_date <= last]


def _make_snapshot_builder(
    tables: Sources, cutoffs: Sequence[date]
) -> Callable[[date], DataFrame]:
    """Aggregate the scans once and return a function that builds the features as of any of the ascending `cutoffs`."""
    earliest_cutoff = F.coalesce(
        *(F.when(F.col("visitDate") <= cutoff, cutoff) for cutoff in cutoffs)
    )
    scans_df = read_kept_scans(tables, cutoffs[-1]).withColumn(
        "countsFrom", earliest_cutoff
    )
    visit_days_df = materialise(tally_visit_days(scans_df), "visit-days")
    store_visits_df = materialise(
        tally_store_visits(scans_df, "countsFrom"), "store-visits"
    )

    def build_snapshot(cutoff: date) -> DataFrame:
        visits_to_date_df = merge_store_visits(
            store_visits_df.where(F.col("countsFrom") <= cutoff)
        )
        return build_features_from_aggregates(
            visit_days_df.where(F.col("visitDate") <= cutoff), visits_to_date_df, tables
        )

    return build_snapshot


def backfill_monthly_snapshots(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
    redo: bool = False,
) -> DataFrame:
    """Write a scan feature snapshot for each month end from `first` through `last`, and return the written table.

    Each cutoff is written as a separate partition, so an interrupted run loses only the writes in progress.
    Committed partitions are skipped unless `redo` is set, which overwrites those in the range.
    """
    target = target or new_temp_path(spark, "monthly-snapshots")
    cutoffs = month_ends(first, last)
    if not cutoffs:
        raise ValueError(f"no month ends from {first} through {last}")
    committed_partitions = [] if redo else list_committed_folders(spark, target)
    missing_cutoffs = [
        cutoff for cutoff in cutoffs if f"cutoff={cutoff}" not in committed_partitions
    ]
    if missing_cutoffs:
        build_snapshot = _make_snapshot_builder(
            open_sources(spark, source), missing_cutoffs
        )

        def write_snapshot(cutoff: date) -> None:
            write_folder(build_snapshot(cutoff), f"{target}/cutoff={cutoff}")

        with ThreadPoolExecutor(_SNAPSHOTS_PER_BATCH) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(write_snapshot), cutoff)
                for cutoff in missing_cutoffs
            ]
        for future in futures:
            future.result()
    partition_paths = (
        f"{target}/{folder}"
        for folder in list_committed_folders(spark, target)
        if folder.startswith("cutoff=")
    )
    history_df = spark.read.option("basePath", target).parquet(*partition_paths)
    return history_df.select(F.col("cutoff").cast("date"), CUSTOMER, *SCAN_FEATURES)


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str] = WATCHED_FEATURES
) -> DataFrame:
    """Return one row per customer in `new_df` and feature whose value differs from `old_df`, compared as strings."""
    old_values_df = old_df.select(CUSTOMER, F.struct(*features).alias("old"))
    value_pairs = explode_rows(
        *(
            {
                "feature": name,
                "oldValue": F.col("old")[name].cast("string"),
                "newValue": F.col(name).cast("string"),
            }
            for name in features
        )
    )
    return (
        new_df.join(old_values_df, CUSTOMER, "left")
        .select(CUSTOMER, value_pairs, F.col("old").isNull().alias("isNew"))
        .where(~F.col("oldValue").eqNullSafe(F.col("newValue")))
    )


def activity_snapshot_diff(
    spark: SparkSession,
    source: Source,
    cutoff: date = CUTOFF,
    since: date = EARLIER_CUTOFF,
) -> DataFrame:
    """Return a change feed of risk flags and preferences between the snapshots at `since` and `cutoff`."""
    if since > cutoff:
        raise ValueError(f"the earlier run, of {since}, lies after the cutoff {cutoff}")
    build_snapshot = _make_snapshot_builder(
        open_sources(spark, source), [since, cutoff]
    )
    return diff_snapshots(build_snapshot(since), build_snapshot(cutoff))


def risk_flag_history(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's risk flag history as SCD Type 2 rows. The current row has a null `validTo`."""
    visit_days_df = tally_visit_days(
        read_kept_scans(open_sources(spark, source), cutoff)
    )
    window = Window.partitionBy(CUSTOMER).orderBy("visitDate")
    is_risky = risk_flag(
        *(
            total.over(window)
            for total in (F.sum("refuteReject"), F.sum("scans"), F.count("*"))
        )
    )
    return (
        visit_days_df.withColumn("isRisky", is_risky)
        .withColumn(
            "turns", ~F.col("isRisky").eqNullSafe(F.lag("isRisky").over(window))
        )
        .where("turns")
        .withColumn("validTo", F.lead("visitDate").over(window))
        .select(CUSTOMER, F.col("visitDate").alias("validFrom"), "validTo", "isRisky")
    )
