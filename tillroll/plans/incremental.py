"""Incremental updates of published tables from the scans that have arrived since the last run.

A run uses its cutoff date as its batch id and must start after that day has ended. Scans created and received by the
cutoff are *settled*: their aggregates are persisted, and later runs do not read them again. Scans received later, or
at an unknown time, are included in the table immediately but are reprocessed by the next run. Affected rows are
recomputed from the aggregates of earlier runs plus the new scans, so runs are idempotent.

If the scans are partitioned by `received_on`, the date of `received_at`, a run reads only the new partitions.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.scan_activity import SCAN_FEATURES
from tillroll.features.scans import accepted_amount, filter_mall_scans, keep_scans
from tillroll.features.stored_tallies import AGGREGATE_INPUT_COLUMNS, AggregateStore
from tillroll.functions.dates import to_day, is_on_or_before
from tillroll.functions.numbers import money_sum
from tillroll.operators.frames import alias_columns, union_by_name
from tillroll.rules import CUSTOMER, CUTOFF, NO_CUTOFF
from tillroll.sources.batch_tables import BUCKETS, BatchLog, KeyedTable, Partitioning
from tillroll.sources.folders import materialise, new_temp_path
from tillroll.sources.tables import Source, Sources, open_sources

# Default cutoff for the initial load, which runs before the merge if the scan table does not exist yet.
FIRST_CUTOFF = date(2022, 7, 31)

_MALL_DAY_KEYS = ["scanDate", "mallId"]
_FOUR_WEEK_PARTITIONING = Partitioning.by_time("scanDate", 28)


def _date_to_batch_id(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def _get_previous_cutoff(
    table: KeyedTable, aggregate_store: AggregateStore | BatchLog, cutoff: date
) -> date | None:
    """Return the previous run's cutoff. Aggregates are written last, so they show whether that run completed."""
    batch_id = _date_to_batch_id(cutoff)
    latest_batch_id = table.last_batch() or 0
    if latest_batch_id > batch_id:
        raise ValueError(
            f"the table is already at {latest_batch_id} and cannot go back to {batch_id}"
        )
    previous_batch_id = table.last_batch(before=batch_id) or None
    if aggregate_store.last_batch(before=batch_id) != previous_batch_id:
        raise ValueError(
            f"the run for {previous_batch_id} stopped midway; repeat it before going on"
        )
    return (
        previous_batch_id and datetime.strptime(str(previous_batch_id), "%Y%m%d").date()
    )


def _load_incremental_scans(
    tables: Sources, target: str, previous_cutoff: date | None, cutoff: date
) -> DataFrame:
    """Stage the valid scans through `cutoff` that the previous run left unsettled, and add a `settled` flag.

    This is the only read of the source scans. Those received by the cutoff but dated after it are saved
    under `target` for the next run.
    """
    scans_df = keep_scans(
        tables.scans_received_after(previous_cutoff), tables["retailers"], NO_CUTOFF
    )
    scans_df = scans_df.select(*AGGREGATE_INPUT_COLUMNS, "receivedAt")
    postdated_log = BatchLog(
        scans_df.sparkSession, f"{target}/postdated", Partitioning("run")
    )
    if previous_cutoff is not None:
        scans_df = union_by_name(
            [
                scans_df,
                postdated_log.read(
                    partitions=[_date_to_batch_id(previous_cutoff)]
                ).drop("run"),
            ]
        )
    scans_df = materialise(scans_df, "arrivals")
    is_received = is_on_or_before(F.col("receivedAt"), cutoff).eqNullSafe(True)
    is_due = F.col("visitDate") <= cutoff
    postdated_log.append(
        scans_df.where(is_received & ~is_due).withColumn(
            "run", F.lit(_date_to_batch_id(cutoff))
        ),
        _date_to_batch_id(cutoff),
    )
    return scans_df.where(is_due).withColumn("settled", is_received)


def upsert_scan_activity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = CUTOFF,
    since: date = FIRST_CUTOFF,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert customers with new or late-arriving scans into the scan table at `target`, and return the written table.

    `changeType` says whether this run inserted or updated a customer, or left them unchanged. If the table
    does not exist yet, it is initialised from the scans received by the end of `since`.
    """
    tables = open_sources(spark, source)
    target = target or new_temp_path(spark, "scan-activity")
    table = KeyedTable(
        spark, f"{target}/table", [CUSTOMER], Partitioning.by_hash([CUSTOMER], buckets)
    )
    aggregate_store = AggregateStore(spark, target, table.partitioning)

    def merge_batch(new_scans_df: DataFrame, batch_date: date) -> None:
        batch_id = _date_to_batch_id(batch_date)
        changes_df = _detect_changes(
            aggregate_store.features_with(new_scans_df, batch_id, tables),
            table,
            new_scans_df,
            batch_id,
        )
        table.upsert(changes_df.withColumn("changedOn", F.lit(batch_date)), batch_id)
        aggregate_store.add(new_scans_df.where("settled"), batch_id)

    if aggregate_store.last_batch() is None:
        if since >= cutoff:
            raise ValueError(
                f"the first table, of {since}, must be older than the cutoff {cutoff}"
            )
        merge_batch(
            _load_incremental_scans(tables, target, None, since).where("settled"), since
        )
    previous_cutoff = _get_previous_cutoff(table, aggregate_store, cutoff)
    if previous_cutoff is None:
        raise ValueError(f"the table holds no run before {cutoff} to merge into")
    merge_batch(
        _load_incremental_scans(tables, target, previous_cutoff, cutoff), cutoff
    )
    change_type = F.when(F.col("changedOn") == cutoff, F.col("change")).otherwise(
        "unchanged"
    )
    return table.read().select(
        CUSTOMER, *SCAN_FEATURES, change_type.alias("changeType")
    )


def _detect_changes(
    features_df: DataFrame, table: KeyedTable, new_scans_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows of `features_df` that differ from the table before `batch_id`, with their type of `change`."""
    if table.last_batch(before=batch_id) is None:
        return features_df.withColumn("change", F.lit("inserted"))
    customers_df = new_scans_df.select(CUSTOMER).distinct()
    partitions = table.partitioning.touched_by(new_scans_df)
    existing_df = table.read(
        batch_id, partitions, lambda df: df.join(customers_df, CUSTOMER, "left_semi")
    )
    change_type = F.when(F.col("oldCount").isNull(), "inserted").when(
        F.col("oldCount") != F.col("scanCount"), "updated"
    )
    joined_df = features_df.join(
        existing_df.select(CUSTOMER, F.col("scanCount").alias("oldCount")),
        CUSTOMER,
        "left",
    )
    return (
        joined_df.withColumn("change", change_type)
        .where(F.col("change").isNotNull())
        .drop("oldCount")
    )


def restate_daily_mall_totals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Restate the daily mall totals at `target` for late-arriving scans, and return the written table.

    If the table does not exist yet, it is initialised from the scans that arrived on their visit date. Then
    every date and mall with a new scan is upserted, however old the date is.
    """
    target = target or new_temp_path(spark, "mall-totals")
    batch_id = _date_to_batch_id(cutoff)
    table = KeyedTable(
        spark, f"{target}/table", _MALL_DAY_KEYS, _FOUR_WEEK_PARTITIONING
    )
    settled_log = BatchLog(
        spark, f"{target}/settled", _FOUR_WEEK_PARTITIONING, _sum_totals
    )
    previous_cutoff = _get_previous_cutoff(table, settled_log, cutoff)
    scans_df = _scans_to_totals(
        filter_mall_scans(
            _load_incremental_scans(
                open_sources(spark, source), target, previous_cutoff, cutoff
            )
        )
    )
    if table.last_batch() is None:
        table.upsert(_sum_totals(scans_df.where(F.col("lateScans") == 0)), batch=0)
    partitions = _FOUR_WEEK_PARTITIONING.touched_by(scans_df)
    totals = _sum_totals(
        union_by_name([scans_df, settled_log.read(batch_id, partitions)])
        if previous_cutoff
        else scans_df
    )
    table.upsert(
        totals.join(
            table.read(batch_id, partitions), [*_MALL_DAY_KEYS, "scans"], "left_anti"
        ),
        batch_id,
    )
    settled_log.append(_sum_totals(scans_df.where("settled")), batch_id)
    return table.read()


def _scans_to_totals(scans_df: DataFrame) -> DataFrame:
    """Map each scan to its contribution to the daily mall totals."""
    is_late = (to_day(F.col("receivedAt")) > F.col("visitDate")).eqNullSafe(True)
    contributions = {
        "scanDate": F.col("visitDate"),
        "scans": 1,
        "lateScans": is_late.cast("int"),
        "acceptedAmount": accepted_amount(),
        "lateAmount": F.when(is_late, accepted_amount()),
    }
    return scans_df.select("mallId", "settled", *alias_columns(contributions))


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_MALL_DAY_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("scans", "lateScans")),
        *(
            money_sum(F.col(name)).alias(name)
            for name in ("acceptedAmount", "lateAmount")
        ),
    )
