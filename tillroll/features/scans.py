"""Filtering, parsing and validation of scanned bills.

A scan is *kept* when it has a customer, was created on or before the cutoff, has a response other than
"excluded" and references a known or placeholder retailer. A kept scan is *accepted* when the bill was
approved, either directly or after a dispute.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.retailers import (
    is_placeholder,
    build_store_lookup,
    with_category,
)
from tillroll.functions.dates import calendar_columns, to_day, is_on_or_before
from tillroll.functions.parsing import (
    is_null_or_empty,
    normalise_code,
    parse_amount,
    parse_integer,
)
from tillroll.operators.frames import explode_rows, alias_columns
from tillroll.operators.skew import join_dimension
from tillroll.rules import ACCEPTED, CUSTOMER, CUTOFF, EXCLUDED, MISSING_RETAILER
from tillroll.sources.strict import stop_on_faults
from tillroll.sources.tables import Source, Sources, open_sources

KEPT_SCAN_COLUMNS = (
    "id",
    CUSTOMER,
    "createdAt",
    "response",
    "accepted",
    "amount",
    "mallId",
    "retailerId",
    "retailerName",
    "retailerCategoryId",
    "retailerCategory",
)
KEPT_STATUSES = ("accepted", "not_accepted")

# Composite key for a paper bill, since bill numbers are not unique across stores.
BILL_KEYS = ("retailerId", "billNumber")


def _parse_retailer_id() -> Column:
    raw_id = F.col("retailer_id")
    return F.when(is_null_or_empty(raw_id), MISSING_RETAILER).otherwise(
        parse_integer(raw_id)
    )


def _is_in_scope(cutoff: date) -> Column:
    return is_on_or_before(F.col("created_at"), cutoff) & (
        F.col("response") != EXCLUDED
    )


def keep_scans(scans: DataFrame, retailers: DataFrame, cutoff: date) -> DataFrame:
    """Filter batch or streaming input to kept scans, clean them and join them to the store lookup."""
    cleaned_scans = scans.where(
        _is_in_scope(cutoff) & F.col("customer_id").isNotNull()
    ).select(
        "id",
        F.col("customer_id").alias(CUSTOMER),
        F.col("created_at").alias("createdAt"),
        to_day(F.col("created_at")).alias("visitDate"),
        "response",
        F.col("response").isin(*ACCEPTED).alias("accepted"),
        parse_amount(F.col("bill_total")).alias("amount"),
        F.col("mall_id").alias("mallId"),
        _parse_retailer_id().alias("retailerId"),
        normalise_code(F.col("bill_number")).alias("billNumber"),
        F.col("received_at").alias("receivedAt"),
    )
    return join_dimension(
        cleaned_scans, build_store_lookup(retailers), "retailerId", spread_by="id"
    )


def read_kept_scans(tables: Sources, cutoff: date) -> DataFrame:
    """Read the kept scans created on or before `cutoff`."""
    return keep_scans(tables["customer_scans"], tables["retailers"], cutoff)


def read_accepted_scans(tables: Sources, cutoff: date) -> DataFrame:
    """Read the accepted scans created on or before `cutoff`."""
    return read_kept_scans(tables, cutoff).where("accepted")


def filter_real_store_scans(scans: DataFrame) -> DataFrame:
    """Filter kept scans to those that reference a real store rather than a placeholder."""
    return scans.where(~is_placeholder(F.col("retailerId")))


def filter_mall_scans(scans: DataFrame) -> DataFrame:
    """Filter kept scans to those with a non-null mall id."""
    return scans.where(F.col("mallId").isNotNull())


def filter_identified_bills(scans: DataFrame) -> DataFrame:
    """Filter kept scans to those with both a real store and a bill number."""
    return filter_real_store_scans(scans).where(F.col("billNumber").isNotNull())


def accepted_amount() -> Column:
    """Return the amount if the scan was accepted, otherwise null."""
    return F.when(F.col("accepted"), F.col("amount"))


def with_fate(scans: DataFrame, retailers: DataFrame, cutoff: date) -> DataFrame:
    """Add a `fate` status column to raw scans: the first matching drop reason, or one of `KEPT_STATUSES`."""
    status = (
        F.when(F.col("created_at").isNull(), "no_time")
        .when(~is_on_or_before(F.col("created_at"), cutoff), "after_cutoff")
        .when(
            F.col("response").isNull() | (F.col("response") == EXCLUDED),
            "excluded_response",
        )
        .when(F.col("knownRetailer").isNull(), "unknown_retailer")
        .when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("response").isin(*ACCEPTED), "accepted")
        .otherwise("not_accepted")
    )
    known_retailers = build_store_lookup(retailers).select(
        "retailerId", F.lit(True).alias("knownRetailer")
    )
    parsed_scans = scans.withColumn("retailerId", _parse_retailer_id())
    joined_scans = join_dimension(
        parsed_scans, known_retailers, "retailerId", spread_by="id", how="left"
    )
    return joined_scans.select(*scans.columns, status.alias("fate"))


def find_invalid_scans(scans: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per unparseable amount or retailer id among the scans in scope for `cutoff`."""
    flagged_scans = scans.where(_is_in_scope(cutoff)).withColumns(
        {
            "badAmount": parse_amount(F.col("bill_total")).isNull(),
            "badRetailer": _parse_retailer_id().isNull(),
        }
    )
    validation_results = explode_rows(
        {
            "found": F.col("badAmount"),
            "fault": "bad_amount",
            "rawValue": F.col("bill_total"),
        },
        {
            "found": F.col("badRetailer"),
            "fault": "bad_retailer_id",
            "rawValue": F.col("retailer_id"),
        },
    )
    return (
        flagged_scans.where(F.col("badAmount") | F.col("badRetailer"))
        .select(F.lit("customer_scans").alias("sourceTable"), "id", validation_results)
        .where("found")
        .drop("found")
    )


def kept_scans(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, strict: bool = False
) -> DataFrame:
    """Return the filtered, cleaned and enriched scans from which all scan features are computed.

    Unparseable amounts become null and scans with an unparseable retailer id are dropped. If `strict`
    is set, either case fails the run instead.
    """
    tables = open_sources(spark, source)
    if strict:
        stop_on_faults(find_invalid_scans(tables["customer_scans"], cutoff))
    return with_category(read_kept_scans(tables, cutoff), tables["categories"]).select(
        *KEPT_SCAN_COLUMNS
    )


def scan_calendar(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the date, time, year, month, ISO week and weekday of every kept scan."""
    return read_kept_scans(open_sources(spark, source), cutoff).select(
        "id", *alias_columns(calendar_columns(F.col("createdAt")))
    )
