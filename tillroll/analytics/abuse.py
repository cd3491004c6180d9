"""Abuse detection reports: disputes, duplicate claims, scan velocity, amount outliers and linked accounts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.activity import read_profiles
from tillroll.features.offers import is_used, read_unlocks
from tillroll.features.retailers import build_store_lookup
from tillroll.features.scans import (
    BILL_KEYS,
    accepted_amount,
    filter_real_store_scans,
    filter_identified_bills,
    read_accepted_scans,
    read_kept_scans,
)
from tillroll.features.visits import risk_flag
from tillroll.functions.dates import (
    MICROS_PER_HOUR,
    epoch_micros,
    interval_literal,
    time_bucket,
)
from tillroll.functions.numbers import money_sum, rounded_rate
from tillroll.functions.parsing import normalise_code
from tillroll.operators.frames import alias_columns, union_by_name
from tillroll.operators.graphs import connected_components, build_star_edges
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.skew import with_group_totals
from tillroll.rules import (
    CUSTOMER,
    CUTOFF,
    DISPUTE_LOST,
    DISPUTE_WON,
    DISPUTED,
    REJECTED,
)
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources

# A bill is an outlier if it exceeds its store's upper Tukey fence (Q3 + multiplier * IQR) by more than the
# margin. Stores with too few bills for reliable quartiles are skipped.
FENCE_IQR_MULTIPLIER = 3
FENCE_MARGIN = 0.001
MIN_STORE_BILLS = 10

_VELOCITY_BUCKET_WIDTH = timedelta(hours=6)


def _get_risky_customers(scans_df: DataFrame) -> DataFrame:
    """Return customers whose published risk flag is set, with their scan, visit and lost-dispute metrics."""
    is_lost_dispute = F.col("response") == DISPUTE_LOST
    customer_stats_df = scans_df.groupBy(CUSTOMER).agg(
        F.count("*").alias("scanCount"),
        F.count_distinct("visitDate").alias("userVisitCount"),
        F.count_if(is_lost_dispute).alias("lostDisputes"),
        money_sum(F.when(is_lost_dispute, F.col("amount"))).alias("lostAmount"),
    )
    return customer_stats_df.where(
        risk_flag(F.col("lostDisputes"), F.col("scanCount"), F.col("userVisitCount"))
        == 1
    )


def risky_customer_review(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return customers flagged as risky, with their email, lost-dispute amount and number of offers used."""
    tables = open_sources(spark, source)
    offers_used_df = (
        read_unlocks(tables, cutoff)
        .where(is_used())
        .groupBy(CUSTOMER)
        .agg(F.count("*").alias("offersUsed"))
    )
    return (
        _get_risky_customers(read_kept_scans(tables, cutoff))
        .join(offers_used_df, CUSTOMER, "left")
        .join(read_profiles(tables), CUSTOMER, "left")
        .select(
            CUSTOMER,
            "scanCount",
            "userVisitCount",
            rounded_rate(F.col("lostDisputes"), F.col("scanCount")).alias(
                "refuteRejectPercent"
            ),
            "lostAmount",
            F.zeroifnull("offersUsed").alias("offersUsed"),
            "email",
            "tierId",
        )
    )


def retailer_dispute_rates(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute rejection and dispute counts, dispute rates and the number of risky customers per store."""
    tables = open_sources(spark, source)
    scans_df = read_kept_scans(tables, cutoff)
    response = F.col("response")
    count_exprs = {
        "scans": F.count("*"),
        "rejected": F.count_if(response.isin(*REJECTED)),
        "disputed": F.count_if(response.isin(*DISPUTED)),
        "won": F.count_if(response == DISPUTE_WON),
        "settled": F.count_if(response.isin(DISPUTE_WON, DISPUTE_LOST)),
    }
    return (
        scans_df.groupBy("retailerId", CUSTOMER)
        .agg(*alias_columns(count_exprs))
        .join(
            _get_risky_customers(scans_df).select(CUSTOMER, F.lit(True).alias("risky")),
            CUSTOMER,
            "left",
        )
        .groupBy("retailerId")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count("risky").alias("riskyCustomers")
        )
        .join(build_store_lookup(tables["retailers"]), "retailerId")
        .select(
            "retailerId",
            "retailerName",
            "scans",
            "rejected",
            "disputed",
            (F.col("disputed") / F.col("scans")).alias("disputeRate"),
            F.try_divide("won", "settled").alias("disputeWinRate"),
            "riskyCustomers",
        )
    )


def duplicate_bill_claims(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Find bills claimed more than once, by one or more customers, and the spend accepted after the first accepted claim.

    Uses aggregates instead of window ranking, so a heavily skewed bill number is partially aggregated before the shuffle.
    """
    claim = F.struct("createdAt", "id", "amount")
    first_accepted_claim = F.min(F.when(F.col("accepted"), claim))
    return (
        filter_identified_bills(read_kept_scans(open_sources(spark, source), cutoff))
        .groupBy(*BILL_KEYS)
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct(CUSTOMER).alias("customers"),
            F.count_if("accepted").alias("acceptedClaims"),
            F.min(claim)["id"].alias("firstScanId"),
            money_sum(accepted_amount(), less=first_accepted_claim["amount"]).alias(
                "excessAmount"
            ),
        )
        .where(F.col("claims") > 1)
    )


def _count_rolling_hourly_scans(scans_df: DataFrame) -> DataFrame:
    """Compute `load`, the customer's trailing 60-minute scan count, per customer, timestamp and mall.

    Rows are partitioned into time buckets (`slice`) of a few hours. Each bucket also gets a copy of the preceding
    60 minutes of rows, with a null `load`. The count is the difference of two cumulative sums, because a sliding
    window frame would re-aggregate the full hour for every row.
    """
    created_at = F.col("createdAt")
    own_bucket, lookahead_bucket = (
        time_bucket(ts, _VELOCITY_BUCKET_WIDTH)
        for ts in (created_at, created_at + interval_literal(timedelta(hours=1)))
    )
    bucket_window = Window.partitionBy(CUSTOMER, "slice").orderBy("micros")

    def cumulative_scans(offset_micros: int) -> Column:
        return F.zeroifnull(
            F.sum("scans").over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset_micros)
            )
        )

    return (
        scans_df.groupBy(CUSTOMER, created_at, "mallId")
        .agg(F.count("*").alias("scans"))
        .withColumns({"micros": epoch_micros(created_at), "ownSlice": own_bucket})
        .withColumn("slice", F.explode(F.sequence("ownSlice", lookahead_bucket)))
        .withColumn(
            "load",
            F.when(
                F.col("slice") == F.col("ownSlice"),
                cumulative_scans(0) - cumulative_scans(-MICROS_PER_HOUR),
            ),
        )
    )


def scan_velocity(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Find each customer's peak 60-minute scan count and the number of malls in that window, to detect bulk scanning.

    Peaks are first computed per time bucket, where the window's rows are still available for counting distinct malls.
    """
    peak_fields = {
        "peakScans": F.col("load"),
        "earliness": -F.col("micros"),
        "peakAt": F.col("createdAt"),
    }
    micros_before_peak = -F.col("earliness") - F.col("micros")
    bucket_peaks_df = (
        _count_rolling_hourly_scans(
            read_kept_scans(open_sources(spark, source), cutoff)
        )
        .withColumn(
            "peak",
            F.max(F.struct(*alias_columns(peak_fields))).over(
                Window.partitionBy(CUSTOMER, "slice")
            ),
        )
        .select("*", "peak.*")
        .where(
            F.col("peakScans").isNotNull()
            & micros_before_peak.between(0, MICROS_PER_HOUR - 1)
        )
        .groupBy(CUSTOMER, "slice", *peak_fields)
        .agg(F.count_distinct("mallId").alias("peakMalls"))
    )
    customer_peaks_df = bucket_peaks_df.groupBy(CUSTOMER).agg(
        F.max(F.struct(*peak_fields, "peakMalls")).alias("peak")
    )
    return customer_peaks_df.select(
        CUSTOMER, "peak.peakScans", "peak.peakAt", "peak.peakMalls"
    )


def bill_amount_outliers(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Find accepted bills whose amount exceeds their store's upper IQR fence, such as misread totals."""
    bills_df = filter_real_store_scans(
        read_accepted_scans(open_sources(spark, source), cutoff)
    ).where(F.col("amount") > 0)
    upper_fence = F.col("upper") + FENCE_IQR_MULTIPLIER * (
        F.col("upper") - F.col("lower")
    )
    fences_df = (
        exact_quantiles(
            bills_df, ["retailerId"], "amount", {"lower": 0.25, "upper": 0.75}
        )
        .where(F.col("total") >= MIN_STORE_BILLS)
        .select("retailerId", upper_fence.alias("fence"))
    )
    return (
        bills_df.join(materialise(fences_df, "store-fences"), "retailerId")
        .where(F.col("amount") - F.col("fence") > FENCE_MARGIN)
        .select("id", CUSTOMER, "retailerId", "amount", "fence")
    )


def linked_account_rings(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Find connected components of accounts linked, directly or transitively, by a shared bill or email address."""
    tables = open_sources(spark, source)
    claims_df = filter_identified_bills(read_kept_scans(tables, cutoff)).select(
        *BILL_KEYS, CUSTOMER, "id"
    )
    emails_df = read_profiles(tables).select(
        normalise_code(F.col("email")).alias("email"), CUSTOMER
    )
    edge_dfs = [
        build_star_edges(claims_df, BILL_KEYS, CUSTOMER),
        build_star_edges(
            emails_df.where(F.col("email").contains("@")), ["email"], CUSTOMER
        ),
    ]
    ring_members_df = connected_components(union_by_name(edge_dfs)).toDF(
        CUSTOMER, "ringId"
    )
    return with_group_totals(ring_members_df, ["ringId"], {"ringSize": F.count("*")})
