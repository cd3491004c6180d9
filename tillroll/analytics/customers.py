"""Customer value and behaviour reports: RFM scores, rolling activity, wallet share, mall loyalty and segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.activity import activity_features, read_profiles
from tillroll.features.retailers import with_category
from tillroll.features.scans import filter_mall_scans, read_accepted_scans
from tillroll.features.visits import tally_visit_days
from tillroll.functions.numbers import money_sum
from tillroll.operators.frames import explode_rows
from tillroll.operators.quantiles import rank_values, value_at
from tillroll.rules import CUSTOMER, CUTOFF, TODAY
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources

RFM_QUANTILES = 5


def rfm_scores(spark: SparkSession, source: Source, cutoff: date = CUTOFF) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, by the share of customers ranked lower.

    A customer outranks an entire quintile exactly when their value exceeds that quintile's upper boundary.
    Four exact thresholds per metric therefore replace a global ranking, and tied values get the same score.
    """
    rfm_df = materialise(
        tally_visit_days(read_accepted_scans(open_sources(spark, source), cutoff))
        .groupBy(CUSTOMER)
        .agg(
            F.datediff(F.lit(cutoff), F.max("visitDate")).alias("recencyDays"),
            F.count("*").alias("frequency"),
            F.round(money_sum(F.col("spend")), 2).alias("monetary"),
        ),
        "rfm",
    )
    metrics = {
        "rScore": -F.col("recencyDays"),
        "fScore": F.col("frequency"),
        "mScore": F.col("monetary"),
    }
    unpivoted_df = rfm_df.select(
        explode_rows(
            *(
                {"score": score_name, "merit": metric}
                for score_name, metric in metrics.items()
            )
        )
    )
    boundary_exprs = (
        value_at(F.ceil(F.col("total") * quintile / RFM_QUANTILES) - 1)
        for quintile in range(1, RFM_QUANTILES)
    )
    thresholds = dict(
        rank_values(unpivoted_df, ["score"], "merit")
        .groupBy("score")
        .agg(F.array(*boundary_exprs))
        .collect()
    )
    return rfm_df.withColumns(
        {
            score_name: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score_name, ())
                ),
                F.lit(1),
            )
            for score_name, metric in metrics.items()
        }
    )


def rolling_customer_activity(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute trailing 30-day and 90-day visit, spend and store metrics for each customer and day with an accepted scan.

    The rolling distinct store count avoids collecting sets. Each visit emits +1 on its day and -1 after 90 days or
    at the next visit to that store, whichever is first. The cumulative sum of these deltas is the distinct count.
    """
    day, amount = F.col("day"), F.col("amount")
    store_days_df = (
        read_accepted_scans(open_sources(spark, source), cutoff)
        .groupBy(CUSTOMER, "retailerId", F.unix_date("visitDate").alias("day"))
        .agg(F.count("*").alias("scans"), money_sum(amount).alias("amount"))
    )
    next_visit_day = F.lead(day).over(
        Window.partitionBy(CUSTOMER, "retailerId").orderBy(day)
    )
    delta_rows = explode_rows(
        {"day": day, "stores": 1, "scans": F.col("scans"), "amount": amount},
        {"day": F.col("until"), "stores": -1, "scans": None, "amount": None},
    )
    daily_df = (
        store_days_df.withColumn("until", F.least(next_visit_day, day + 90))
        .select(CUSTOMER, delta_rows)
        .groupBy(CUSTOMER, day)
        .agg(
            F.sum("stores").alias("stores"),
            F.sum("scans").alias("scans"),
            money_sum(amount).alias("amount"),
        )
    )
    cumulative_window = Window.partitionBy(CUSTOMER).orderBy(day)
    window_30d = cumulative_window.rangeBetween(-29, 0)
    window_90d = cumulative_window.rangeBetween(-89, 0)
    return (
        daily_df.withColumn("retailers90", F.sum("stores").over(cumulative_window))
        .where(F.col("scans").isNotNull())
        .select(
            CUSTOMER,
            F.date_from_unix_date(day).alias("visitDate"),
            F.sum("scans").over(window_30d).alias("scans30"),
            F.count("*").over(window_30d).alias("visits30"),
            "retailers90",
            money_sum(amount, over=window_30d).alias("amount30"),
            money_sum(amount, over=window_90d).alias("amount90"),
            money_sum(amount, over=cumulative_window).alias("amountToDate"),
        )
    )


def category_wallet_share(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each customer's share of spend per category. An `affinityIndex` of 1 matches the share across all customers."""
    tables = open_sources(spark, source)
    amount = F.col("amount")
    customer_spend_df = materialise(
        with_category(read_accepted_scans(tables, cutoff), tables["categories"])
        .where((amount > 0) & F.col("retailerCategory").isNotNull())
        .groupBy(CUSTOMER, "retailerCategory")
        .agg(money_sum(amount).alias("amount")),
        "category-spend",
    )
    category_totals_df = materialise(
        customer_spend_df.groupBy("retailerCategory").agg(
            money_sum(amount).alias("market")
        ),
        "category-market",
    )
    market_share = (
        F.col("market") / category_totals_df.agg(money_sum(F.col("market"))).scalar()
    )
    return (
        customer_spend_df.withColumn(
            "walletShare", amount / money_sum(amount, over=Window.partitionBy(CUSTOMER))
        )
        .join(category_totals_df, "retailerCategory")
        .withColumn("affinityIndex", F.try_divide(F.col("walletShare"), market_share))
        .select(CUSTOMER, "retailerCategory", amount, "walletShare", "affinityIndex")
    )


def home_mall_loyalty(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare each customer's stated preferred mall with the mall where they have the most visit days."""
    tables = open_sources(spark, source)
    visits = F.col("visits")
    preferred_mall_id = F.col("preferredMallId")
    preferred_visits = F.when(F.col("mallId") == preferred_mall_id, visits).when(
        preferred_mall_id.isNotNull(), 0
    )
    return (
        filter_mall_scans(read_accepted_scans(tables, cutoff))
        .groupBy(CUSTOMER, "mallId")
        .agg(F.count_distinct("visitDate").alias("visits"))
        .join(read_profiles(tables).select(CUSTOMER, preferred_mall_id), CUSTOMER)
        .groupBy(CUSTOMER)
        .agg(
            F.sum(visits).alias("mallVisits"),
            F.min_by("mallId", F.struct(-visits, "mallId")).alias("topMallId"),
            (F.max(visits) / F.sum(visits)).alias("topShare"),
            F.max(preferred_mall_id).alias("preferredMallId"),
            (F.sum(preferred_visits) / F.sum(visits)).alias("preferredShare"),
        )
    )


def activity_by_segment(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Aggregate the wide activity table by tier, sign-up source and gender, including all cube subtotals.

    Pre-aggregating at the finest grain means customer rows are aggregated once, not once for each of the eight grouping sets.
    """
    segment_cols = ("tierId", "source", "gender")
    count_exprs = {
        "customers": F.count("*"),
        "scanners": F.count("scanCount"),
        "riskyCustomers": F.count_if(F.col("isRisky") == 1),
        "couponUsers": F.count("couponUsedCount"),
    }
    segment_totals_df = (
        activity_features(spark, source, cutoff, today)
        .groupBy(*segment_cols)
        .agg(
            *(count_expr.alias(name) for name, count_expr in count_exprs.items()),
            money_sum(F.col("totalScanAmount")).alias("spend"),
            F.sum("userVisitCount").alias("visits"),
        )
    )
    return (
        segment_totals_df.cube(*segment_cols)
        .agg(
            F.grouping_id().cast("int").alias("groupingId"),
            *(F.sum(name).alias(name) for name in count_exprs),
            money_sum(F.col("spend")).alias("spend"),
            F.sum("visits").alias("visits"),
        )
        .select(
            "groupingId",
            *segment_cols,
            *count_exprs,
            F.when(F.col("scanners") > 0, F.col("spend")).alias("totalScanAmount"),
            F.try_divide("visits", "scanners").alias("meanVisits"),
        )
    )
