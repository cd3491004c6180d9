"""Estimate the incremental spend caused by coupons, using propensity score stratification."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.activity import read_profiles
from tillroll.features.offers import read_unlocks
from tillroll.features.scans import read_kept_scans
from tillroll.features.visits import tally_visit_days
from tillroll.functions.dates import to_day, is_on_or_before
from tillroll.functions.numbers import log_scale
from tillroll.models.outlook import (
    HORIZON,
    cadence_features,
    build_customer_features,
    spend_features,
)
from tillroll.models.regression import fit_logistic_regression
from tillroll.operators.frames import alias_columns
from tillroll.operators.quantiles import rank_values, value_at
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, Sources, open_sources

# Number of equal-width propensity score bands within which customers are compared.
PROPENSITY_BANDS = 10

# Spend is winsorised at this quantile of the members with non-zero spend.
SPEND_CAP_QUANTILE = 0.99


def _build_study_cohort(tables: Sources, cutoff: date) -> DataFrame:
    """Return members as of 90 days before `cutoff`, with their prior behaviour and subsequent coupon use and spend."""
    origin = cutoff - HORIZON
    redeemed_at = F.col("redeemedAt")
    coupons = (
        read_unlocks(tables, cutoff, ("coupon",))
        .groupBy(CUSTOMER)
        .agg(
            F.count_if(is_on_or_before(F.col("unlockedAt"), origin)).alias(
                "earlierUnlocks"
            ),
            F.count_if(is_on_or_before(redeemed_at, origin)).alias("earlierUses"),
            F.count_if(
                is_on_or_before(redeemed_at, cutoff)
                & ~is_on_or_before(redeemed_at, origin)
            ).alias("uses"),
        )
    )
    return (
        read_profiles(tables)
        .where(is_on_or_before(F.col("signupAt"), origin))
        .select(
            CUSTOMER,
            F.datediff(F.lit(origin), to_day(F.col("signupAt"))).alias("memberDays"),
        )
        .join(
            build_customer_features(
                tally_visit_days(read_kept_scans(tables, cutoff)), {origin: HORIZON}
            ),
            CUSTOMER,
            "left",
        )
        .join(coupons, CUSTOMER, "left")
        .fillna(0)
        .withColumns({"horizon": F.lit(HORIZON.days), "user": F.col("uses") > 0})
    )


def _compute_spend_cap(members: DataFrame) -> float:
    spenders = members.select(
        F.lit(0).alias("everyone"), _max_abs_spend().alias("spend")
    ).where(F.col("spend") > 0)
    cap = value_at(F.floor((F.col("total") - 1) * SPEND_CAP_QUANTILE))
    return (
        rank_values(spenders, ["everyone"], "spend").agg(F.zeroifnull(cap)).first()[0]
    )


def _max_abs_spend() -> Column:
    return F.greatest(F.abs("recentSpend"), F.abs("nextSpend"))


def _compare_within_bands(
    members: DataFrame, covariates: Sequence[Column], cap: float
) -> DataFrame:
    """Compare treated and control members per `band`: counts, mean spend, estimate variance and covariate balance."""
    is_treated = F.col("user")
    pre_spend, post_spend = (
        F.greatest(F.least(name, F.lit(cap)), F.lit(-cap))
        for name in ("recentSpend", "nextSpend")
    )
    change = post_spend - pre_spend
    stddevs = members.agg(
        *(F.nullifzero(F.round(F.stddev_pop(covariate), 9)) for covariate in covariates)
    ).first()

    def mean_difference(value: Column) -> Column:
        return F.avg(F.when(is_treated, value)) - F.avg(F.when(~is_treated, value))

    def variance_of_mean_change(in_group: Column) -> Column:
        # Sample variance is undefined for a single member, so fall back to the variance of the whole band.
        return F.try_divide(
            F.coalesce(F.var_samp(F.when(in_group, change)), F.var_samp(change)),
            F.count_if(in_group),
        )

    return members.groupBy("band").agg(
        F.count_if(is_treated).alias("users"),
        F.count_if(~is_treated).alias("others"),
        F.count_if(_max_abs_spend() > cap).alias("capped"),
        F.avg(F.when(is_treated, post_spend)).alias("userMean"),
        F.avg(F.when(~is_treated, post_spend)).alias("otherMean"),
        mean_difference(pre_spend).alias("gapBefore"),
        (
            variance_of_mean_change(is_treated) + variance_of_mean_change(~is_treated)
        ).alias("variance"),
        F.array(
            *(
                mean_difference(covariate) / stddev
                for covariate, stddev in zip(covariates, stddevs)
            )
        ).alias("habitGaps"),
    )


def coupon_uplift(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the incremental accepted spend per coupon user over the last 90 days, relative to similar non-users.

    Members are stratified by their propensity to redeem a coupon, fitted on their behaviour before that period
    (Rosenbaum and Rubin, 1984). There is one row per band, plus an 'all' row that weights the bands by overlap
    (users * controls / members), so a band with few of either gets little weight. Every member is in one band;
    `unmatched` counts members whose band lacks either users or controls and therefore has no estimate.

    `uplift` is the difference-in-differences `userSpend` - `controlSpend` - `priorGap`, where `priorGap` is the same
    difference in the previous 90 days. `capped` counts members whose spend was winsorised at the 99th percentile of
    spenders. `imbalance` is the largest absolute standardised mean difference across the covariates; above about 0.1
    the groups are not comparable. This is an observational estimate: any other change that affected only coupon
    users is included in it.
    """
    members = materialise(
        _build_study_cohort(open_sources(spark, source), cutoff), "uplift-members"
    )
    engagement_features = [
        log_scale(F.col(name))
        for name in ("memberDays", "earlierUnlocks", "earlierUses")
    ]
    covariates = [
        *cadence_features(),
        *spend_features(),
        *engagement_features,
        (F.col("visits") == 0).cast("int"),
    ]
    propensity = fit_logistic_regression(members, covariates, F.col("user"))
    band = F.least(F.floor(propensity * PROPENSITY_BANDS) + 1, F.lit(PROPENSITY_BANDS))
    band_stats = _compare_within_bands(
        members.withColumn("band", band.cast("string")),
        covariates,
        _compute_spend_cap(members),
    )
    band_size = F.col("users") + F.col("others")
    overlap = F.col("users") / band_size * F.col("others")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * overlap), F.sum(overlap))

    aggregations = {
        "couponUsers": F.sum("users"),
        "controls": F.sum("others"),
        "unmatched": F.sum(F.when(overlap == 0, band_size).otherwise(0)),
        "capped": F.sum("capped"),
        "userSpend": weighted_mean(F.col("userMean")),
        "controlSpend": weighted_mean(F.col("otherMean")),
        "priorGap": weighted_mean(F.col("gapBefore")),
        "uplift": weighted_mean(
            F.col("userMean") - F.col("otherMean") - F.col("gapBefore")
        ),
        "standardError": F.try_divide(
            F.sqrt(F.sum(F.col("variance") * overlap**2)), F.sum(overlap)
        ),
        "imbalance": F.greatest(
            *(
                F.abs(weighted_mean(F.get("habitGaps", i)))
                for i in range(len(covariates))
            )
        ),
    }
    return (
        band_stats.rollup("band")
        .agg(*alias_columns(aggregations))
        .fillna({"band": "all"})
    )
