"""Predict customer churn and spend over the next 90 days.

Predictions are made as of 90 days before the cutoff. The models are trained on a snapshot taken another
90 days earlier, whose labels are known by the prediction date, which prevents target leakage.

A history shorter than 180 days is split in half instead. Time features are normalised by the horizon, so a model
trained on a short horizon transfers to the full one.
"""

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.scans import read_kept_scans
from tillroll.features.visits import tally_visit_days
from tillroll.functions.numbers import log_scale, money_sum
from tillroll.models.regression import fit_logistic_regression, fit_linear_regression
from tillroll.operators.frames import explode_rows
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources

HORIZON = timedelta(days=90)

# Fraction of the oldest visits to ignore as outliers when measuring the history length.
_OUTLIER_SHARE = 0.005

# Upper bound on the log amount, so that exponentiating it does not overflow a double.
_MAX_LOG_AMOUNT = 709.0


def build_customer_features(
    visit_days: DataFrame, horizons: Mapping[date, timedelta]
) -> DataFrame:
    """Aggregate features and labels per `origin` and customer, for customers with a visit by `origin` + `horizon`."""
    age = F.datediff("origin", "visitDate")
    horizon = F.col("horizon")
    is_past = age >= 0
    is_recent = age.between(0, horizon - 1)
    is_future = age < 0
    return (
        visit_days.select(
            "*",
            explode_rows(
                *(
                    {"origin": origin, "horizon": span.days}
                    for origin, span in horizons.items()
                )
            ),
        )
        .where(age >= -horizon)
        .groupBy("origin", "horizon", CUSTOMER)
        .agg(
            F.min(F.when(is_past, age)).alias("daysAway"),
            F.max(F.when(is_past, age)).alias("daysKnown"),
            F.count_if(is_past).alias("visits"),
            F.count_if(is_recent).alias("recentVisits"),
            F.round(F.sum(F.when(is_past, F.exp(-age / horizon))), 6).alias(
                "fadedVisits"
            ),
            F.sum(F.when(is_past, F.col("scans"))).alias("scans"),
            F.sum(F.when(is_past, F.col("acceptedScans"))).alias("acceptedScans"),
            money_sum(F.when(is_past, F.col("spend"))).alias("spend"),
            money_sum(F.when(is_recent, F.col("spend"))).alias("recentSpend"),
            F.count_if(is_future).alias("nextVisits"),
            money_sum(F.when(is_future, F.col("spend"))).alias("nextSpend"),
        )
    )


def cadence_features() -> list[Column]:
    """Return recency, frequency and tenure features over the output of `build_customer_features`."""
    recency = F.col("daysAway") / F.col("horizon")
    tenure = F.col("daysKnown") / F.col("horizon")
    missed_visits = recency * F.col("visits") / (tenure - recency + 1 / 3)
    counts = (
        tenure * HORIZON.days,
        F.col("visits"),
        F.col("fadedVisits"),
        missed_visits,
    )
    return [*map(log_scale, counts), F.exp(-recency)]


def _churn_prior_log_odds() -> Column:
    """Return heuristic churn log odds: zero for one fresh visit, lower with more visits, higher as they age.

    `seen` is the fraction of a horizon that was observed. It corrects for the higher visit rate that the same
    visits imply over a shorter period.
    """
    staleness = 1 - F.exp(-F.col("daysAway") / F.col("horizon"))
    return (
        staleness - 2 * (log_scale(F.col("fadedVisits")) - math.log(2)) + F.log("seen")
    )


def spend_features() -> list[Column]:
    """Return features that predict a returning customer's spend, over the output of `build_customer_features`."""
    acceptance_rate = F.try_divide("acceptedScans", "scans")
    return [
        *map(
            log_scale,
            (
                F.col("spend"),
                F.col("recentSpend"),
                F.col("recentVisits"),
                acceptance_rate,
            ),
        )
    ]


def _build_training_and_scoring_sets(
    spark: SparkSession, source: Source, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training set, as of the earlier origin, and the scoring set, as of one horizon before the cutoff."""
    origin = cutoff - HORIZON
    visit_days = materialise(
        tally_visit_days(read_kept_scans(open_sources(spark, source), cutoff)),
        "visit-days",
    )
    history_days = _history_days(visit_days, origin)
    train_horizon = min(HORIZON, timedelta(max(history_days // 2, 1)))
    observed_fraction = F.when(
        F.col("origin") == origin, min(history_days / HORIZON.days, 1.0)
    ).otherwise(1.0)
    features_df = build_customer_features(
        visit_days, {origin - train_horizon: train_horizon, origin: HORIZON}
    ).withColumn("seen", observed_fraction)
    customers = materialise(features_df.where(F.col("visits") > 0), "customer-outlook")
    return customers.where(F.col("origin") < origin), customers.where(
        F.col("origin") == origin
    )


def _history_days(visit_days: DataFrame, origin: date) -> int:
    """Return the days of history up to `origin`, ignoring outliers. The percentile stores only one count per day."""
    age = F.datediff(F.lit(origin), "visitDate")
    return (
        int(
            visit_days.where(age >= 0)
            .agg(F.zeroifnull(F.percentile(age, 1 - _OUTLIER_SHARE)))
            .first()[0]
        )
        + 1
    )


def churn_scores(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's predicted probability of not scanning in the next 90 days, with the actual outcome."""
    training_df, scoring_df = _build_training_and_scoring_sets(spark, source, cutoff)
    churned = F.col("nextVisits") == 0
    score = fit_logistic_regression(
        training_df, cadence_features(), churned, _churn_prior_log_odds()
    )
    return scoring_df.select(
        CUSTOMER,
        "daysAway",
        churned.cast("int").alias("churned"),
        score.alias("churnScore"),
    )


def spend_forecast(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each customer's accepted spend in the next 90 days, with the actual and previous 90-day spend.

    On the log scale, the forecast is the probability of any spend times the expected amount. It targets
    a low relative error per customer, so it underestimates the total across all customers.
    """
    training_df, scoring_df = _build_training_and_scoring_sets(spark, source, cutoff)
    has_spend = F.col("nextSpend") > 0
    probability = fit_logistic_regression(
        training_df, cadence_features(), has_spend, -_churn_prior_log_odds()
    )
    baseline = log_scale(F.greatest("recentSpend", F.col("spend") / F.col("visits")))
    features = [*cadence_features(), *spend_features(), baseline]
    log_amount = fit_linear_regression(
        training_df.where(has_spend), features, log_scale(F.col("nextSpend")), baseline
    )
    return scoring_df.select(
        CUSTOMER,
        F.col("recentSpend").alias("previousAmount"),
        F.col("nextSpend").alias("actualAmount"),
        F.expm1(
            probability
            * F.least(F.greatest(log_amount, F.lit(0.0)), F.lit(_MAX_LOG_AMOUNT))
        ).alias("predictedAmount"),
    )
