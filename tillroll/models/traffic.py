"""Forecast daily scan counts per mall."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.scans import filter_mall_scans, read_kept_scans
from tillroll.rules import CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources

FORECAST_DAYS = 28

# Exponential decay with a half-life of eight weeks.
_WEEKLY_DECAY = 0.5 ** (1 / 8)

# Shrinkage strength: at this many weighted scans, a mall's own weekday pattern and the pooled one have equal weight.
_POOLED_SCANS = 2000


def _weighted_scans() -> Column:
    return F.sum(
        F.col("scans") * F.pow(F.lit(_WEEKLY_DECAY), F.floor(F.col("age") / 7))
    )


def _compute_weekday_baselines(history: DataFrame) -> DataFrame:
    """Compute the predicted and last week's scans per mall and `weekday`, from daily scan counts by `age`.

    `weekday` is `age` modulo 7, the age of that weekday's latest occurrence in the history (0 to 6).
    """
    age = F.col("age")
    weeks_open = F.greatest((F.max(age) + 1) / 7, F.lit(1.0))
    weighted_weeks = (1 - F.pow(F.lit(_WEEKLY_DECAY), weeks_open)) / (1 - _WEEKLY_DECAY)
    mall_totals = history.groupBy("mallId").agg(
        _weighted_scans().alias("overall"), weighted_weeks.alias("weeks")
    )
    weekday_totals = history.groupBy("mallId", (age % 7).alias("weekday")).agg(
        _weighted_scans().alias("onWeekday"),
        F.sum(F.when(age < 7, F.col("scans"))).alias("naiveScans"),
    )
    weekday_window = Window.partitionBy("weekday")
    pooled_share = F.try_divide(
        F.sum("onWeekday").over(weekday_window), F.sum("overall").over(weekday_window)
    )
    share = (F.col("onWeekday") + _POOLED_SCANS * pooled_share) / (
        F.col("overall") + _POOLED_SCANS
    )
    return (
        mall_totals.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(weekday_totals, ["mallId", "weekday"], "left")
        .fillna(0, ["onWeekday", "naiveScans"])
        .withColumn(
            "predictedScans",
            F.zeroifnull(F.round(F.col("overall") / F.col("weeks") * share, 4)),
        )
    )


def mall_traffic_forecast(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each mall's daily scans for the held-out last four weeks, with actuals and a seasonal naive baseline.

    The forecast is the mall's exponentially smoothed weekly level times the weekday's share of a week. The
    shares of a low-traffic mall are noisy, so they are shrunk towards the shares pooled across all malls.
    """
    origin = F.lit(cutoff - timedelta(days=FORECAST_DAYS))
    daily_scans = materialise(
        filter_mall_scans(read_kept_scans(open_sources(spark, source), cutoff))
        .groupBy("mallId", F.datediff(origin, "visitDate").alias("age"))
        .agg(F.count("*").alias("scans")),
        "mall-days",
    )
    forecast_ages = F.sequence(F.col("weekday") - 7, F.lit(-FORECAST_DAYS), F.lit(-7))
    return (
        _compute_weekday_baselines(daily_scans.where(F.col("age") >= 0))
        .withColumn("age", F.explode(forecast_ages))
        .join(daily_scans, ["mallId", "age"], "left")
        .withColumns(
            {
                "forecastDate": F.date_sub(origin, F.col("age")),
                "actualScans": F.zeroifnull("scans"),
            }
        )
        .select("mallId", "forecastDate", "actualScans", "naiveScans", "predictedScans")
    )
