"""Evaluate the predictive models on their holdout periods against simple baselines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import log_scale
from tillroll.models.disputes import dispute_outcome_scores
from tillroll.models.outlook import churn_scores, spend_forecast
from tillroll.models.traffic import mall_traffic_forecast
from tillroll.operators.frames import explode_rows, alias_columns, union_by_name
from tillroll.operators.quantiles import rank_counts
from tillroll.rules import CUTOFF
from tillroll.sources.tables import Source, open_sources


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per `predictor` from the `predicted` scores and binary `actual` labels.

    This is the probability that a positive outranks a negative, with ties counting as half. The `score` is null
    unless both classes are present.
    """
    counts = predictions.groupBy("predictor", F.col("predicted").alias("value")).agg(
        F.count("*").alias("copies"), F.sum("actual").alias("positives")
    )
    mean_rank = F.col("below") + (F.col("copies") + 1) / 2
    positives = F.sum("positives")
    total = F.sum("copies")
    u_statistic = (
        F.sum(mean_rank * F.col("positives")) - positives * (positives + 1) / 2
    )
    auc = F.try_divide(u_statistic, positives * (total - positives))
    return (
        rank_counts(counts, ["predictor"])
        .groupBy("predictor")
        .agg(total.alias("cases"), auc.alias("score"))
    )


def _aggregate_error(predictions: DataFrame, metric: Column) -> DataFrame:
    return predictions.groupBy("predictor").agg(
        F.count("*").alias("cases"), metric.alias("score")
    )


def _unpivot_predictions(
    predictions: DataFrame, label_col: str, *prediction_cols: str
) -> DataFrame:
    """Unpivot `prediction_cols` into one row per record and predictor, dropping records with a null label."""
    unpivoted = explode_rows(
        *(
            {"predictor": name, "predicted": F.col(name).cast("double")}
            for name in prediction_cols
        )
    )
    return predictions.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("double").alias("actual"), unpivoted
    )


def prediction_scorecard(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return holdout metrics for the models and their baselines, to monitor model quality.

    A higher area under the ROC curve is better, and 0.5 is chance. A lower error is better.
    """
    tables = open_sources(spark, source)
    predicted = F.col("predicted")
    actual = F.col("actual")
    churn = _unpivot_predictions(
        churn_scores(spark, tables, cutoff), "churned", "churnScore", "daysAway"
    )
    disputes = _unpivot_predictions(
        dispute_outcome_scores(spark, tables, cutoff), "lost", "lossScore"
    )
    spend = _unpivot_predictions(
        spend_forecast(spark, tables, cutoff),
        "actualAmount",
        "predictedAmount",
        "previousAmount",
    )
    traffic = _unpivot_predictions(
        mall_traffic_forecast(spark, tables, cutoff),
        "actualScans",
        "predictedScans",
        "naiveScans",
    )
    rmsle = F.sqrt(F.avg(F.pow(log_scale(predicted) - log_scale(actual), 2)))
    metrics = [
        ("churn_scores", "area_under_roc", area_under_roc(churn)),
        ("dispute_outcome_scores", "area_under_roc", area_under_roc(disputes)),
        (
            "spend_forecast",
            "root_mean_squared_log_error",
            _aggregate_error(spend, rmsle),
        ),
        (
            "mall_traffic_forecast",
            "mean_absolute_error",
            _aggregate_error(traffic, F.avg(F.abs(predicted - actual))),
        ),
    ]
    return union_by_name(
        df.select(*alias_columns({"model": model, "measure": metric}), "*")
        for model, metric, df in metrics
    )
