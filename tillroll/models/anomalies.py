"""Multivariate anomaly detection on customer activity."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.activity import activity_features, get_numeric_feature_columns
from tillroll.functions.numbers import log_scale
from tillroll.rules import CUSTOMER, CUTOFF, TODAY
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source

# Added to each standardised variance, so that nearly collinear features do not dominate.
_RIDGE = 0.1

# A log-scaled feature with a standard deviation below this is treated as constant.
_MIN_DEVIATION = 1e-5


def behaviour_anomaly_scores(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Score how unusual each row of the wide activity table is, to surface abuse that the risk flag misses.

    `anomalyScore` is the Mahalanobis distance of the log-scaled features from the mean, normalised by the number
    of features: about 1 or less is typical. It also rises for unusual combinations of individually common values,
    such as many redemptions with few bills. `mainFeature` is the feature that contributes most to the score.
    """
    activity = activity_features(spark, source, cutoff, today)
    feature_cols = get_numeric_feature_columns(activity)
    vector = F.array(*(log_scale(F.col(name)) for name in feature_cols))
    vectors = materialise(
        activity.select(CUSTOMER, "isRisky", vector.alias("point")), "activity-points"
    )
    mean, precision = _compute_mean_and_precision(vectors, len(feature_cols))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = (
                batch["point"].flatten().to_numpy().reshape(-1, len(feature_cols))
                - mean
            )
            contributions = centred * (centred @ precision)
            distance = np.sqrt(np.maximum(contributions.mean(axis=1), 0))
            columns = [
                batch[CUSTOMER],
                distance,
                pa.array(feature_cols).take(contributions.argmax(axis=1)),
                batch["isRisky"],
            ]
            yield pa.record_batch(
                columns, names=[CUSTOMER, "anomalyScore", "mainFeature", "isRisky"]
            )

    return vectors.mapInArrow(
        score_batches,
        f"{CUSTOMER} bigint, anomalyScore double, mainFeature string, isRisky int",
    )


def _compute_mean_and_precision(
    vectors: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and regularised inverse covariance from a Gram matrix accumulated in one pass.

    The driver collects one sum per pair of features, regardless of the number of customers.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_features + 1, num_features + 1))
        for batch in batches:
            features = batch["point"].flatten().to_numpy().reshape(-1, num_features)
            augmented = np.column_stack([np.ones(batch.num_rows), features])
            partial_gram += augmented.T @ augmented
        yield pa.record_batch(
            [np.arange(partial_gram.size), partial_gram.ravel()],
            names=["cell", "total"],
        )

    cells = (
        vectors.select("point")
        .mapInArrow(compute_partial_gram, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    gram = np.zeros((num_features + 1, num_features + 1))
    for cell, total in cells.collect():
        gram.flat[cell] = total
    moments = gram / max(gram[0, 0], 1)
    mean = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(mean, mean)
    variances = np.diag(covariance)
    return mean, np.linalg.inv(
        covariance
        + np.diag(np.where(variances > _MIN_DEVIATION**2, _RIDGE * variances, 1))
    )
