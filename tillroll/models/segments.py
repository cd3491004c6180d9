"""Behavioural customer segmentation using k-means."""

import logging
import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.scan_activity import scan_features
from tillroll.functions.numbers import log_scale
from tillroll.rules import CUSTOMER, CUTOFF
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source

SEGMENTS = 6
SEGMENT_FEATURES = (
    "totalScanAmount",
    "userVisitCount",
    "shoppingInterval",
    "totalRetailers",
    "averageScanAmount",
)

_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 1_000_000
_MAX_ITERATIONS = 50

logger = logging.getLogger(__name__)


def customer_segments(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Cluster customers into six segments by visits, cadence, retailer count and spend, numbered by ascending spend.

    Features are log-scaled and standardised. MLlib samples its initial centroids per partition, so the
    points are partitioned and sorted by customer id alone. This makes the segments reproducible on
    any Spark cluster.
    """
    log_features = (log_scale(F.col(name)).alias(name) for name in SEGMENT_FEATURES)
    customers = materialise(
        scan_features(spark, source, cutoff).select(CUSTOMER, *log_features),
        "segment-points",
    )
    stat_exprs = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in SEGMENT_FEATURES
    )
    count, *feature_stats = customers.agg(F.count("*"), *stat_exprs).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        return customers.select(CUSTOMER, F.lit(0).alias("segment"))
    standardised = (
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(SEGMENT_FEATURES, feature_stats)
    )
    points = customers.select(
        CUSTOMER, array_to_vector(F.array(*standardised)).alias("features")
    )
    num_partitions = max(_MIN_PARTITIONS, math.ceil(count / _POINTS_PER_PARTITION))
    partitioned_df = points.repartition(num_partitions, CUSTOMER).sortWithinPartitions(
        CUSTOMER
    )
    model = KMeans(
        k=SEGMENTS, seed=1, initSteps=4, maxIter=_MAX_ITERATIONS, tol=0.01
    ).fit(partitioned_df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning("the segments were still moving after %d steps", _MAX_ITERATIONS)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        CUSTOMER, F.get(segment_ids, "prediction").alias("segment")
    )
