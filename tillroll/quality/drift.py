"""Detect feature drift so that downstream rules and models can be reviewed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.features.activity import (
    get_numeric_feature_columns,
    point_in_time_features,
)
from tillroll.operators.frames import create_literal_df, union_by_name
from tillroll.operators.quantiles import rank_counts, value_at
from tillroll.quality.table_audits import count_values
from tillroll.rules import CUTOFF
from tillroll.sources.tables import Source, open_sources

BINS = 10
DRIFT_THRESHOLD = 0.1

# Values within the tolerance above a bin edge fall into the lower bin. Bin shares have a floor to handle empty bins.
_EDGE_TOLERANCE = 1e-6
_MIN_BIN_SHARE = 1e-4
_SIDES = ("old", "new")


def feature_drift(
    spark: SparkSession,
    source: Source,
    cutoff: date = CUTOFF,
    since: date | None = None,
) -> DataFrame:
    """Compare numeric features as of `cutoff` and `since` (default: 365 days earlier). See `measure_drift`."""
    tables = open_sources(spark, source)
    old_df, new_df = (
        point_in_time_features(spark, tables, as_of_date)
        for as_of_date in (since or cutoff - timedelta(365), cutoff)
    )
    return measure_drift(old_df, new_df, get_numeric_feature_columns(new_df))


def measure_drift(
    old_df: DataFrame, new_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return one row per numeric column with its old and new null share and mean, `psi`, and a `drifted` flag.

    `psi` is the population stability index over the exact deciles of the old values, with a separate bin for
    nulls. It is null if either input is empty.
    """
    value_counts = {
        side: count_values(df, columns) for side, df in zip(_SIDES, (old_df, new_df))
    }
    deciles = (
        value_at(F.expr(f"({decile} * total - 1) div {BINS}"))
        for decile in range(1, BINS)
    )
    edges_df = (
        rank_counts(value_counts["old"], ["feature"])
        .groupBy("feature")
        .agg(F.array(*deciles).alias("edges"))
    )
    value = F.col("value")
    bin_index = F.size(
        F.filter(
            F.coalesce("edges", F.array()), lambda edge: value - edge > _EDGE_TOLERANCE
        )
    )
    all_features_df = create_literal_df(
        old_df.sparkSession, ({"feature": name} for name in columns)
    )
    bins_df = (
        union_by_name(
            [
                *(
                    value_counts[side].withColumnRenamed("copies", side)
                    for side in _SIDES
                ),
                all_features_df,
            ]
        )
        .join(F.broadcast(edges_df), "feature", "left")
        .groupBy("feature", F.when(value.isNotNull(), bin_index).alias("bin"))
        .agg(
            *(F.zeroifnull(F.sum(side)).alias(side) for side in _SIDES),
            *(F.sum(value * F.col(side)).alias(f"{side}Sum") for side in _SIDES),
        )
    )

    def bin_share(side: str) -> Column:
        total = F.sum(side).over(Window.partitionBy("feature"))
        return F.when(total > 0, F.greatest(F.col(side) / total, F.lit(_MIN_BIN_SHARE)))

    def count_where(condition: Column, side: str) -> Column:
        return F.sum(F.when(condition, F.col(side)).otherwise(0))

    old_share = F.col("oldShare")
    new_share = F.col("newShare")
    is_null_bin = F.col("bin").isNull()
    return (
        bins_df.withColumns({f"{side}Share": bin_share(side) for side in _SIDES})
        .groupBy("feature")
        .agg(
            *(
                F.try_divide(count_where(is_null_bin, side), F.sum(side)).alias(
                    f"{side}NullShare"
                )
                for side in _SIDES
            ),
            *(
                F.try_divide(
                    F.sum(f"{side}Sum"), count_where(~is_null_bin, side)
                ).alias(f"{side}Mean")
                for side in _SIDES
            ),
            F.sum((new_share - old_share) * F.log(new_share / old_share)).alias("psi"),
        )
        .withColumn("drifted", F.col("psi") > DRIFT_THRESHOLD)
    )
