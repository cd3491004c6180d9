"""Audits of the wide activity table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.features.activity import (
    activity_features,
    build_feature_families,
    get_numeric_feature_columns,
    read_profiles,
)
from tillroll.operators.frames import create_literal_df, union_by_name
from tillroll.operators.quantiles import quantile, rank_counts
from tillroll.rules import CUSTOMER, CUTOFF, TODAY
from tillroll.sources.folders import materialise
from tillroll.sources.tables import Source, open_sources


def profile_coverage(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Return customers missing from the wide table: those with a profile but no activity, or the reverse."""
    tables = open_sources(spark, source)
    scan_features_df, *other_feature_dfs = build_feature_families(
        spark, tables, cutoff, today=cutoff
    )
    active_df = union_by_name(
        [
            scan_features_df.select(CUSTOMER, "scanCount"),
            *(df.select(CUSTOMER) for df in other_feature_dfs),
        ]
    )
    profiles_df = read_profiles(tables).select(CUSTOMER, F.lit(True).alias("profiled"))
    return (
        union_by_name([active_df.withColumn("active", F.lit(True)), profiles_df])
        .groupBy(CUSTOMER)
        .agg(*(F.max(name).alias(name) for name in ("active", "profiled", "scanCount")))
        .where(F.col("active").isNull() | F.col("profiled").isNull())
        .select(
            CUSTOMER,
            F.when(F.col("profiled"), "profile_only")
            .otherwise("activity_only")
            .alias("side"),
            F.zeroifnull("scanCount").alias("scanCount"),
        )
    )


def count_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Materialise the value counts of each numeric column, including nulls, as `feature`, `value` and `copies`."""
    unpivoted_df = df.select(*(F.col(name).cast("double") for name in columns)).unpivot(
        [], columns, "feature", "value"
    )
    return materialise(
        unpivoted_df.groupBy("feature", "value").agg(F.count("*").alias("copies")),
        "value-counts",
    )


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per numeric column with its non-null, null and zero counts and exact min, max, mean and median."""
    value_counts_df = count_values(df, columns)
    value, frequency = F.col("value"), F.col("copies")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    all_features_df = create_literal_df(
        df.sparkSession, ({"feature": name, "copies": 0} for name in columns)
    )
    medians_df = (
        rank_counts(value_counts_df, ["feature"])
        .groupBy("feature")
        .agg(quantile(0.5).alias("medianValue"))
    )
    return (
        union_by_name([value_counts_df, all_features_df])
        .groupBy("feature")
        .agg(
            count_where(value.isNotNull()).alias("filledRows"),
            count_where(value.isNull()).alias("nullRows"),
            count_where(value == 0).alias("zeroRows"),
            F.min(value).alias("minValue"),
            F.max(value).alias("maxValue"),
            F.try_divide(
                F.sum(value * frequency), count_where(value.isNotNull())
            ).alias("meanValue"),
        )
        .join(medians_df, "feature", "left")
    )


def feature_column_profile(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Profile every numeric feature in the wide table for review before downstream use."""
    features_df = activity_features(spark, source, cutoff, today)
    return profile_columns(features_df, get_numeric_feature_columns(features_df))
