"""Exact ranks and quantiles that scale to large, skewed groups.

Spark's exact `percentile` holds a whole group in one task's memory, and a ranking window sorts it in
one task. Here rows are first aggregated to a count per distinct value, then bucketed into narrow log-scale
bands. Only the band totals need a window over the whole group; values are sorted within their band.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bands per factor of e, which makes each about 0.02% wide.
_BANDS = 4096


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank the distinct numeric values within each group, ignoring null values and null keys.

    Returns the keys, `value`, its frequency (`copies`), the number of rows with a smaller value (`below`)
    and the group's row count (`total`).
    """
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("value"))
    return rank_counts(
        values_df.groupBy(*keys, "value").agg(F.count("*").alias("copies")), keys
    )


def rank_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `rank_values`, for input pre-aggregated to one row per group and `value`, with its count in `copies`."""
    value = F.col("value")
    # A non-nullable band stops Spark from inferring a null filter, so both sides of the join reuse one shuffle.
    band = F.zeroifnull(F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS))
    for column in (*keys, "value"):
        counts_df = counts_df.where(F.col(column).isNotNull())
    counts_df = counts_df.withColumn("band", band)
    group_window = Window.partitionBy(*keys)
    band_offsets_df = (
        counts_df.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("inBand"))
        .select(
            *keys,
            "band",
            (
                F.sum("inBand").over(group_window.orderBy("band")) - F.col("inBand")
            ).alias("belowBand"),
            F.sum("inBand").over(group_window).alias("total"),
        )
    )
    offset_in_band = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    ) - F.col("copies")
    return (
        counts_df.withColumn("below", offset_in_band)
        .join(band_offsets_df, [*keys, "band"])
        .withColumn("below", F.col("belowBand") + F.col("below"))
        .drop("band", "belowBand")
    )


def value_at(position: Column) -> Column:
    """Aggregate `rank_values` output to the value at the zero-based `position` in the sorted group."""
    return F.max(F.when(F.col("below") <= position, F.col("value")))


def quantile(probability: float) -> Column:
    """Aggregate `rank_values` output to a quantile, interpolating linearly between the two nearest values."""
    position = (F.col("total") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with its non-null count (`total`) and a quantile column per named probability."""
    quantile_cols = (
        quantile(probability).alias(name) for name, probability in probabilities.items()
    )
    return (
        rank_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("total").alias("total"), *quantile_cols)
    )
