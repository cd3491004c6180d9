"""Label counts, per-group ranking and global row numbering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import explode_rows, create_integer_df
from tillroll.sources.folders import checkpoint_rows

_PLACE_BITS = 33


def count_labels(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Sum `weight` per key, level and label, for several label columns in one pass.

    `levels` maps each level name to its label column. Null labels are ignored.
    Returns the keys, `level`, `label` as a string, and `weight`.
    """
    labels = explode_rows(
        *(
            {"level": level, "label": label.cast("string")}
            for level, label in levels.items()
        )
    )
    return (
        df.select(*keys, weight.alias("weight"), labels)
        .where(F.col("label").isNotNull())
        .groupBy(*keys, "level", "label")
        .agg(F.sum("weight").alias("weight"))
    )


def rank_labels(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `rank` to the output of `count_labels`, by descending weight with ties broken by ascending label."""
    window = Window.partitionBy(*keys, "level").orderBy(F.desc("weight"), "label")
    return counts_df.withColumn("rank", F.row_number().over(window))


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Spark applies the group limit before the shuffle."""
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col("rank") <= n)


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based global row number, `position`, using a distributed sort. `order_by` must have no ties.

    Spark picks range partition boundaries by sampling, but the positions are deterministic. One row count per
    partition is collected to the driver and broadcast as an offset.
    """
    sorted_df = checkpoint_rows(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    offsets, total_rows = [], 0
    for partition_id, row_count in sorted(
        sorted_df.groupBy(F.spark_partition_id()).count().collect()
    ):
        offsets.append((partition_id, total_rows - (partition_id << _PLACE_BITS)))
        total_rows += row_count
    return (
        sorted_df.withColumns(
            {
                "_partition": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
        .join(
            F.broadcast(
                create_integer_df(df.sparkSession, offsets, ["_partition", "_shift"])
            ),
            "_partition",
        )
        .select(*df.columns, (F.col("position") + F.col("_shift")).alias("position"))
    )
