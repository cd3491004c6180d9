"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Return a generator expression that expands each input row into `rows`, which must share column names."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame` on a list, this lets Spark estimate its size."""
    return spark.range(1, numPartitions=1).select(explode_rows(*rows))


def create_integer_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of integers too large for one expression per row. Reading it needs no Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, separators=(",", ":"))), "array<array<bigint>>"
    )
    rows_df = spark.range(1, numPartitions=1).select(F.explode(parsed).alias("row"))
    return rows_df.select(
        *(F.col("row")[i].alias(name) for i, name in enumerate(columns))
    )
