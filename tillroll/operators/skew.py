"""Joins, aggregations and deduplication for data with skewed keys."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import alias_columns

NUM_SALTS = 1024
DIMENSION_REPLICAS = 64


def row_salt(df: DataFrame) -> Column:
    """Return a salt hashed from the row's content, so it is deterministic across task retries."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALTS))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    keep: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a whole group to one task.

    Rows are salted, and a group's aggregates are replicated once per salt that its rows use. Joining on key and
    salt then spreads a hot key over many tasks, at no cost to the small groups.

    Rows with a null key get null aggregates. If `keep`, a predicate on the aggregates, is given, only the rows of
    matching groups are returned.
    """
    salted_df = df.withColumn("_salt", row_salt(df))
    groups_df = salted_df.groupBy(*keys).agg(
        *alias_columns(aggregates), F.collect_set("_salt").alias("_salt")
    )
    if keep is not None:
        groups_df = groups_df.where(keep)
    replicated_df = groups_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(
        replicated_df, [*keys, "_salt"], "left" if keep is None else "inner"
    ).select(*df.columns, *aggregates)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, without shuffling a hot key to one task.

    `lookup_df` is broadcast if it fits the session's broadcast threshold. Otherwise each of its rows is replicated
    once per salt in use for its key, which reads `df` twice. `how` is "inner", "left", "left_semi" or "left_anti".
    """
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = df.withColumn("_salt", row_salt(df))
    salts_df = salted_df.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    replicated_df = salts_df.join(lookup_df, list(keys)).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like `skew_safe_join`, for a fact table or stream that is far larger than its dimension and is read only once.

    A dimension above the session's broadcast threshold is replicated `DIMENSION_REPLICAS` times, and the fact rows
    are salted with a hash of their `spread_by` column.
    """
    if _fits_broadcast(dimension_df):
        return fact_df.join(F.broadcast(dimension_df), key, how)
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(DIMENSION_REPLICAS)).cast("int")
    )
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(DIMENSION_REPLICAS - 1)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    A streaming `dropDuplicates` does no partial aggregation before its shuffle, so on its own it would send every
    duplicate of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
