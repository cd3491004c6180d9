"""Skew-resistant operators over each key's time-ordered rows.

An ordinary window would sort all rows of a key in one task. These operators split each key's timeline
into time buckets, process each bucket separately, and carry only one or two summary rows per bucket
across the timeline. A task therefore handles either one bucket of a key, or a number of summary rows
bounded by the time range.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import interval_literal, month_label, time_bucket
from tillroll.operators.frames import alias_columns, union_by_name
from tillroll.operators.skew import skew_safe_join, row_salt
from tillroll.sources.folders import materialise

TIME_BUCKET = timedelta(hours=1)
HOT_KEY_THRESHOLD = 100_000
_ID_BLOCK_BITS = 16


def least_since(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add to each probe row the minimum of each value over its key's events at or after the probe time.

    With a value that sorts by event time first, this is a forward as-of join. Probes with a null
    time or no matching event get nulls.
    """
    return _as_of_join(
        probes, events, key, probe_time, event_time, values, forward=True
    )


def greatest_until(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Like `least_since`, but add the maximum of each value over the events at or before the probe time."""
    return _as_of_join(
        probes, events, key, probe_time, event_time, values, forward=False
    )


def _as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    values: Mapping[str, Column],
    forward: bool,
) -> DataFrame:
    """Compute the result once per key, timestamp and salt, then join it back to the probes."""
    agg_fn, combine_fn, sort_order = (
        (F.min, F.least, F.desc) if forward else (F.max, F.greatest, F.asc)
    )
    aggregates = [agg_fn(name).alias(name) for name in values]
    is_probe = F.col("_salt").isNotNull()
    salted_probes_df = probes.withColumns(
        {"_time": F.col(probe_time), "_salt": row_salt(probes)}
    )
    event_values_df = events.select(
        key, F.col(event_time).alias("_time"), *alias_columns(values)
    )
    timeline_df = (
        union_by_name([salted_probes_df.select(key, "_time", "_salt"), event_values_df])
        .where(F.col(key).isNotNull() & F.col("_time").isNotNull())
        .groupBy(key, "_time", "_salt")
        .agg(*aggregates)
        .withColumn("_slice", F.zeroifnull(time_bucket(F.col("_time"), TIME_BUCKET)))
    )
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy(sort_order("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        timeline_df.groupBy(key, "_slice")
        .agg(F.bool_or(is_probe).alias("_asked"), *aggregates)
        .withColumn(
            "_carried",
            F.struct(
                *(agg_fn(name).over(preceding_buckets).alias(name) for name in values)
            ),
        )
        .where("_asked")
        .select(key, "_slice", "_carried")
    )
    bucket_window = Window.partitionBy(key, "_slice").orderBy(sort_order("_time"))
    results_df = (
        timeline_df.withColumns(
            {name: agg_fn(name).over(bucket_window) for name in values}
        )
        .where(is_probe)
        .join(carryover_df, [key, "_slice"])
        .select(
            key,
            "_time",
            "_salt",
            *(combine_fn(name, F.col("_carried")[name]).alias(name) for name in values),
        )
    )
    return salted_probes_df.join(results_df, [key, "_time", "_salt"], "left").select(
        *probes.columns, *values
    )


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Return one row per pair of consecutive events: the keys, and the two values as `origin` and `destination`.

    Times and values must not be null, and `tie_break_col` must hold a unique integer. Rows are paired in successively
    wider windows: a block of ids at one timestamp, a time bucket, then the whole timeline. Only the first and last row
    of each window take part in the next, so even a burst of duplicates in one second is spread over many tasks.
    """
    origin = F.col("origin")
    is_last = F.col("_last")
    tie_breaker = F.col(tie_break_col)
    partition_levels = (
        [time_col, F.shiftright(tie_breaker, _ID_BLOCK_BITS)],
        [time_bucket(F.col(time_col), TIME_BUCKET)],
        [],
    )
    pairs_df = df.select(
        *keys,
        time_col,
        tie_breaker,
        *alias_columns(
            {"origin": None, "destination": F.col(value_col), "_last": True}
        ),
    )
    for partition_cols in partition_levels:
        interior_row_key = F.when(origin.isNotNull() & ~is_last, tie_breaker)
        window = Window.partitionBy(*keys, *partition_cols, interior_row_key).orderBy(
            time_col, tie_breaker
        )
        previous_value = F.lag("destination").over(window)
        next_value = F.lead("destination").over(window)
        pairs_df = pairs_df.withColumns(
            {
                "origin": F.coalesce(origin, previous_value),
                "_last": is_last & next_value.isNull(),
            }
        )
    return pairs_df.where(origin.isNotNull()).select(*keys, "origin", "destination")


def sessionise(
    intervals_df: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add a `session` number shared by a key's intervals that overlap or are at most `gap` apart.

    All intervals of a key are sorted in one task, so pre-aggregate events to one interval per `gap`-sized bucket.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "_opens", F.col(start_col) - max_previous_end > interval_literal(gap)
    )
    return flagged_df.withColumn("session", F.count_if("_opens").over(window)).drop(
        "_opens"
    )


def number_events(
    events: DataFrame,
    key: str,
    time_col: str,
    detail_cols: Sequence[str],
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Number each key's events from 1, ordered by `time_col` and `detail_cols`.

    Returns the key, time and detail columns with `number`, the previous event's time (`previousAt`) and `month`.
    Keys and times must not be null. The events are read several times but shuffled only once. The output is sorted
    by `month`, so it can be written partitioned by month without another shuffle.

    Each key is bucketed by month, or by hour in months where it has more than `crowd` events. A carry-over row at the
    start of the bucket summarises the key's earlier events, holding their count and their latest timestamp.
    """
    events_df = events.select(
        key, time_col, *detail_cols, month_label(F.col(time_col)).alias("month")
    )
    aggregates = [F.count("*").alias("_size"), F.max(time_col).alias("_last")]
    is_hot = F.col("_size") > crowd
    monthly_stats_df = materialise(
        events_df.groupBy("month", key).agg(*aggregates), "months"
    )
    hot_months_df = materialise(
        monthly_stats_df.where(is_hot).drop("_last"), "crowded-months"
    )
    bucketed_df = skew_safe_join(events_df, hot_months_df, ["month", key])
    bucketed_df = bucketed_df.withColumn(
        "_slice", F.when(is_hot, time_bucket(F.col(time_col), TIME_BUCKET))
    )
    bucket_keys = ["month", key, "_slice"]
    prior_count = F.col("_ahead")
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("_last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        union_by_name(
            [
                monthly_stats_df.where(~is_hot),
                bucketed_df.where(is_hot).groupBy(*bucket_keys).agg(*aggregates),
            ]
        )
        .withColumns(
            {
                "_ahead": F.sum("_size").over(preceding_buckets),
                time_col: F.max("_last").over(preceding_buckets),
            }
        )
        .where(prior_count.isNotNull())
        .select(*bucket_keys, time_col, prior_count)
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(time_col, *detail_cols)
    event_number = F.sum(F.coalesce(prior_count, F.lit(1))).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name([bucketed_df.drop("_size"), carryover_df])
        .repartitionByRange(*bucket_keys)
        .withColumns(
            {"number": event_number, "previousAt": F.lag(time_col).over(bucket_window)}
        )
        .where(prior_count.isNull())
        .select(key, time_col, *detail_cols, "number", "previousAt", "month")
    )
