"""Aggregation helpers for small array columns, such as one customer's collected counts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty. Averages the middle two values for even sizes."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def array_count_distinct(values: Column) -> Column:
    """Count the distinct non-null values in an array."""
    return F.size(F.array_except(values, F.array(F.lit(None)))).cast("bigint")


def sort_labels_by_weight(labels: Column, weights: Column) -> Column:
    """Return the distinct non-null labels ordered by total integer weight descending, then by label ascending.

    Sorting makes equal labels adjacent, so each label's total weight is the sum over one contiguous run.
    """

    def rank_entries(entries: Column) -> Column:
        def is_run_start(index: Column) -> Column:
            return ~F.get(entries, index - 1)["label"].eqNullSafe(
                F.get(entries, index)["label"]
            )

        def aggregate_run(start: Column, end: Column) -> Column:
            run = F.slice(entries, start + 1, end - start)
            negated_weight = F.aggregate(
                run, F.lit(0).cast("bigint"), lambda acc, entry: acc - entry["weight"]
            )
            return F.struct(
                negated_weight.alias("lightness"),
                F.get(entries, start)["label"].alias("label"),
            )

        def aggregate_runs(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda end, i: aggregate_run(F.get(boundaries, i), end),
            )

        # Null labels sort first and match the out-of-bounds null at index -1, so they never start a run.
        return F.sort_array(
            _evaluate_once(
                F.filter(F.sequence(F.lit(0), F.size(entries)), is_run_start),
                aggregate_runs,
            )
        )["label"]

    return _evaluate_once(
        F.sort_array(F.arrays_zip(labels.alias("label"), weights.alias("weight"))),
        rank_entries,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), func)[0]
