"""Additive features, computed as sums per customer.

Each source row is mapped to an *increment*: its contribution to each counter, or null where the counter
does not apply. Summing increments leaves a counter null for a customer with no matching rows, which
lets the activity table distinguish "no data" from zero. Increments from any number of tables or
streams can be unioned and aggregated in a single shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_by_name
from tillroll.rules import CUSTOMER


class CounterSpec(NamedTuple):
    """Definition of an output column that sums `value` over the rows where `applies` is true."""

    name: str
    applies: Column
    value: Column | int = 1


def compute_increments(
    df: DataFrame, customer_col: str, counters: Sequence[CounterSpec]
) -> DataFrame:
    """Compute each row's contribution to each counter, dropping rows with a null customer or no matching counter."""
    is_counted = F.col(customer_col).isNotNull() & reduce(
        or_, (counter.applies for counter in counters)
    )
    return df.where(is_counted).select(
        F.col(customer_col).alias(CUSTOMER),
        *(
            F.when(applies, value).cast("bigint").alias(name)
            for name, applies, value in counters
        ),
    )


def sum_increments(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` and sum every counter, returning one row per customer."""
    unioned = union_by_name(dfs)
    return unioned.groupBy(CUSTOMER).agg(
        *(F.sum(name).alias(name) for name in unioned.columns if name != CUSTOMER)
    )
