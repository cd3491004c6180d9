"""Numeric expressions, such as sums and rates, whose results are independent of row order."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Below this magnitude, a double represents an amount's whole cents exactly.
_EXACT_CENTS_LIMIT = 1e13


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def money_sum(
    amount: Column, *, over: WindowSpec | None = None, less: Column | None = None
) -> Column:
    """Sum the non-null amounts, returning 0 if there are none.

    Cents are summed as whole numbers, so ordinary monetary amounts give bit-identical totals regardless
    of partitioning, and those totals can be re-aggregated. Sub-cent remainders and very large amounts
    are summed separately, so no amount is rounded or overflows a decimal type.

    `over` computes the sum over a window. `less` is an aggregate to subtract from the total with the same precision.
    """
    cents, remainder = (F.sum(part) for part in _split_cents_and_remainder(amount))
    if over is not None:
        cents = cents.over(over)
        remainder = remainder.over(over)
    if less is not None:
        deducted_cents, deducted_remainder = _split_cents_and_remainder(
            F.coalesce(less, F.lit(0.0))
        )
        cents = cents - deducted_cents
        remainder = remainder - deducted_remainder
    return F.coalesce(cents / 100 + remainder, F.lit(0.0))


def _split_cents_and_remainder(amount: Column) -> tuple[Column, Column]:
    cents = F.when(F.abs(amount) < _EXACT_CENTS_LIMIT, F.rint(amount * 100)).otherwise(
        0.0
    )
    return cents, amount - cents / 100


def rounded_rate(numerator: Column, denominator: Column) -> Column:
    """Return a ratio to two decimal places, scaled as a double and then rounded half to even, so 23/40 gives 0.57.

    `round` and `bround` operate on the decimal representation instead, which would shift the risk flag's threshold.
    """
    return F.rint(numerator / denominator * 100) / 100


def log_scale(number: Column) -> Column:
    """Apply ln(1 + x) to long-tailed counts and amounts. Null, negative and non-finite values map to 0."""
    return F.log1p(F.greatest(finite(number.cast("double")), F.lit(0.0)))


def weighted_sum(terms: Iterable[Column], weights: Iterable[float]) -> Column:
    """Sum each term multiplied by its weight, ignoring terms without a corresponding weight."""
    return sum(
        (term * float(weight) for term, weight in zip(terms, weights)), F.lit(0.0)
    )
