"""Error metrics, shrinkage, rounding and binning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName, as_column

# Default shrinkage strength when none has been tuned, in pseudo-ratings at the global mean.
DEFAULT_LAMBDA = 4.6
# Scores equal to this many decimals are ties, so that summation order cannot change a ranking.
SCORE_DECIMALS = 9


def rmse(predicted: ColumnOrName = "pred", actual: ColumnOrName = "rating") -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    return F.sqrt(F.avg(squared(as_column(actual) - as_column(predicted))))


def squared(value: ColumnOrName) -> Column:
    """Square a value by multiplication, which is much cheaper than ``pow``."""
    value = as_column(value)
    return value * value


def shrunk_mean(
    total: ColumnOrName, count: ColumnOrName, prior: Column, lam: float = DEFAULT_LAMBDA
) -> Column:
    """Return the mean shrunk towards ``prior``, weighted as ``lam`` pseudo-observations."""
    count = as_column(count)
    return prior + (as_column(total) - count * prior) / (count + lam)


def percent_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is null or zero."""
    return F.try_divide(as_column(value) - as_column(previous), previous) * 100


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round half to even (banker's rounding) to avoid upward bias."""
    return F.bround(value, decimals)


def score_desc(score: ColumnOrName) -> Column:
    """Return a descending sort order with nulls last, ignoring floating-point noise."""
    return F.round(score, SCORE_DECIMALS).desc_nulls_last()


def power_of_two_floor(count: ColumnOrName) -> Column:
    """Round a positive count down to a power of two, avoiding logarithm rounding errors."""
    return F.pow(F.lit(2), F.length(F.bin(count)) - 1).cast("bigint")


def power_of_ten_floor(count: ColumnOrName) -> Column:
    """Round a positive count down to a power of ten, avoiding logarithm rounding errors."""
    return F.pow(F.lit(10), F.length(as_column(count).cast("string")) - 1).cast(
        "bigint"
    )
