"""Aggregates and arithmetic that guard against rounding error and overflow in edge cases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, stddev_samp, when


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if constant.

    Merging partial aggregates can leave a small rounding error for a constant column, which
    would produce huge values when dividing by the standard deviation.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals; a long would overflow at about 3 billion rows each."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")
