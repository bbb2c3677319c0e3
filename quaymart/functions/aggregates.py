"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when

_MEDIAN_ACCURACY = 20_000


def sketched_median(column: Column | str) -> Column:
    """Approximate the median with a mergeable sketch: rank ceil(n/2) of n non-null values, within n / 20,000 ranks."""
    return percentile_approx(column, 0.5, _MEDIAN_ACCURACY)


def total(counts: Column | str) -> Column:
    """Sum the counts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(counts), lit(0))


def sum_where(condition: Column, counts: Column | str) -> Column:
    """Sum the counts over rows that match the condition. A null condition is treated as false."""
    return total(when(condition, col(counts) if isinstance(counts, str) else counts))
