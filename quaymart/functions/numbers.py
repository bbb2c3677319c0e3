"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, rint, signum


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Assign a value to a log-scale bucket with a relative width of about 1 / `resolution`.

    The bucket index is non-decreasing in the value, and null for null input. The bucket count is independent of the
    row count: the entire 64-bit integer range spans fewer than 88 * `resolution` buckets.
    """
    return rint(signum(value) * log1p(F.abs(value.cast("double"))) * resolution)
