"""Build range predicates from a batch's keys so that Parquet can skip row groups and pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

_MAX_RANGES = 32


def compute_covering_ranges(df: DataFrame, column: str) -> list[tuple]:
    """Return up to `_MAX_RANGES` (min, max) ranges with similar distinct counts that cover all non-null values."""
    values = (
        df.select(column).dropna().distinct().repartitionByRange(_MAX_RANGES, column)
    )
    bounds = values.groupBy(spark_partition_id()).agg(F.min(column), F.max(column))
    return [(low, high) for _, low, high in bounds.collect()]


def in_ranges(column: str, ranges: list[tuple]) -> Column:
    """Return whether `column` falls within any of the inclusive `ranges`."""
    if len(ranges) > 1:
        # Split in half to keep the expression tree shallow, even with many ranges.
        return in_ranges(column, ranges[: len(ranges) // 2]) | in_ranges(
            column, ranges[len(ranges) // 2 :]
        )
    return col(column).between(*ranges[0]) if ranges else lit(False)
