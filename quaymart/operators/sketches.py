"""KLL quantile sketches for a few very large groups, which can be merged to roll up to coarser groups.

See Karnin, Lang and Liberty, "Optimal quantile approximation in streams" (FOCS 2016).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

# The maximum sketch size: exact up to this many values, then accurate to within n / 20,000 ranks at 99%
# confidence. A sketch never exceeds 1.6 MB.
_SKETCH_SIZE = 65_535
# Each scan task emits a sketch per group. Pre-merge them in this many buckets so that no task merges them all.
_MERGE_BUCKETS = 512


def sketch_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a `sketch` of each group's non-null values, with their exact `value_count`, `least` and `greatest`."""
    partial_sketches = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, spark_partition_id() % _MERGE_BUCKETS)
        .agg(
            kll_sketch_agg_double(value_col, _SKETCH_SIZE).alias("sketch"),
            count("*").alias("value_count"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
        )
    )
    return partial_sketches.groupBy(*group_cols).agg(*merge_sketches())


def merge_sketches() -> list[Column]:
    """Return the aggregate expressions that merge several `sketch_groups` rows into one."""
    return [
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        F.sum("value_count").alias("value_count"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]


def percentile_from_sketch(percent: int) -> Column:
    """Estimate the value at rank ceil(percent * n / 100) from `sketch`. It is always one of the input values."""
    return kll_sketch_get_quantile_double("sketch", lit(percent / 100))
