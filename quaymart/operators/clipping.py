"""Outlier detection by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from quaymart.operators.frames import union_all
from quaymart.operators.joins import lookup_join
from quaymart.storage.files import materialize


def find_sigma_clipped_rows(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Return the outlier rows removed by iterative sigma clipping within each group.

    Each pass removes values more than `num_stddevs` population standard deviations from the mean of the remaining
    values. The result has the columns of `df`, the `pass_no` that removed the row, and that pass's `mean` and `stddev`.

    A group's remaining values always form a range, so each pass is one aggregation over the original input and
    materializes one row per group. A group whose min and max are both within the threshold has converged and is
    excluded from later passes. `df` is scanned once per pass and should be materialized.
    """
    if max_passes < 1:
        raise ValueError("clipping needs at least one pass")

    def is_outlier(col_name: str) -> Column:
        return F.abs(col(col_name) - col("mean")) > num_stddevs * col("stddev")

    def select_rows_in_range(stats: DataFrame) -> DataFrame:
        return lookup_join(df, stats, group_col, null_safe=True).filter(
            col(value_col).between(col("low"), col("high"))
        )

    remaining, pass_stats = df, []
    for pass_no in range(1, max_passes + 1):
        group_stats = remaining.groupBy(group_col).agg(
            lit(pass_no).alias("pass_no"),
            avg(value_col).alias("mean"),
            stddev_pop(value_col).alias("stddev"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        groups_with_outliers = group_stats.filter(
            (col("low") < col("high")) & (is_outlier("low") | is_outlier("high"))
        )
        pass_stats.append(materialize(groups_with_outliers, "clipping-pass"))
        if pass_stats[-1].isEmpty():
            break
        remaining = select_rows_in_range(pass_stats[-1]).filter(~is_outlier(value_col))
    return (
        select_rows_in_range(union_all(pass_stats))
        .filter(is_outlier(value_col))
        .drop("low", "high")
    )
