"""Preview the changes a release would make before publishing it."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from quaymart.functions.aggregates import total
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.joins import join_null_safe
from quaymart.parallel import parallel_map
from quaymart.plans.marts.declarations import MARTS, Mart
from quaymart.plans.marts.publishing import get_current_folder, is_written

# Tolerances for floating-point differences caused by summation order.
_ABSOLUTE_TOLERANCE = 1e-6
_RELATIVE_TOLERANCE = 1e-10


def preview_release(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count the groups a release would add, remove or change in each report, without modifying published data.

    A broken feed shows up as removed groups or a lower total before it reaches readers. If a report was never
    published, all its groups count as added. The counts are stored as a validation report.
    """
    lake, warehouse = open_locations(spark, source, target)

    def preview_mart(mart: Mart) -> DataFrame:
        new_df = mart.compute(lake)
        old_df = (
            spark.read.parquet(get_current_folder(mart, warehouse))
            if is_written(mart, warehouse)
            else new_df.limit(0)
        )
        return diff_reports(mart, old_df, new_df)

    return warehouse.write(
        union_all(parallel_map(spark, MARTS, preview_mart)),
        "validation",
        "release_preview",
    )


def diff_reports(mart: Mart, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two versions of a report by group key and return a one-row summary."""
    measures = {
        name: data_type
        for name, data_type in mart.columns.items()
        if name not in mart.key
    }
    old_df, new_df = (
        df.select(*mart.key, struct(*measures).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    in_both = isnotnull("old") & isnotnull("new")
    measures_match = reduce(
        and_, (_values_match(name, data_type) for name, data_type in measures.items())
    )
    return join_null_safe(old_df, new_df, mart.key, "full").agg(
        lit(mart.table).alias("table_name"),
        count_if(isnull("old")).alias("added_groups"),
        count_if(isnull("new")).alias("removed_groups"),
        count_if(in_both & ~measures_match).alias("changed_groups"),
        count_if(in_both & measures_match).alias("unchanged_groups"),
        total(f"old.{mart.counting_column}").alias("counted_before"),
        total(f"new.{mart.counting_column}").alias("counted_after"),
    )


def _values_match(name: str, data_type: str) -> Column:
    old = col(f"old.{name}")
    new = col(f"new.{name}")
    if data_type != "double":
        return old.eqNullSafe(new)
    within_tolerance = F.abs(
        old - new
    ) <= _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * least(F.abs(old), F.abs(new))
    return coalesce(within_tolerance, old.eqNullSafe(new))
