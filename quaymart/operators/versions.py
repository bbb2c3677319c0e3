"""Deduplicate rows, keeping the latest version of each key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def has_non_null_key(key_cols: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in key_cols))


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest `version_col` for each key, including null keys. Tied rows must be duplicates.

    Both strategies keep one row per key in each task before the shuffle, so hot keys add no cost.
    A hash aggregate is about twice as fast as a ranking window, but only supports fixed-width types; with strings
    Spark would fall back to a sort aggregate, which is the slowest of the three.
    """
    value_fields = [field for field in df.schema if field.name not in key_cols]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        latest_values = [
            max_by(field.name, version_col).alias(field.name) for field in value_fields
        ]
        return df.groupBy(*key_cols).agg(*latest_values).select(df.columns)
    # Lead with a hash: Spark sorts fastest on the first column, which may have low cardinality in a composite key.
    partition_cols = [xxhash64(*key_cols), *key_cols] if len(key_cols) > 1 else key_cols
    window = Window.partitionBy(*partition_cols).orderBy(desc(version_col))
    return (
        df.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def get_current_rows(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest row for each key, excluding rows with a null in any key column."""
    return get_latest_rows(df.filter(has_non_null_key(key_cols)), key_cols, version_col)
