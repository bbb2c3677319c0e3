"""Profile the raw columns to determine what cleaning they need."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, ltrim
from pyspark.sql.types import StringType, StructField

from quaymart.locations import Source, open_lake
from quaymart.operators.frames import aggregate_rows, union_all
from quaymart.parallel import parallel_map
from quaymart.sources.tables import RAW_TABLES, Table


def profile_raw_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute null counts for all stored columns, plus blank counts, padded counts and maximum length for strings.

    Only U+0020 counts as a space, as in cleaning. Each table is scanned once.
    """
    lake = open_lake(spark, source)

    def profile_table(table: Table) -> DataFrame:
        raw_df = lake.stored(table)
        profile_df = aggregate_rows(
            raw_df, map(_build_profile_aggregates, raw_df.schema)
        )
        return profile_df.select(lit(table.raw_name).alias("table_name"), "*")

    return union_all(parallel_map(spark, RAW_TABLES, profile_table))


def _build_profile_aggregates(field: StructField) -> dict[str, Column]:
    column = col("`" + field.name.replace("`", "``") + "`")
    metrics = {
        "column_name": lit(field.name),
        "row_count": count("*"),
        "null_count": count_if(column.isNull()),
    }
    if not isinstance(field.dataType, StringType):
        typed_null = lit(None).cast("bigint")
        return metrics | {
            "blank_count": typed_null,
            "padded_count": typed_null,
            "max_length": typed_null.cast("int"),
        }
    is_padded = column.startswith(" ") | column.endswith(" ")
    is_blank = ltrim(column) == ""
    return metrics | {
        "blank_count": count_if(is_blank),
        "padded_count": count_if(is_padded & ~is_blank),
        "max_length": F.max(length(column)),
    }
