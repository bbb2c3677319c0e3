"""Validate the files delivered to the lake, and measure late-arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    max_by,
    when,
)

from quaymart.functions.dates import month_label, month_start
from quaymart.functions.hashing import rows_fingerprint
from quaymart.locations import Source, Target, open_lake, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.joins import lookup_join
from quaymart.parallel import parallel_map
from quaymart.sources.delimited import RECORD_FORMATS, is_well_formed
from quaymart.sources.tables import (
    INCREMENTAL_TABLES,
    LANDED_AT,
    LANDING_RECORDS,
    ORDERS,
    Table,
)
from quaymart.storage.files import materialize


def validate_landing_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count each delivered file's empty and malformed records, and detect duplicate files.

    `first_copy` is the minimum file name among the entity's files with the same numbered lines. Files are compared
    by an additive fingerprint of their lines, so no file has to be collected on a single node.
    """
    lake, warehouse = open_locations(spark, source, target)
    entity, record = col("entity"), col("record")
    file_stats_df = (
        lake.read(LANDING_RECORDS, "file_name", "line_no", "entity", "record")
        .groupBy("file_name", "entity")
        .agg(
            count("*").alias("record_count"),
            count_if(record == "").alias("empty_records"),
            count_if((record != "") & ~is_well_formed(entity, record)).alias(
                "malformed_records"
            ),
            rows_fingerprint(["line_no", "record"]).alias("content"),
        )
    )
    status = (
        when(
            ~entity.isin([record_format.entity for record_format in RECORD_FORMATS]),
            "unknown_entity",
        )
        .when(col("malformed_records") > 0, "damaged")
        .otherwise("clean")
    )
    count_columns = ("record_count", "empty_records", "malformed_records")
    findings_df = _with_canonical_file(file_stats_df, "entity").select(
        "file_name", "entity", *count_columns, status.alias("verdict"), "first_copy"
    )
    return warehouse.write(findings_df, "validation", "landing_files")


def validate_raw_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Check the incremental tables' Parquet files for all-null columns and duplicate files.

    Spark infers a table's schema from one file and reads columns missing from other files as null, so a column
    dropped or renamed upstream goes unnoticed. This check reads all declared columns and reports such schema drift
    in `empty_columns`. `first_copy` is the minimum file name among the table's files with the same rows, regardless
    of landing time. Files without rows are not listed.
    """
    lake, warehouse = open_locations(spark, source, target)

    def profile_files(table: Table) -> DataFrame:
        inferred = {name.lower(): dtype for name, dtype in lake.stored(table).dtypes}
        schema = ", ".join(
            f"{name} {inferred.get(name, dtype)}"
            for name, dtype in table.delivered_columns.items()
        )
        raw_df = spark.read.schema(schema).parquet(*lake.paths(table))
        business_columns = list(table.business_columns)
        group_keys = lit(table.raw_name).alias("table_name"), col(
            "_metadata.file_path"
        ).alias("file_name")
        return raw_df.groupBy(*group_keys).agg(
            count("*").alias("row_count"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
            concat_ws(
                ",", *(when(count(name) == 0, name) for name in business_columns)
            ).alias("empty_columns"),
            rows_fingerprint(business_columns).alias("content"),
        )

    findings_df = _with_canonical_file(
        union_all(parallel_map(spark, INCREMENTAL_TABLES, profile_files)), "table_name"
    )
    return warehouse.write(findings_df, "validation", "raw_files")


def late_landing_by_month(
    spark: SparkSession, source: Source, *, grace_days: int = 7
) -> DataFrame:
    """Measure late-arriving and resent orders per order month, to help determine when a month is final.

    An order's delay is the number of days from the order date in its latest row to its first landing date.
    """
    orders_df = (
        open_lake(spark, source)
        .read(ORDERS, "o_orderkey", "o_orderdate", LANDED_AT)
        .filter(isnotnull("o_orderkey"))
        .groupBy("o_orderkey")
        .agg(
            max_by("o_orderdate", LANDED_AT).alias("ordered"),
            F.min(LANDED_AT).alias("first_landed"),
            F.max(LANDED_AT).alias("last_landed"),
        )
        .filter(isnotnull("ordered"))
    )
    delay_days = datediff(col("first_landed").cast("date"), "ordered")
    return (
        orders_df.groupBy(month_start("ordered").alias("o_month"))
        .agg(
            count("*").alias("orders_count"),
            count_if(delay_days > grace_days).alias("late_orders"),
            count_if(col("first_landed") != col("last_landed")).alias("resent_orders"),
            F.max(delay_days).alias("max_delay_days"),
            F.max("last_landed").alias("last_landed_at"),
        )
        .withColumn("o_month", month_label("o_month"))
    )


def _with_canonical_file(file_stats_df: DataFrame, group_column: str) -> DataFrame:
    """Replace `content` with `first_copy`, the minimum `file_name` per `group_column` and content fingerprint."""
    file_stats_df = materialize(file_stats_df, "file-contents")
    canonical_files_df = file_stats_df.groupBy(group_column, "content").agg(
        F.min("file_name").alias("first_copy")
    )
    return lookup_join(
        file_stats_df, canonical_files_df, [group_column, "content"]
    ).drop("content")
