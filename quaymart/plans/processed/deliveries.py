"""Load delivered text records into raw tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from quaymart.functions.aggregates import total, sum_where
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.joins import lookup_join
from quaymart.parallel import parallel_map
from quaymart.plans.processed.ingest import accepted_records
from quaymart.plans.quality.landing import validate_landing_files
from quaymart.sources.delimited import LINEITEM_RECORDS, ORDER_RECORDS
from quaymart.sources.lake import Lake
from quaymart.sources.tables import LANDED_AT, LANDING_RECORDS, LINEITEM, ORDERS, Table
from quaymart.storage.files import is_complete, materialize
from quaymart.storage.warehouse import Warehouse

_RECORD_FORMATS = {ORDERS: ORDER_RECORDS, LINEITEM: LINEITEM_RECORDS}


def load_deliveries(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load delivered orders and line items as raw tables, skipping duplicate files.

    The reports count every raw row, so a resent file would be double-counted. `delivered/orders` and
    `delivered/lineitem` are overwritten with the accepted records of each file's first copy, using the lake's
    schema. Returns the resent, rejected and loaded record counts per entity.
    """
    lake, warehouse = open_locations(spark, source, target)
    findings_df = validate_landing_files(spark, lake, warehouse)
    is_resent = col("file_name") != col("first_copy")
    resent_df = materialize(
        findings_df.filter(is_resent).select("file_name", "entity"), "resent-files"
    )

    def load_table(table: Table) -> DataFrame:
        record_format = _RECORD_FORMATS[table]
        is_entity = col("entity") == record_format.entity
        records_df = lookup_join(
            lake.read(LANDING_RECORDS).filter(is_entity),
            resent_df,
            resent_df.columns,
            "left_anti",
        )
        cast_columns = (
            col(name).try_cast(data_type)
            for name, data_type in table.delivered_columns.items()
        )
        accepted_df = accepted_records(record_format, records_df, LANDED_AT).select(
            *cast_columns
        )
        loaded_count = lit(
            warehouse.write(accepted_df, "delivered", table.name).count()
        ).cast("bigint")
        return findings_df.filter(is_entity).agg(
            lit(record_format.entity).alias("entity"),
            count("*").alias("file_count"),
            count_if(is_resent).alias("resent_files"),
            total("record_count").alias("record_count"),
            sum_where(is_resent, "record_count").alias("resent_records"),
            (sum_where(~is_resent, "record_count") - loaded_count).alias(
                "rejected_records"
            ),
            loaded_count.alias("loaded_rows"),
        )

    return union_all(parallel_map(spark, _RECORD_FORMATS, load_table))


def with_deliveries(lake: Lake, warehouse: Warehouse) -> Lake:
    """Return a lake that also reads the orders and line items that `load_deliveries` wrote to the warehouse."""
    paths = {
        table: warehouse.folder("delivered", table.name) for table in _RECORD_FORMATS
    }
    incomplete_paths = [
        path for path in paths.values() if not is_complete(lake.spark, path)
    ]
    if incomplete_paths:
        raise FileNotFoundError(
            f"no deliveries have been loaded into {', '.join(incomplete_paths)}"
        )
    return lake.with_additions(paths)
