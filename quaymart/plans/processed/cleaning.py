"""Clean raw tables into the processed layer: cast to declared types, normalize strings and deduplicate by key.

Values are not validated here. Negative amounts, unknown codes and orphaned foreign keys are all retained; the
validation jobs report them.
"""

from pyspark.sql import DataFrame, SparkSession

from quaymart.functions.text import tidy
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.versions import get_current_rows, has_non_null_key
from quaymart.parallel import parallel_map, run_concurrently
from quaymart.sources import tables
from quaymart.sources.lake import Lake
from quaymart.sources.tables import INCREMENTAL_TABLES, LANDED_AT, Table
from quaymart.storage import files
from quaymart.storage.warehouse import Warehouse


def processed_customer(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Clean the raw customers into the processed layer."""
    return get_null_key_rows(tables.CUSTOMER, *open_locations(spark, source, target))


def processed_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Clean the raw orders into the processed layer."""
    return get_null_key_rows(tables.ORDERS, *open_locations(spark, source, target))


def processed_lineitem(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Clean the raw line items into the processed layer; invalid date strings become null."""
    return get_null_key_rows(tables.LINEITEM, *open_locations(spark, source, target))


def processed_part(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Clean the raw parts into the processed layer."""
    return get_null_key_rows(tables.PART, *open_locations(spark, source, target))


def processed_supplier(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Clean the raw suppliers into the processed layer."""
    return get_null_key_rows(tables.SUPPLIER, *open_locations(spark, source, target))


def processed_partsupp(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Clean the raw supply offers into the processed layer."""
    return get_null_key_rows(tables.PARTSUPP, *open_locations(spark, source, target))


def clean(table: Table, raw_df: DataFrame) -> DataFrame:
    """Return the latest row per key, with declared types and normalized strings.

    Raises `SchemaValidationError` if a column cannot be conformed to the table's schema.
    """
    current_df = get_current_rows(table.conform(raw_df), table.key, LANDED_AT)
    return current_df.withColumns(
        {
            name: tidy(name)
            for name, data_type in current_df.dtypes
            if data_type == "string"
        }
    )


def keyless(table: Table, raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that `clean` drops for having a null key."""
    return raw_df.filter(~has_non_null_key(table.key))


def get_null_key_rows(table: Table, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite `processed/<table>` and `rejected/<table>`, and return the processed rows as written."""
    if lake.is_cleaned(table):
        raise ValueError(
            f"{lake.location(table)} is cleaned already; cleaning starts from the raw table"
        )
    raw_df = lake.stored(table)
    cleaned_df = clean(table, raw_df)
    processed_df, _ = run_concurrently(
        lake.spark,
        lambda: warehouse.write(cleaned_df, "processed", table.name),
        lambda: warehouse.write(
            keyless(table, raw_df).hint("rebalance"), "rejected", table.name
        ),
    )
    return processed_df


def process_lake(lake: Lake, warehouse: Warehouse) -> Lake:
    """Clean all incremental tables, and return the processed layer as a lake that any job can read."""
    parallel_map(
        lake.spark,
        INCREMENTAL_TABLES,
        lambda table: get_null_key_rows(table, lake, warehouse),
    )
    return open_processed_lake(lake, warehouse)


def open_processed_lake(lake: Lake, warehouse: Warehouse) -> Lake:
    """Return a lake that reads its incremental tables from the warehouse's processed layer.

    Jobs that need current rows then skip their largest shuffle, amortizing the cost of cleaning over many analyses.
    """
    paths = {
        table.name: warehouse.folder("processed", table.name)
        for table in INCREMENTAL_TABLES
    }
    incomplete_paths = [
        path for path in paths.values() if not files.is_complete(lake.spark, path)
    ]
    if incomplete_paths:
        raise FileNotFoundError(
            f"the processed layer lacks {', '.join(incomplete_paths)}"
        )
    return lake.with_cleaned(**paths)
