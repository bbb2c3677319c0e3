"""Incrementally upsert landed order batches into the main order headers table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from quaymart.locations import Source, Target, open_locations
from quaymart.sources.lake import Lake
from quaymart.sources.tables import LANDED_AT, ORDERS
from quaymart.storage import files
from quaymart.storage.versioned import VersionedTable
from quaymart.storage.warehouse import STAGING, Warehouse

_VALUE_COLUMNS = (
    "o_custkey",
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_orderpriority",
    LANDED_AT,
)
_DDL = ", ".join(
    f"{name} {ORDERS.columns[name]}" for name in (*ORDERS.key, *_VALUE_COLUMNS)
)
_LATEST_ORDERS_SQL = f"""
SELECT o_orderkey, latest.*, first_landed_at
FROM (SELECT o_orderkey, max_by(struct({", ".join(_VALUE_COLUMNS)}), {LANDED_AT}) AS latest,
             min(first_landed_at) AS first_landed_at
      FROM versions GROUP BY o_orderkey)
"""


def upsert_orders(
    spark: SparkSession, source: Source, target: Target = None, *, since: date
) -> DataFrame:
    """Upsert orders landed on or after `since` into the main order headers table, one landing year at a time.

    A row replaces the stored row with the same key only if it landed later, so late, duplicate and out-of-order
    batches are safe. Returns the main table.
    """
    lake, warehouse = open_locations(spark, source, target)
    for batch in stage_batches(lake.landed(since=since), warehouse):
        upsert_batch(batch, warehouse)
    return get_main_orders_table(warehouse).read()


def get_main_orders_table(warehouse: Warehouse) -> VersionedTable:
    """Return the versioned table that holds each order's latest row and first landing time."""
    schema = f"{_DDL}, first_landed_at timestamp_ntz"
    return VersionedTable(
        warehouse, "order_headers", schema, ORDERS.key, _LATEST_ORDERS_SQL
    )


def stage_batches(lake: Lake, warehouse: Warehouse) -> list[DataFrame]:
    """Stage orders with non-null keys in a single scan and return one batch per landing year, oldest first."""
    orders = lake.read(ORDERS, *ORDERS.key, *_VALUE_COLUMNS).filter(
        isnotnull("o_orderkey")
    )
    folder = warehouse.folder(STAGING, "order_headers")
    staged = files.write_parquet(
        orders.withColumn("landing_year", F.year(LANDED_AT)), folder, ["landing_year"]
    )
    years = sorted(
        map(int, files.list_partition_values(lake.spark, folder, "landing_year"))
    )
    return [
        staged.filter(col("landing_year") == year).drop("landing_year")
        for year in years
    ]


def upsert_batch(batch: DataFrame, warehouse: Warehouse) -> None:
    """Upsert one batch of orders in an atomic commit; an interruption leaves the table unchanged."""
    versions = batch.withColumn("first_landed_at", col(LANDED_AT))
    get_main_orders_table(warehouse).upsert(
        batch.sparkSession.sql(
            f"WITH versions AS (FROM {{rows}}) {_LATEST_ORDERS_SQL}", rows=versions
        )
    )
