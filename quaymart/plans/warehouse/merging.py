"""Merge an updated orders report into the main table and report the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quaymart.locations import Source, Target, open_locations
from quaymart.operators.joins import join_null_safe
from quaymart.plans.marts.declarations import ORDERS_MART
from quaymart.plans.marts.orders import REPORT_GROUP, orders_report
from quaymart.sources.lake import Lake
from quaymart.storage.warehouse import MAIN, STAGING, Warehouse

# Differences below half a cent are floating-point error caused by summation order.
_PRICE_TOLERANCE = 0.005


def merge_orders_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stage the orders report from the lake's current data and merge it into the main orders table."""
    lake, warehouse = open_locations(spark, source, target)
    load_orders_report(lake, warehouse, STAGING)
    return merge_staging_into_main(warehouse)


def load_orders_report(lake: Lake, warehouse: Warehouse, layer: str) -> None:
    """Overwrite a layer's orders table with the report built from `lake`."""
    warehouse.replace_table(
        layer, ORDERS_MART.table, ORDERS_MART.check_columns(orders_report(lake))
    )


def merge_staging_into_main(warehouse: Warehouse) -> DataFrame:
    """Merge staging into main: insert new groups, update changed ones and delete those missing from staging.

    Returns every group in either table with its `merge_action` and its post-merge count and sum. The merged rows
    are written to `merges` before main is modified, and main is then rewritten from that copy.
    """
    staging = warehouse.table(STAGING, ORDERS_MART.table)
    main_folder = warehouse.loaded_folder(MAIN, ORDERS_MART.table)
    main = (
        warehouse.spark.read.schema(staging.schema).parquet(main_folder)
        if main_folder
        else staging.limit(0)
    )

    count = col("orders_count")
    price = col("sum_order_price")
    old_count = col("old_count")
    old_price = col("old_price")
    price_changed = (F.abs(price - old_price) > _PRICE_TOLERANCE) | (
        price.isNull() != old_price.isNull()
    )
    merge_action = (
        when(old_count.isNull(), "inserted")
        .when(count.isNull(), "deleted")
        .when((count != old_count) | price_changed, "updated")
        .otherwise("unchanged")
    )
    old_totals = main.select(
        *REPORT_GROUP, count.alias("old_count"), price.alias("old_price")
    )
    diff = join_null_safe(staging, old_totals, REPORT_GROUP, "full").withColumn(
        "merge_action", merge_action
    )
    merged = warehouse.write(diff, "merges", ORDERS_MART.table)
    active_rows = merged.filter(col("merge_action") != "deleted")
    warehouse.replace_table(
        MAIN, ORDERS_MART.table, active_rows.select(staging.columns)
    )
    return merged.select(
        *(col(name).alias(name.lower()) for name in REPORT_GROUP),
        "merge_action",
        count,
        price
    )
