"""Incrementally refresh stored reports by recomputing only the groups affected by newly landed rows.

Each affected group is recomputed from all its rows rather than updated with a delta. Refreshes are therefore
idempotent, and `since` may be earlier than necessary; it must not be later than the last build or refresh.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from quaymart.functions.dates import month_label, month_start
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.joins import join_null_safe, lookup_join
from quaymart.operators.ranges import compute_covering_ranges, in_ranges
from quaymart.plans.marts.declarations import LINEITEMS_MART, ORDERS_MART
from quaymart.plans.marts.lineitems import (
    LINE_COLUMNS,
    lineitems_report,
    summarise_lines,
)
from quaymart.plans.marts.orders import (
    ORDER_COLUMNS,
    compute_customer_weights,
    aggregate_orders,
    orders_report,
    build_report_from_totals,
)
from quaymart.plans.marts.publishing import is_written
from quaymart.plans.marts.release import release_report
from quaymart.sources.lake import Lake
from quaymart.sources.tables import LINEITEM, ORDERS
from quaymart.storage import files
from quaymart.storage.versioned import VersionedTable
from quaymart.storage.warehouse import Warehouse

# The orders report has a few hundred rows per month at any scale.
_MONTH_WRITERS = 8


def get_lineitems_report_table(warehouse: Warehouse) -> VersionedTable:
    """Return the versioned copy of the lineitems report, which is maintained by upserts."""
    return VersionedTable(
        warehouse, "refreshed_lineitems", LINEITEMS_MART.ddl, LINEITEMS_MART.key
    )


def store_lineitems_report(lake: Lake, warehouse: Warehouse) -> None:
    """Fully rebuild the stored lineitems report."""
    get_lineitems_report_table(warehouse).replace(
        LINEITEMS_MART.check_columns(lineitems_report(lake))
    )


def refresh_lineitems_report(
    spark: SparkSession, source: Source, target: Target = None, *, since: date
) -> DataFrame:
    """Recompute orders with line items landed on or after `since` and upsert them into the stored lineitems report.

    Runs a full build if no stored report exists. The report is exposed to SQL as the main table `refreshed_lineitems`.
    If the target has a published lineitems report, it is replaced with a copy. Returns the full report, with
    `refreshed` flagging the affected orders.
    """
    lake, warehouse = open_locations(spark, source, target)
    report_table = get_lineitems_report_table(warehouse)
    new_line_items = lake.landed(since=since).read(LINEITEM, "l_orderkey")
    affected_keys = files.materialize(new_line_items.distinct(), "touched-orders")
    if report_table.last_commit() < 0:
        store_lineitems_report(lake, warehouse)
    else:
        in_range = in_ranges(
            "l_orderkey", compute_covering_ranges(affected_keys, "l_orderkey")
        ) | isnull("l_orderkey")
        line_items = lake.read(LINEITEM, *LINE_COLUMNS).filter(in_range)
        recomputed = summarise_lines(
            lookup_join(
                line_items, affected_keys, "l_orderkey", "left_semi", null_safe=True
            )
        )
        report_table.upsert(LINEITEMS_MART.check_columns(recomputed))
    if is_written(LINEITEMS_MART, warehouse):
        release_report(LINEITEMS_MART, report_table.read(), warehouse)
    refresh_flags = affected_keys.withColumn("refreshed", lit(True))
    return join_null_safe(
        report_table.read(), refresh_flags, ["l_orderkey"], "left"
    ).fillna({"refreshed": False})


def monthly_report_folder(warehouse: Warehouse) -> str:
    """Return the folder of the month-partitioned copy of the orders report."""
    return warehouse.folder("refreshed", ORDERS_MART.folder)


def store_monthly_report(lake: Lake, warehouse: Warehouse) -> None:
    """Build the full orders report and write it partitioned by month."""
    files.write_parquet(
        _repartition_by_month(orders_report(lake)),
        monthly_report_folder(warehouse),
        ["O_MONTH"],
    )


def refresh_orders_report(
    spark: SparkSession, source: Source, target: Target = None, *, since: date
) -> DataFrame:
    """Overwrite only the month partitions of the stored orders report that have orders landed on or after `since`.

    Runs a full build if no stored report exists. New customer rows can regroup orders in any month, so they require
    a `since` before the earliest landing time. The result, which is small at any scale, is released as the published
    orders report. Returns each stored month's totals and its refresh action: 'new', 'replaced' or 'kept'.
    """
    lake, warehouse = open_locations(spark, source, target)
    folder = monthly_report_folder(warehouse)
    report_exists = files.is_complete(spark, folder)
    existing_months = (
        files.list_partition_values(spark, folder, "O_MONTH") if report_exists else []
    )
    if report_exists:
        affected_months = _overwrite_affected_months(lake, folder, since)
    else:
        affected_months = []
        store_monthly_report(lake, warehouse)
    stored_report = (
        spark.read.schema(ORDERS_MART.ddl).parquet(folder).select(*ORDERS_MART.columns)
    )
    release_report(ORDERS_MART, stored_report, warehouse)

    month = col("o_month")
    refresh_action = (
        when(~_null_safe_isin(month, existing_months), "new")
        .when(_null_safe_isin(month, affected_months), "replaced")
        .otherwise("kept")
    )
    return (
        stored_report.groupBy(col("O_MONTH").alias("o_month"))
        .agg(
            count("*").alias("group_count"),
            F.sum("orders_count").alias("orders_count"),
            F.sum("sum_order_price").alias("sum_order_price"),
        )
        .select(
            month,
            refresh_action.alias("refresh_action"),
            "group_count",
            "orders_count",
            "sum_order_price",
        )
    )


def read_orders_for_months(lake: Lake, month_starts: list[date | None]) -> DataFrame:
    """Read orders for the given months with date filters pushed down to Parquet. `None` selects null order dates."""
    date_ranges = [
        (day, day.replace(day=monthrange(day.year, day.month)[1]))
        for day in month_starts
        if day
    ]
    month_filter = in_ranges("o_orderdate", date_ranges) | (
        isnull("o_orderdate") & lit(None in month_starts)
    )
    return lake.read(ORDERS, *ORDER_COLUMNS).filter(month_filter)


def _overwrite_affected_months(
    lake: Lake, folder: str, since: date
) -> list[str | None]:
    """Overwrite the month partitions with newly landed orders and return their labels (few enough to collect)."""
    month = month_start("o_orderdate")
    new_orders = lake.landed(since=since).read(ORDERS, "o_orderdate")
    affected = dict(
        new_orders.select(month.alias("start"))
        .distinct()
        .select(month_label("start"), "start")
        .collect()
    )
    orders = read_orders_for_months(lake, list(affected.values()))
    report = _repartition_by_month(
        build_report_from_totals(
            aggregate_orders(orders, compute_customer_weights(lake))
        )
    )
    report.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("O_MONTH").parquet(folder)
    return list(affected)


def _repartition_by_month(report: DataFrame) -> DataFrame:
    """Validate the report's columns and repartition by month so that each month is written as one file."""
    return ORDERS_MART.check_columns(report).repartition(_MONTH_WRITERS, "O_MONTH")


def _null_safe_isin(column: Column, values: list) -> Column:
    """Check membership like `isin`, but treat null as equal to `None`."""
    non_null_values = [value for value in values if value is not None]
    return when(column.isNull(), None in values).otherwise(column.isin(non_null_values))
