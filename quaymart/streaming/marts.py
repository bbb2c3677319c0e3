"""Incrementally maintain the orders and lineitems marts using the same transformations as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import union_all
from quaymart.plans.marts.declarations import LINEITEMS_MART, ORDERS_MART
from quaymart.plans.marts.lineitems import LINE_COLUMNS, summarise_lines
from quaymart.plans.marts.orders import (
    ORDER_COLUMNS,
    merge_totals,
    compute_customer_weights,
    aggregate_orders,
    build_report_from_totals,
)
from quaymart.sources.tables import LINEITEM, ORDERS
from quaymart.storage.versioned import VersionedTable
from quaymart.streaming.running import (
    AVAILABLE_NOW,
    STREAMS,
    Pace,
    run_queries,
    make_upsert_sink,
)


def stream_mart_orders(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the orders report from new order files, using static customer and nation tables.

    Each micro-batch is aggregated separately and merged into the stored report. Unlike a join in the streaming
    query, this lets a batch spread a skewed customer key across many tasks.
    """
    lake, warehouse = open_locations(spark, source, target)
    report_table = VersionedTable(
        warehouse, "streamed_orders", f"{ORDERS_MART.ddl}, priced_orders bigint"
    )
    customers = warehouse.write(
        compute_customer_weights(lake), STREAMS, "orders_report", "customers"
    )

    def merge_batch(orders: DataFrame, batch_id: int) -> None:
        totals = merge_totals(
            union_all([report_table.read(), aggregate_orders(orders, customers)])
        )
        report_table.replace(
            build_report_from_totals(totals, "priced_orders"), batch_id
        )

    orders_stream = ORDERS.conform(
        lake.stream(ORDERS, pace.files_per_batch), ORDER_COLUMNS
    )
    run_queries(
        warehouse,
        "orders_report",
        pace,
        report=orders_stream.writeStream.foreachBatch(merge_batch),
    )
    return ORDERS_MART.check_columns(report_table.read().drop("priced_orders"))


def stream_mart_lineitems(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the per-order lineitems report, even when line item files arrive years apart.

    The state store holds each order's running totals and a sketch of its discounts, so a micro-batch reads only
    its own files and upserts only the affected orders.
    """
    lake, warehouse = open_locations(spark, source, target)
    report_table = VersionedTable(
        warehouse, "streamed_lineitems", LINEITEMS_MART.ddl, LINEITEMS_MART.key
    )
    lines_stream = LINEITEM.conform(
        lake.stream(LINEITEM, pace.files_per_batch), LINE_COLUMNS
    )
    order_summaries = LINEITEMS_MART.check_columns(summarise_lines(lines_stream))
    writer = order_summaries.writeStream.outputMode("update").foreachBatch(
        make_upsert_sink(report_table)
    )
    run_queries(warehouse, "lineitems_report", pace, report=writer)
    return report_table.read()
