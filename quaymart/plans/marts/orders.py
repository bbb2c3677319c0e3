"""The orders report: counts, prices and statuses per month, customer nation and priority.

An order counts once per matching customer row, or once if there is no match. Customer rows are pre-aggregated by
key and nation, and their count is used as the order's weight, so duplicate rows do not cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from quaymart.functions.aggregates import sum_where
from quaymart.functions.dates import month_label, month_start
from quaymart.operators.joins import lookup_join
from quaymart.sources.geography import read_nations
from quaymart.sources.lake import Lake
from quaymart.sources.tables import CUSTOMER, NATION, ORDERS

# Fulfilled, open, in progress.
ORDER_STATUSES = ("F", "O", "P")
UNFINISHED_STATUSES = ("O", "P")
ORDER_COLUMNS = (
    "o_custkey",
    "o_orderdate",
    "o_orderpriority",
    "o_orderstatus",
    "o_totalprice",
)
REPORT_GROUP = ("O_MONTH", "N_NAME", "O_ORDERPRIORITY")

_STATUS_COUNTS = {status: f"{status.lower()}_order_status" for status in ORDER_STATUSES}


def orders_report(lake: Lake) -> DataFrame:
    """Compute the report for all orders in the lake. Orders without a customer or nation get a null `N_NAME`."""
    lake.list_files(ORDERS, CUSTOMER, NATION)
    return build_report_from_totals(
        aggregate_orders(
            lake.read(ORDERS, *ORDER_COLUMNS), compute_customer_weights(lake)
        )
    )


def compute_customer_weights(lake: Lake) -> DataFrame:
    """Count `customer_rows` per `o_custkey` and `n_name`. `n_name` is null if the nation is unknown."""
    return (
        lake.read(CUSTOMER, "c_custkey", "c_nationkey")
        .join(read_nations(lake, "c_nationkey"), "c_nationkey", "left")
        .groupBy(col("c_custkey").alias("o_custkey"), "n_name")
        .agg(count("*").alias("customer_rows"))
    )


def aggregate_orders(orders: DataFrame, customer_weights: DataFrame) -> DataFrame:
    """Aggregate orders by report group into partial totals that `merge_totals` can combine across batches."""
    weight = coalesce("customer_rows", lit(1))
    price = col("o_totalprice")
    status = col("o_orderstatus")
    return (
        lookup_join(orders, customer_weights, "o_custkey", "left")
        .groupBy(
            month_start("o_orderdate").alias("O_MONTH"),
            col("n_name").alias("N_NAME"),
            col("o_orderpriority").alias("O_ORDERPRIORITY"),
        )
        .agg(
            F.sum(weight).alias("orders_count"),
            sum_where(price.isNotNull(), weight).alias("priced_orders"),
            F.sum(price * weight).alias("sum_order_price"),
            *(
                sum_where(status == code, weight).alias(name)
                for code, name in _STATUS_COUNTS.items()
            ),
            F.min(price).alias("min_order_price"),
            F.max(price).alias("max_order_price"),
        )
        .withColumn("O_MONTH", month_label("O_MONTH"))
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge the `aggregate_orders` results of several batches into one row per group."""
    additive_columns = (
        "orders_count",
        "priced_orders",
        "sum_order_price",
        *_STATUS_COUNTS.values(),
    )
    return totals.groupBy(*REPORT_GROUP).agg(
        *(F.sum(name).alias(name) for name in additive_columns),
        F.min("min_order_price").alias("min_order_price"),
        F.max("max_order_price").alias("max_order_price"),
    )


def build_report_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the published report columns from `totals`, followed by any `extra_columns`."""
    return totals.select(
        *REPORT_GROUP,
        "orders_count",
        try_divide("sum_order_price", "priced_orders").alias("avg_order_price"),
        "sum_order_price",
        "min_order_price",
        "max_order_price",
        *_STATUS_COUNTS.values(),
        *extra_columns,
    )
