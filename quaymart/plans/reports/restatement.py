"""Report orders using point-in-time customer attributes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, isnotnull, last, struct

from quaymart.functions.aggregates import sum_where
from quaymart.functions.dates import month_label, month_start
from quaymart.locations import Source, open_lake
from quaymart.operators.frames import union_all
from quaymart.operators.versions import get_current_rows
from quaymart.sources.geography import read_nations
from quaymart.sources.tables import CUSTOMER, LANDED_AT, ORDERS


def restated_orders_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate current orders by month and by the customer's nation and segment as of the order date.

    Later customer changes do not reassign historical orders. `moved_orders` counts orders whose customer is now
    in a different nation or segment. Because master data may arrive late, an order that predates the customer's
    first record uses the earliest daily snapshot. Undated orders also use that snapshot, under a null month.

    The as-of join reduces both sides to one row per customer and day and unions them, so a window partition has
    at most two rows per calendar day, regardless of how many orders or versions a customer has.
    """
    lake = open_lake(spark, source)
    versions = lake.read(
        CUSTOMER, "c_custkey", "c_nationkey", "c_mktsegment", LANDED_AT
    )
    daily_snapshots = get_current_rows(
        versions.withColumn("day", col(LANDED_AT).cast("date")),
        ["c_custkey", "day"],
        LANDED_AT,
    )
    customer_states = daily_snapshots.select(
        "c_custkey", "day", struct("c_nationkey", "c_mktsegment").alias("state")
    )
    daily_orders = (
        lake.current(ORDERS, "o_custkey", "o_orderdate", "o_totalprice")
        .groupBy(col("o_custkey").alias("c_custkey"), col("o_orderdate").alias("day"))
        .agg(count("*").alias("orders"), F.sum("o_totalprice").alias("price"))
    )
    as_of_window = Window.partitionBy("c_custkey").orderBy("day")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_state = first("state", ignorenulls=True)
    last_state = last("state", ignorenulls=True)
    timeline = union_all([customer_states, daily_orders]).withColumns(
        {
            "back_then": coalesce(
                last_state.over(as_of_window), first_state.over(full_window)
            ),
            "today": last_state.over(full_window),
        }
    )
    return (
        timeline.filter(isnotnull("orders"))
        .select("*", "back_then.*")
        .join(read_nations(lake, "c_nationkey"), "c_nationkey", "left")
        .groupBy(month_start("day").alias("o_month"), "n_name", "c_mktsegment")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.sum("price").alias("sum_order_price"),
            sum_where(col("back_then") != col("today"), "orders").alias("moved_orders"),
        )
        .withColumn("o_month", month_label("o_month"))
    )
