"""Reports on order fulfilment, backlog and returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from quaymart.functions.aggregates import total
from quaymart.functions.dates import month_label, month_start
from quaymart.locations import Source, Target, open_lake, open_locations
from quaymart.plans.marts.declarations import LINEITEMS_MART
from quaymart.plans.marts.orders import UNFINISHED_STATUSES
from quaymart.plans.marts.publishing import published
from quaymart.sources.tables import LINEITEM, ORDERS, PART


def fulfilment_by_month(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Report lines, returns and delivery time per order month and priority, from the published lineitems report.

    Orders are weighted equally in `avg_delivery_days`, regardless of their line count.
    """
    lake, warehouse = open_locations(spark, source, target)
    lines = published(LINEITEMS_MART, lake, warehouse).withColumnRenamed(
        "L_ORDERKEY", "o_orderkey"
    )
    return (
        lake.current(ORDERS, "o_orderdate", "o_orderpriority")
        .join(lines, "o_orderkey", "left")
        .groupBy(month_start("o_orderdate").alias("o_month"), "o_orderpriority")
        .agg(
            count("*").alias("orders_count"),
            count("count").alias("orders_with_lines"),
            total("count").alias("line_count"),
            total("R_return_flags").alias("returned_lines"),
            avg("delivery_days").alias("avg_delivery_days"),
        )
        .withColumn("o_month", month_label("o_month"))
    )


def open_order_backlog(
    spark: SparkSession, source: Source, *, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Report unfinished orders and their open lines by priority and age as of a given date."""
    lake = open_lake(spark, source)
    age = datediff(lit(as_of), "o_orderdate")
    age_band = (
        when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 365, "91-365")
        .otherwise("366+")
    )
    orders = lake.current(
        ORDERS, "o_orderstatus", "o_orderdate", "o_orderpriority"
    ).filter(col("o_orderstatus").isin(*UNFINISHED_STATUSES) & (age >= 0))
    open_lines = (
        lake.current_values(
            LINEITEM, is_open=col("l_linestatus") == "O", price=col("l_extendedprice")
        )
        .filter("is_open")
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(count("*").alias("lines"), F.sum("price").alias("value"))
    )
    return (
        orders.join(open_lines, "o_orderkey", "left")
        .groupBy("o_orderpriority", age_band.alias("age_band"))
        .agg(
            count("*").alias("orders_count"),
            total("lines").alias("open_lines"),
            F.sum("value").alias("open_value"),
        )
    )


def returns_by_part_type(spark: SparkSession, source: Source) -> DataFrame:
    """Report returned lines, their value and the return rate per part type and container.

    The return rate is calculated over accepted and returned lines only.
    """
    lake = open_lake(spark, source)
    return_flag = col("l_returnflag")
    lines = lake.current_values(
        LINEITEM,
        p_partkey=col("l_partkey"),
        accepted=return_flag == "A",
        returned=return_flag == "R",
        refund=when(return_flag == "R", col("l_extendedprice")),
    )
    measures = {
        "line_count": count("*"),
        "accepted_lines": count_if("accepted"),
        "returned_lines": count_if("returned"),
        "returned_value": F.sum("refund"),
    }
    return (
        lines.groupBy("p_partkey")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(lake.current(PART, "p_type", "p_container"), "p_partkey", "left")
        .groupBy("p_type", "p_container")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "return_rate",
            try_divide("returned_lines", col("accepted_lines") + col("returned_lines")),
        )
    )
