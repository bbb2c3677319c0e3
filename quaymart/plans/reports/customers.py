"""Reports on customer value and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    months_between,
    try_divide,
    when,
)

from quaymart.functions.dates import month_label, month_start
from quaymart.functions.prices import to_cents
from quaymart.locations import Source, open_lake
from quaymart.operators.blocks import with_running_totals
from quaymart.plans.marts.orders import UNFINISHED_STATUSES
from quaymart.sources.geography import read_nations_with_regions
from quaymart.sources.tables import CUSTOMER, ORDERS

# Placeholder that upstream systems use for an unknown order date.
_PLACEHOLDER_DAY = date(1970, 1, 1)


def customer_order_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report orders, spending and last activity for every current customer, including those with no orders."""
    lake = open_lake(spark, source)
    orders = lake.current_values(
        ORDERS,
        c_custkey=col("o_custkey"),
        unfinished=col("o_orderstatus").isin(*UNFINISHED_STATUSES),
        price=col("o_totalprice"),
        ordered=col("o_orderdate"),
    )
    measures = {
        "orders_count": count("*"),
        "open_orders": count_if("unfinished"),
        "sum_order_price": F.sum("price"),
        "first_order_date": F.min("ordered"),
        "last_order_date": F.max("ordered"),
    }
    activity = orders.groupBy("c_custkey").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        lake.current(CUSTOMER, "c_nationkey", "c_mktsegment")
        .join(activity, "c_custkey", "left")
        .join(
            read_nations_with_regions(lake, "c_nationkey", "left"),
            "c_nationkey",
            "left",
        )
        .fillna({"orders_count": 0, "open_orders": 0})
        .select("c_custkey", "r_name", "n_name", "c_mktsegment", *measures)
    )


def customer_value_classes(
    spark: SparkSession, source: Source, *, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank all current customers by the value of their current orders, and assign ABC classes by cumulative share.

    Class A is the smallest set of top customers that reaches `a_share` of total spending, and B extends that to
    `b_share`. Ties are broken by ascending customer key. Customers with no orders or a non-positive total do not
    contribute to the shares and are in class C. Orders with no matching customer are excluded.
    """
    lake = open_lake(spark, source)
    order_totals = (
        lake.current(ORDERS, "o_custkey", "o_totalprice")
        .groupBy("o_custkey")
        .agg(
            count("*").alias("orders_count"),
            F.sum(to_cents("o_totalprice")).alias("cents"),
        )
    )
    customer_totals = (
        lake.current(CUSTOMER)
        .toDF("o_custkey")
        .join(order_totals, "o_custkey", "left")
        .fillna(0)
    )
    spending = customer_totals.withColumn("spent", greatest("cents", lit(0)))
    prior_share = when(
        col("spent") > 0, (col("running_total") - col("spent")) / col("grand_total")
    )
    return with_running_totals(spending, [desc("cents"), "o_custkey"], "spent").select(
        "o_custkey",
        col("position").alias("spending_rank"),
        "orders_count",
        (col("cents") / 100).alias("sum_order_price"),
        try_divide("running_total", "grand_total").alias("cumulative_share"),
        when(prior_share < a_share, "A")
        .when(prior_share < b_share, "B")
        .otherwise("C")
        .alias("value_class"),
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly retention for customer cohorts, grouped by first order month.

    Only current orders with a customer key and a known date are included. Months in which a cohort has no orders
    are omitted. Orders are pre-aggregated by customer and month, so each window partition has at most one row
    per month.
    """
    active_months = (
        open_lake(spark, source)
        .current(ORDERS, "o_custkey", "o_orderdate", "o_totalprice")
        .filter(isnotnull("o_custkey") & (col("o_orderdate") != _PLACEHOLDER_DAY))
        .groupBy("o_custkey", month_start("o_orderdate").alias("month"))
        .agg(count("*").alias("orders"), F.sum("o_totalprice").alias("price"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("o_custkey")))
    )
    cohort_months = active_months.groupBy("cohort", "month").agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("orders_count"),
        F.sum("price").alias("sum_order_price"),
    )
    # All customers in a cohort are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_months.select(
        month_label("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_later"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "orders_count",
        "sum_order_price",
    )
