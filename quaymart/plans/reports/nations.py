"""Reports by nation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, row_number, year

from quaymart.functions.aggregates import total
from quaymart.locations import Source, Target, open_lake, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.joins import lookup_join
from quaymart.plans.marts.declarations import (
    CUSTOMERS_MART,
    LINEITEMS_MART,
    ORDERS_MART,
    PARTS_MART,
    SUPPLIERS_MART,
)
from quaymart.plans.marts.publishing import get_or_build_reports, published
from quaymart.sources.geography import read_customer_nations, read_supplier_nations
from quaymart.sources.tables import LINEITEM, NATION, ORDERS


def nation_scorecard(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Combine metrics from the published customers, suppliers, orders and parts reports into one row per nation."""
    lake, warehouse = open_locations(spark, source, target)
    marts = (CUSTOMERS_MART, SUPPLIERS_MART, ORDERS_MART, PARTS_MART)
    customers, suppliers, orders, parts = get_or_build_reports(marts, lake, warehouse)
    nation = col("N_NAME").alias("n_name")
    metrics = union_all(
        [
            lake.read(NATION, "n_name").withColumn("listed", lit(True)),
            customers.select(nation, "unique_customers_count"),
            suppliers.select(nation, "unique_supplers_count"),
            orders.select(nation, "orders_count", "sum_order_price"),
            parts.select(nation, "parts_count"),
        ]
    )
    scorecard = metrics.groupBy("n_name").agg(
        bool_or("listed").alias("listed"),
        total("unique_customers_count").alias("customers_count"),
        total("unique_supplers_count").alias("suppliers_count"),
        total("orders_count").alias("orders_count"),
        F.sum("sum_order_price").alias("sum_order_price"),
        total("parts_count").alias("offers_count"),
    )
    return scorecard.filter("listed").drop("listed")


def top_orders_by_nation(
    spark: SparkSession, source: Source, target: Target = None, *, top: int = 10
) -> DataFrame:
    """List each customer nation's largest orders by their line value in the published lineitems report.

    Values are compared in whole cents, and ties are broken by ascending order key. Spark applies the rank limit in
    every task before the shuffle, so no single task has to sort all orders of a large nation.
    """
    lake, warehouse = open_locations(spark, source, target)
    order_totals = published(LINEITEMS_MART, lake, warehouse).select(
        col("L_ORDERKEY").alias("l_orderkey"),
        col("count").alias("line_count"),
        "sum_extendprice",
    )
    order_headers = lake.current(ORDERS, "o_custkey").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    orders = order_totals.filter(isnotnull("sum_extendprice")).join(
        order_headers, "l_orderkey"
    )
    orders_with_nation = lookup_join(
        orders,
        read_customer_nations(lake, "o_custkey", "n_name"),
        "o_custkey",
        keys_like=lake.stored(ORDERS),
    )
    rank_window = Window.partitionBy("n_name").orderBy(
        F.round("sum_extendprice", 2).desc(), "l_orderkey"
    )
    return (
        orders_with_nation.withColumn("order_rank", row_number().over(rank_window))
        .filter(col("order_rank") <= top)
        .select(
            "n_name",
            "order_rank",
            "l_orderkey",
            "o_custkey",
            "line_count",
            "sum_extendprice",
        )
    )


def trade_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Report the yearly value of goods flowing from each supplier nation to each customer nation.

    Lines are pre-aggregated by order and supplier nation before the join to order headers. This reduces even the
    largest order to one row per nation, and lets a plain count replace a distinct count of orders.
    """
    lake = open_lake(spark, source)
    lines = lookup_join(
        lake.current(LINEITEM, "l_suppkey", "l_extendedprice"),
        read_supplier_nations(lake, "l_suppkey", "supplier_nation"),
        "l_suppkey",
        "left",
        keys_like=lake.stored(LINEITEM),
    )
    shipments = lines.groupBy(
        col("l_orderkey").alias("o_orderkey"), "supplier_nation"
    ).agg(count("*").alias("lines"), F.sum("l_extendedprice").alias("value"))
    orders = lookup_join(
        lake.current(ORDERS, "o_custkey", "o_orderdate"),
        read_customer_nations(lake, "o_custkey", "customer_nation"),
        "o_custkey",
        "left",
        keys_like=lake.stored(ORDERS),
    )
    return (
        shipments.join(orders, "o_orderkey", "left")
        .groupBy(
            "supplier_nation",
            "customer_nation",
            year("o_orderdate").alias("order_year"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("orders_count"),
            F.sum("value").alias("sum_extendprice"),
        )
    )
