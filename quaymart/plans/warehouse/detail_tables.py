"""Detail tables in the main layer: the order line fact table and the customer history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from quaymart.functions.dates import delivery_days, month_label
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.joins import lookup_join
from quaymart.operators.periods import build_validity_periods
from quaymart.sources.geography import read_customer_nations, read_supplier_nations
from quaymart.sources.lake import Lake
from quaymart.sources.tables import CUSTOMER, LANDED_AT, LINEITEM, ORDERS, PART
from quaymart.storage.warehouse import MAIN

FACT_COLUMNS = (
    *("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"),
    *(
        "o_custkey",
        "o_month",
        "o_orderpriority",
        "customer_nation",
        "supplier_nation",
        "p_type",
        "p_container",
    ),
    *("l_returnflag", "l_extendedprice", "ship_date", "delivery_days"),
)


def load_order_line_fact(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the main table `order_lines` with current line items enriched with order, nation and part data."""
    lake, warehouse = open_locations(spark, source, target)
    # Sort by month within each file so that queries filtering on one month can skip most Parquet pages.
    return warehouse.replace_table(
        MAIN, "order_lines", build_order_line_fact(lake).sortWithinPartitions("o_month")
    )


def load_customer_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the main table `customer_history` with the validity periods of each customer's nation and segment."""
    lake, warehouse = open_locations(spark, source, target)
    return warehouse.replace_table(
        MAIN, "customer_history", build_customer_history(lake)
    )


def build_order_line_fact(lake: Lake) -> DataFrame:
    """Return one row per current line item. Rows with a null or unmatched join key get null dimension columns."""
    orders = lookup_join(
        lake.current(ORDERS, "o_custkey", "o_orderdate", "o_orderpriority"),
        read_customer_nations(lake, "o_custkey", "customer_nation"),
        "o_custkey",
        "left",
        keys_like=lake.stored(ORDERS),
    ).withColumn("o_month", month_label("o_orderdate"))
    # Join the narrowest dimension first to minimize the data in later shuffles.
    dimensions = {
        "l_suppkey": read_supplier_nations(lake, "l_suppkey", "supplier_nation"),
        "l_partkey": lake.current(PART, "p_type", "p_container").withColumnRenamed(
            "p_partkey", "l_partkey"
        ),
        "l_orderkey": orders.withColumnRenamed("o_orderkey", "l_orderkey"),
    }
    line_items = lake.current_values(
        LINEITEM,
        *("l_partkey", "l_suppkey", "l_returnflag", "l_extendedprice"),
        ship_date=col("l_shipdate"),
        delivery_days=delivery_days(),
    )
    for join_key, dimension in dimensions.items():
        line_items = lookup_join(
            line_items, dimension, join_key, "left", keys_like=lake.stored(LINEITEM)
        )
    return line_items.select(*FACT_COLUMNS)


def build_customer_history(lake: Lake) -> DataFrame:
    """Return one row per customer and validity period, tracking nation and segment changes by landing time."""
    tracked_columns = ("c_nationkey", "c_mktsegment")
    versions = lake.read(CUSTOMER, "c_custkey", *tracked_columns, LANDED_AT).filter(
        isnotnull("c_custkey")
    )
    return build_validity_periods(versions, "c_custkey", LANDED_AT, tracked_columns)
