"""Reconcile order headers with their line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from quaymart.functions.prices import gross_price
from quaymart.locations import Source, open_lake
from quaymart.sources.tables import LINEITEM, ORDERS


def reconcile_order_totals(
    spark: SparkSession, source: Source, *, tolerance: float = 1.0
) -> DataFrame:
    """Compare each current order's total with the sum of its current line items after discount and tax."""
    lake = open_lake(spark, source)
    orders_df = lake.current(ORDERS, "o_totalprice").select(
        col("o_orderkey").alias("order_key"),
        "o_totalprice",
        lit(True).alias("has_header"),
    )
    line_totals_df = (
        lake.current_values(LINEITEM, charged=gross_price())
        .groupBy(col("l_orderkey").alias("order_key"))
        .agg(count("*").alias("line_count"), F.sum("charged").alias("line_total"))
    )
    difference = F.abs(col("o_totalprice") - col("line_total"))
    status = (
        when(isnull("has_header"), "no_order")
        .when(col("line_count") == 0, "no_lines")
        .when(difference.isNull(), "no_price")
        .when(difference > tolerance, "mismatch")
        .otherwise("ok")
    )
    joined_df = orders_df.join(line_totals_df, "order_key", "full").fillna(
        {"line_count": 0}
    )
    return joined_df.select(
        "order_key", "o_totalprice", "line_count", "line_total", status.alias("verdict")
    )
