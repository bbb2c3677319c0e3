"""Distinct buyers per period, estimated from monthly sketches because distinct counts are not additive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from quaymart.functions.dates import month_label, month_start, year_of_label
from quaymart.locations import Source, Target, open_locations
from quaymart.sources.tables import ORDERS

# 2^14 HyperLogLog registers: about 8 KB per month, and a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_distinct_buyers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall, from persisted monthly summaries."""
    lake, warehouse = open_locations(spark, source, target)
    summaries = summarise_monthly_buyers(lake.read(ORDERS, "o_orderdate", "o_custkey"))
    return roll_up_buyers(warehouse.write(summaries, "summaries", "monthly_buyers"))


def summarise_monthly_buyers(orders: DataFrame) -> DataFrame:
    """Compute a row count and an HLL sketch of customer keys per month. Undated orders form their own group."""
    return (
        orders.groupBy(month_start("o_orderdate").alias("o_month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("o_custkey", _REGISTER_BITS).alias("buyers_sketch"),
        )
        .withColumn("o_month", month_label("o_month"))
    )


def roll_up_buyers(summaries: DataFrame) -> DataFrame:
    """Roll up summaries by month, year and 'all'. A month may have several summaries, such as one per load."""
    periods = array_compact(array("o_month", year_of_label("o_month"), lit("all")))
    return (
        summaries.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("buyers_sketch")).alias("buyers"),
        )
    )
