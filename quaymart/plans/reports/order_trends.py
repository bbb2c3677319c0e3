"""Totals and trends computed from the published orders report, which is built first if it is missing.

That report has one row per month, nation and priority regardless of lake size, so window partitions stay small.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, grouping_id, isnotnull, lit

from quaymart.functions.dates import month_number, year_of_label
from quaymart.locations import Source, Target, open_locations
from quaymart.plans.marts.declarations import ORDERS_MART
from quaymart.plans.marts.publishing import published

# Indexed by the grouping id of a cube over (year, nation).
_ROLLUP_LEVELS = ["year_nation", "year", "nation", "total"]


def orders_mart_rollup(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Roll up the orders report by year and nation, with subtotals and a grand total.

    `rollup_level` distinguishes nulls introduced by the rollup from nulls in the report itself.
    """
    report = published(ORDERS_MART, *open_locations(spark, source, target))
    measures = {
        "orders_count": F.sum,
        "f_order_status": F.sum,
        "sum_order_price": F.sum,
        "min_order_price": F.min,
        "max_order_price": F.max,
    }
    return (
        report.select(
            year_of_label("O_MONTH").alias("o_year"),
            col("N_NAME").alias("n_name"),
            *measures
        )
        .cube("o_year", "n_name")
        .agg(
            grouping_id().cast("int").alias("level"),
            *(agg(name).alias(name) for name, agg in measures.items())
        )
        .select(
            get(lit(_ROLLUP_LEVELS), "level").alias("rollup_level"),
            "o_year",
            "n_name",
            *measures
        )
    )


def monthly_revenue_trend(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Report each nation's monthly revenue with its prior-month, prior-year and year-to-date values.

    Offsets use calendar months, so a month without orders gives null instead of an earlier month's value.
    """
    monthly_revenue = (
        published(ORDERS_MART, *open_locations(spark, source, target))
        .filter(isnotnull("O_MONTH"))
        .groupBy(col("N_NAME").alias("n_name"), col("O_MONTH").alias("o_month"))
        .agg(F.sum("sum_order_price").alias("revenue"))
    )
    month_window = Window.partitionBy("n_name").orderBy(month_number("o_month"))
    ytd_window = Window.partitionBy("n_name", year_of_label("o_month")).orderBy(
        "o_month"
    )
    return monthly_revenue.select(
        "*",
        F.max("revenue")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        F.max("revenue")
        .over(month_window.rangeBetween(-12, -12))
        .alias("previous_year_revenue"),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )
