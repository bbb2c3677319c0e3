"""Forecast monthly order counts from the published orders report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    to_date,
)

from quaymart.functions.dates import month_label, month_number
from quaymart.locations import Source, Target, open_locations
from quaymart.plans.marts.declarations import ORDERS_MART
from quaymart.plans.marts.publishing import published


def monthly_orders_forecast(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    first_month: str = "2021-01",
    training_months: int = 48,
    horizon: int = 3,
) -> DataFrame:
    """Fit a linear trend to each nation's monthly order counts and forecast the next `horizon` months.

    A month without orders counts as 0. Such months add nothing to the least-squares sums, and the sum of squared
    deviations of the month indices has a closed form, so no join to a calendar table is needed.
    """
    if training_months < 2 or horizon < 1:
        raise ValueError(
            "a forecast needs at least two training months and one month ahead"
        )
    mean_index = (training_months - 1) / 2
    sum_squared_deviations = training_months * (training_months**2 - 1) / 12

    month_index = month_number("O_MONTH") - month_number(lit(first_month))
    trends = (
        published(ORDERS_MART, *open_locations(spark, source, target))
        .filter(isnotnull("N_NAME") & month_index.between(0, training_months - 1))
        .groupBy(col("N_NAME").alias("n_name"))
        .agg(
            F.sum("orders_count").alias("training_orders"),
            (
                F.sum((month_index - mean_index) * col("orders_count"))
                / sum_squared_deviations
            ).alias("slope"),
        )
    )
    forecast_index = explode(
        sequence(lit(training_months), lit(training_months + horizon - 1))
    )
    forecast = col("training_orders") / training_months + col("slope") * (
        col("position") - mean_index
    )
    return trends.withColumn("position", forecast_index).select(
        "n_name",
        month_label(add_months(to_date(lit(first_month)), "position")).alias("o_month"),
        "training_orders",
        forecast.alias("forecast_orders"),
    )
