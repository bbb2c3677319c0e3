"""Detect outliers in order totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from quaymart.locations import Source, open_lake
from quaymart.operators.clipping import find_sigma_clipped_rows
from quaymart.sources.tables import ORDERS
from quaymart.storage.files import materialize


def order_price_outliers(
    spark: SparkSession,
    source: Source,
    *,
    deviations: float = 5.0,
    max_passes: int = 10
) -> DataFrame:
    """Flag current orders whose totals are outliers within their priority, using iterative sigma clipping.

    Extreme outliers inflate the standard deviation and mask smaller ones, so each pass retests the remaining rows.
    """
    orders_df = open_lake(spark, source).current(
        ORDERS, "o_orderpriority", "o_totalprice"
    )
    priced_orders_df = materialize(
        orders_df.filter(isnotnull("o_totalprice")), "priced-orders"
    )
    outliers = find_sigma_clipped_rows(
        priced_orders_df, "o_orderpriority", "o_totalprice", deviations, max_passes
    )
    return outliers.withColumnsRenamed(
        {"pass_no": "removed_in_round", "mean": "group_mean", "stddev": "group_stddev"}
    )
