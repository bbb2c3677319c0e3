"""Medians and other percentiles of very large groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from quaymart.functions.dates import delivery_days
from quaymart.locations import Source, open_lake
from quaymart.operators.distributions import describe_groups, unpivot_measures
from quaymart.operators.sketches import (
    merge_sketches,
    sketch_groups,
    percentile_from_sketch,
)
from quaymart.plans.marts.accounts import join_customer_geography
from quaymart.plans.marts.lineitems import RETURN_FLAGS
from quaymart.sources.tables import LINEITEM
from quaymart.storage.files import materialize

PRICE_PERCENTS = (1, 25, 50, 75, 99)


def approx_line_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate line item price quantiles per return flag and overall.

    Each price is added only to its flag's sketch, and those sketches are merged for the overall result.
    """
    line_items = open_lake(spark, source).read(
        LINEITEM, "l_returnflag", "l_extendedprice"
    )
    known_flag = when(col("l_returnflag").isin(*RETURN_FLAGS), col("l_returnflag"))
    percentiles = (
        struct(
            lit(percent).alias("percentile_no"),
            "value_count",
            percentile_from_sketch(percent).alias("price"),
        )
        for percent in PRICE_PERCENTS
    )
    return (
        sketch_groups(
            line_items.withColumn("flag", known_flag), ["flag"], "l_extendedprice"
        )
        .withColumn("flag_scope", explode(array_compact(array("flag", lit("all")))))
        .groupBy("flag_scope")
        .agg(*merge_sketches())
        .select("flag_scope", inline(array(*percentiles)))
    )


def approx_balance_median_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median customer balance per nation, per region and overall.

    The medians in the customers report cannot be rolled up, but per-nation balance sketches can.
    """
    level = (
        when(grouping("r_name") == 1, "total")
        .when(grouping("n_name") == 1, "region")
        .otherwise("nation")
    )
    return (
        sketch_groups(
            join_customer_geography(open_lake(spark, source)),
            ["r_name", "n_name"],
            "c_acctbal",
        )
        .rollup("r_name", "n_name")
        .agg(level.alias("rollup_level"), *merge_sketches())
        .select(
            "rollup_level",
            "r_name",
            "n_name",
            col("value_count").alias("balance_count"),
            col("least").alias("min_acctbal"),
            percentile_from_sketch(50).alias("median_acctbal"),
            col("greatest").alias("max_acctbal"),
        )
    )


def exact_line_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median price, and the median and 95th percentile of delivery days, per ship mode."""
    line_items = open_lake(spark, source).current_values(
        LINEITEM, "l_shipmode", "l_extendedprice", days=delivery_days()
    )
    line_items = materialize(line_items.drop(*LINEITEM.key), "current-lines")
    unpivoted = unpivot_measures(
        line_items, ["l_shipmode"], price=col("l_extendedprice"), days=col("days")
    )
    return describe_groups(
        unpivoted, ["l_shipmode"], ["price", "days"], percents=[50, 95]
    ).select(
        "l_shipmode",
        col("price.weight").alias("line_count"),
        col("price.p50").alias("median_price"),
        col("days.p50").cast("int").alias("median_days"),
        col("days.p95").cast("int").alias("p95_days"),
    )
