"""Reports on supplier inventory and goods in transit."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quaymart.functions.dates import delivery_days
from quaymart.functions.prices import to_cents
from quaymart.locations import Source, open_lake
from quaymart.sources.tables import LINEITEM, PARTSUPP
from quaymart.storage.files import materialize

_MOVEMENT_COUNT_COLUMNS = ("shipped_lines", "received_lines")


def stock_cover_by_offer(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = date(2025, 1, 1),
    demand_days: int = 90,
    short_days: int = 30
) -> DataFrame:
    """Calculate the days of stock cover for each current offer, based on recent demand.

    Demand is the sum of positive quantities on current lines shipped in the `demand_days` days up to `as_of`.
    `verdict` is the first match among 'idle' (no demand), 'unknown_stock', 'out_of_stock', 'short' (cover below
    `short_days`) and 'covered'. Lines are pre-aggregated by offer, so high-volume offers do not skew the join.
    """
    lake = open_lake(spark, source)
    is_demand = datediff(lit(as_of), "l_shipdate").between(0, demand_days - 1) & (
        col("l_quantity") > 0
    )
    demand = (
        lake.current_values(
            LINEITEM,
            "l_partkey",
            "l_suppkey",
            quantity=when(is_demand, col("l_quantity")),
        )
        .dropna()
        .groupBy(
            col("l_partkey").alias("ps_partkey"), col("l_suppkey").alias("ps_suppkey")
        )
        .agg(F.sum("quantity").alias("shipped_quantity"))
    )
    available_qty = col("ps_availqty")
    shipped_qty = col("shipped_quantity")
    days_of_cover = (
        when(available_qty < 0, 0).otherwise(available_qty) / shipped_qty * demand_days
    )
    verdict = (
        when(shipped_qty.isNull(), "idle")
        .when(available_qty.isNull(), "unknown_stock")
        .when(available_qty <= 0, "out_of_stock")
        .when(days_of_cover < short_days, "short")
        .otherwise("covered")
    )
    offers = lake.current(PARTSUPP, "ps_availqty").join(
        demand, list(PARTSUPP.key), "left"
    )
    return offers.withColumns({"days_of_cover": days_of_cover, "verdict": verdict})


def goods_in_transit_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Report the count and value of lines in transit at the end of each day, per ship mode.

    A current line is in transit from its ship date until its receipt date, and a shipped, open line with no receipt
    date remains in transit. Other lines with missing or inconsistent dates are excluded. Each line contributes a
    shipment event and a receipt event to a running total, so the cost is independent of transit time and a window
    partition has one row per day. Each mode has a row for every day from its first shipment to the latest event
    across all modes.
    """
    is_in_transit = (
        isnotnull("l_shipdate") & isnull("l_receiptdate") & (col("l_linestatus") == "O")
    )
    lines = open_lake(spark, source).current_values(
        LINEITEM,
        "l_shipmode",
        "l_shipdate",
        "l_receiptdate",
        cents=zeroifnull(to_cents("l_extendedprice")),
        traceable=(delivery_days() >= 0) | is_in_transit,
    )
    daily_movements = (
        lines.filter("traceable")
        .select(
            "l_shipmode",
            "cents",
            inline(
                array(
                    _build_transit_event("l_shipdate", 1),
                    _build_transit_event("l_receiptdate", -1),
                )
            ),
        )
        .filter(isnotnull("transit_day"))
        .groupBy("l_shipmode", "transit_day")
        .agg(
            count_if(col("change") > 0).alias("shipped_lines"),
            count_if(col("change") < 0).alias("received_lines"),
            F.sum(col("change") * col("cents")).alias("cents"),
        )
    )
    daily_movements = materialize(daily_movements, "daily-movements")
    running_window = Window.partitionBy("l_shipmode").orderBy("transit_day")
    running_totals = {
        "lines_in_transit": F.sum(col("shipped_lines") - col("received_lines")).over(
            running_window
        ),
        "value_in_transit": F.sum("cents").over(running_window) / 100,
    }
    event_date = col("transit_day")
    fill_end_date = coalesce(
        date_sub(lead(event_date).over(running_window), 1),
        daily_movements.agg(F.max(event_date)).scalar(),
    )
    balances = daily_movements.withColumns(running_totals | {"until": fill_end_date})
    return balances.withColumn("day", explode(sequence(event_date, "until"))).select(
        "l_shipmode",
        col("day").alias("transit_day"),
        *(
            when(col("day") == event_date, col(name)).otherwise(0).alias(name)
            for name in _MOVEMENT_COUNT_COLUMNS
        ),
        *running_totals,
    )


def _build_transit_event(date_column: str, delta: int) -> Column:
    return struct(col(date_column).alias("transit_day"), lit(delta).alias("change"))
