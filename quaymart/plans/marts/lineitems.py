"""The lineitems report: one row per order, aggregating its line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from quaymart.functions.aggregates import sketched_median
from quaymart.functions.dates import delivery_days
from quaymart.sources.lake import Lake
from quaymart.sources.tables import LINEITEM

# Accepted, returned, not yet known.
RETURN_FLAGS = ("A", "R", "N")
LINE_COLUMNS = (
    "l_orderkey",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_shipdate",
    "l_receiptdate",
    "l_returnflag",
)


def lineitems_report(lake: Lake) -> DataFrame:
    """Compute the line count, value, discount, tax, delivery time and return flag counts for each order."""
    return summarise_lines(lake.read(LINEITEM, *LINE_COLUMNS))


def summarise_lines(line_items: DataFrame) -> DataFrame:
    """Aggregate batch or streaming line items by order. Rows with a null order key form one group.

    Every aggregate has a mergeable, bounded buffer, so even the largest order produces only one partial aggregate
    per task and one entry in the streaming state store.
    """
    return (
        line_items.withColumn("days", delivery_days())
        .groupBy(col("l_orderkey").alias("L_ORDERKEY"))
        .agg(
            count("*").alias("count"),
            F.sum("l_extendedprice").alias("sum_extendprice"),
            sketched_median("l_discount").alias("mean_discount"),
            avg("l_tax").alias("mean_tax"),
            avg("days").alias("delivery_days"),
            *(
                count_if(col("l_returnflag") == flag).alias(f"{flag}_return_flags")
                for flag in RETURN_FLAGS
            ),
        )
    )
