"""Ordered processing of datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, zeroifnull

from quaymart.storage.files import materialize


def assign_ordered_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a `block` ID that is non-decreasing in `order_by` order, with at most one block per shuffle partition.

    Blocks are roughly equal in size for any value distribution, provided there are few ties. Spark samples the range
    partition boundaries, so the result is materialized to ensure every consumer sees the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id()),
        "ordered-blocks",
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add each row's `position`, and the `running_total` and `grand_total` of `amount_col`.

    `order_by` must define a total order. Totals are computed per block, then offset by those of the preceding blocks.
    """
    blocks = assign_ordered_blocks(df, order_by)
    # One row per block, so at most one per shuffle partition.
    block_totals = blocks.groupBy("block").agg(
        count("*").alias("rows"), F.sum(amount_col).alias("amount")
    )
    all_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_blocks = all_blocks.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_totals.select(
        "block",
        zeroifnull(F.sum("rows").over(preceding_blocks)).alias("rows_before"),
        zeroifnull(F.sum("amount").over(preceding_blocks)).alias("amount_before"),
        F.sum("amount").over(all_blocks).alias("grand_total"),
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return blocks.join(broadcast(block_offsets), "block").select(
        *df.columns,
        (col("rows_before") + count("*").over(running_window)).alias("position"),
        (
            col("amount_before") + zeroifnull(F.sum(amount_col).over(running_window))
        ).alias("running_total"),
        "grand_total",
    )
