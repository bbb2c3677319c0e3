"""Build SCD Type 2 validity periods from the version history of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from quaymart.operators.blocks import assign_ordered_blocks


def build_validity_periods(
    df: DataFrame, key_col: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and run of unchanged `tracked_cols`, with `version_no`, `valid_from` and `valid_to`.

    Comparisons are null-safe, and rows with the same key and time must be duplicates. A key's last period has a
    null `valid_to`.

    A key with many versions is split across blocks, and each window covers at most one block. Changes are detected
    within each block. One row per key and block then determines whether the block starts with a change, how many
    periods precede it and when the next period starts.
    """
    versions = df.select(
        key_col, col(time_col).alias("valid_from"), struct(*tracked_cols).alias("state")
    ).distinct()
    block_window = Window.partitionBy(key_col, "block").orderBy("valid_from")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = (
        assign_ordered_blocks(versions, [key_col, "valid_from"])
        .withColumn("repeats", col("state").eqNullSafe(lag("state").over(block_window)))
        .filter(~col("repeats"))
        .withColumns(
            {
                "change_in_block": row_number().over(block_window) - 1,
                "next_in_block": lead("valid_from").over(block_window),
                "changes_in_block": count("*").over(full_block_window) - 1,
                "closing_state": last("state").over(full_block_window),
            }
        )
    )
    block_links = _link_blocks(candidates.filter(col("change_in_block") == 0), key_col)
    return (
        candidates.join(block_links, [key_col, "block"])
        .filter((col("change_in_block") > 0) | col("opens_period"))
        .select(
            key_col,
            (col("opening_version") + col("change_in_block"))
            .cast("int")
            .alias("version_no"),
            "state.*",
            "valid_from",
            coalesce("next_in_block", "next_after_block").alias("valid_to"),
        )
    )


def _link_blocks(first_rows: DataFrame, key_col: str) -> DataFrame:
    """Resolve period boundaries and version offsets across blocks, given each key's first row per block."""
    key_window = Window.partitionBy(key_col).orderBy("block")
    following_window = (
        Window.partitionBy(key_col)
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_period = ~col("state").eqNullSafe(lag("closing_state").over(key_window))
    period_count = col("opens_period").cast("int") + col("changes_in_block")
    first_period_start = when(col("opens_period"), col("valid_from")).otherwise(
        col("next_in_block")
    )
    return first_rows.withColumn("opens_period", opens_period).select(
        key_col,
        "block",
        "opens_period",
        (F.sum(period_count).over(key_window) - col("changes_in_block")).alias(
            "opening_version"
        ),
        F.min(first_period_start).over(following_window).alias("next_after_block"),
    )
