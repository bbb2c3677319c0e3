"""Exact weighted percentiles per group, including groups too large to sort in one task.

A series is the values of one measure in one group. It is represented as non-overlapping spans, each with a minimum
(`value`), a maximum (`last_value`), a `weight`, a `sum` and a `tally`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from quaymart.functions.numbers import magnitude_bucket
from quaymart.operators.joins import join_null_safe
from quaymart.operators.sizes import get_shuffle_partitions
from quaymart.storage.files import materialize

# A task may sort this many rows or an average shuffle partition, whichever is larger.
ROWS_PER_TASK = 2_000_000
# Number of logarithmic buckets per factor of e, and of equal-width buckets that an oversized bucket is split into.
_CELLS_PER_MAGNITUDE, _EVEN_CELLS = 128, 4096


def unpivot_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    weights: Mapping[str, Column] | None = None,
    tallies: Mapping[str, Column] | None = None,
    **measures: Column,
) -> DataFrame:
    """Unpivot to one row per input row and measure, as input for `describe_groups`.

    Returns the group columns, `measure`, `value`, `weight` and `tally`. A measure's weight is 1 unless set in
    `weights`. `tallies` are integer columns that are only summed alongside the measure.
    """
    measure_cols = [
        (
            lit(name).alias("measure"),
            value.cast("double").alias("value"),
            lit((weights or {}).get(name, 1)).cast("bigint").alias("weight"),
            lit((tallies or {}).get(name)).cast("bigint").alias("tally"),
        )
        for name, value in measures.items()
    ]
    if len(measure_cols) == 1:
        return df.select(*group_cols, *measure_cols[0])
    return df.select(
        *group_cols, inline(array(*(struct(*cols) for cols in measure_cols)))
    )


def describe_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    percents: Sequence[int],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute exact, frequency-weighted statistics per group from the output of `unpivot_measures`.

    Returns the group columns and a struct per measure, with its total `weight` and `tally` and the `sum`, `mean`,
    `min`, `max` and percentiles (such as `p50`) of its non-null values. The p-th percentile of n values is the one at
    rank ceil(p * n / 100).

    Each group's spans (see `build_spans`) are sorted in one task. `df` is scanned at least twice, so materialize it
    if it is expensive to compute.
    """
    ranked = _with_ranks(
        build_spans(df, group_cols, percents, task_rows).repartition(*group_cols),
        [*group_cols, "measure"],
    )
    return ranked.groupBy(*group_cols).agg(
        *(_summary_struct(name, percents).alias(name) for name in measures)
    )


def build_spans(
    df: DataFrame, group_cols: Sequence[str], percents: Sequence[int], task_rows: int
) -> DataFrame:
    """Return one span per value bucket, or one per input row for buckets that contain a requested percentile rank.

    Buckets are aggregated in parallel, and only the rows of expanded buckets are shuffled. A bucket too large for
    one task is first split repeatedly until it fits or has a single distinct value, however close the values are.
    """
    series_cols = [*group_cols, "measure"]
    row_spans = df.selectExpr("*", "value AS last_value", "value * weight AS sum")
    buckets = _aggregate_buckets(row_spans, series_cols)
    while True:
        needs_refinement = _needs_refinement(percents).alias("wanted")
        flagged = materialize(
            _with_ranks(buckets, series_cols).select(
                *buckets.columns, needs_refinement
            ),
            "cells",
        )
        total_rows, max_bucket_rows = flagged.agg(
            F.sum("rows"), F.max(when(col("wanted"), col("rows")))
        ).first()
        row_limit = max(
            task_rows, (total_rows or 0) // get_shuffle_partitions(df.sparkSession)
        )
        if (max_bucket_rows or 0) <= row_limit:
            expanded = _filter_to_buckets(
                row_spans, flagged.filter("wanted"), series_cols
            )
            return (
                flagged.filter(~col("wanted"))
                .select(row_spans.columns)
                .union(expanded.select(row_spans.columns))
            )
        is_too_large = col("wanted") & (col("rows") > row_limit)
        refined = _aggregate_buckets(
            _filter_to_buckets(row_spans, flagged.filter(is_too_large), series_cols),
            series_cols,
            "low",
            _equal_width_bucket(),
        )
        buckets = flagged.filter(~is_too_large).drop("wanted").unionByName(refined)


def _aggregate_buckets(
    row_spans: DataFrame, series_cols: Sequence[str], *extra_keys: Column | str
) -> DataFrame:
    """Aggregate each series into one span per magnitude bucket and `extra_keys`, with its row count in `rows`."""
    aggs = {
        "value": F.min("value"),
        "last_value": F.max("value"),
        "rows": count("*"),
        **{name: F.sum(name) for name in ("weight", "sum", "tally")},
    }
    grouped = row_spans.groupBy(
        *series_cols, magnitude_bucket(col("value"), _CELLS_PER_MAGNITUDE), *extra_keys
    )
    return grouped.agg(*(expr.alias(name) for name, expr in aggs.items())).select(
        *series_cols, *aggs
    )


def _equal_width_bucket() -> Column:
    """Return the sub-bucket index. It cannot overflow within one magnitude, and always separates the min and max."""
    return floor((col("value") - col("low")) / (col("high") - col("low")) * _EVEN_CELLS)


def _filter_to_buckets(
    row_spans: DataFrame, buckets: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    """Keep the row spans that fall in `buckets` (a few per series), adding the bucket bounds `low` and `high`."""
    bounds = buckets.select(
        *series_cols, col("value").alias("low"), col("last_value").alias("high")
    )
    # Materialize the bounds to get accurate size statistics. If they are too large to broadcast, AQE handles the skew.
    return join_null_safe(
        row_spans, materialize(bounds, "wanted-cells"), series_cols
    ).filter("value BETWEEN low AND high")


def _needs_refinement(percents: Sequence[int]) -> Column:
    """Return whether a span has multiple distinct values and contains a requested percentile rank."""
    contains_rank = lit(False)
    for percent in percents:
        contains_rank |= (col("last_rank") - _percentile_rank(percent)).between(
            0, col("weight") - 1
        )
    return (contains_rank & (col("value") < col("last_value"))).eqNullSafe(True)


def _with_ranks(spans: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Add the `last_rank` of each span and the `value_count` of its series."""
    window = Window.partitionBy(*series_cols).orderBy("value")
    weight_sum = F.sum(when(isnotnull("value"), col("weight")))
    return spans.withColumns(
        {
            "last_rank": weight_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "value_count": weight_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _percentile_rank(percent: int) -> Column:
    return F.expr(f"greatest((value_count * {percent} + 99) div 100, 1)")


def _summary_struct(measure: str, percents: Sequence[int]) -> Column:
    matches_measure = col("measure") == measure

    def measure_col(column: str) -> Column:
        return when(matches_measure, col(column))

    fields = {
        "weight": F.sum(measure_col("weight")),
        "tally": F.sum(measure_col("tally")),
        "sum": F.sum(measure_col("sum")),
        "mean": F.sum(measure_col("sum")) / F.max(measure_col("value_count")),
        "min": F.min(measure_col("value")),
        "max": F.max(measure_col("last_value")),
        **{
            f"p{percent}": F.min(
                when(
                    col("last_rank") >= _percentile_rank(percent), measure_col("value")
                )
            )
            for percent in percents
        },
    }
    return struct(*(field.alias(name) for name, field in fields.items()))
