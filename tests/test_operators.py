"""Test the operators against brute-force reference implementations on data with hot keys, ties and nulls."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id, when

from quaymart.operators.blocks import assign_ordered_blocks, with_running_totals
from quaymart.operators.clipping import find_sigma_clipped_rows
from quaymart.operators.components import connected_components
from quaymart.operators.distributions import (
    describe_groups,
    unpivot_measures,
    build_spans,
)
from quaymart.operators.frames import create_local_df
from quaymart.operators.frequent import find_frequent_values
from quaymart.operators.joins import lookup_join
from quaymart.operators.periods import build_validity_periods
from quaymart.operators.ranges import compute_covering_ranges, in_ranges
from quaymart.operators.sizes import is_broadcastable
from quaymart.operators.versions import get_current_rows
from tests.comparing import assert_same_rows
from tests.lakes import START


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are exact duplicates with key 7, and a sixth have a null key."""
    is_hot_key = col("id") % 3 == 0
    is_null_key = col("id") % 6 == 1
    key = when(is_hot_key, 7).when(~is_null_key, col("id") % 5000)
    return spark.range(0, 60_000, 1, 40).select(
        key.alias("key"), when(~is_hot_key, col("id")).alias("payload")
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    dim_df = spark.range(6000).select(
        (col("id") % 4000).cast("int").alias("key"), col("id").alias("detail")
    )
    assert_same_rows(
        lookup_join(skewed, dim_df, "key", how).collect(),
        skewed.join(dim_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_spreads_hot_keys_across_partitions(spark, skewed, setting):
    dim_df = spark.range(5000).toDF("key")

    def max_partition_fraction(df) -> float:
        return (
            max(
                row["count"]
                for row in df.groupBy(spark_partition_id()).count().collect()
            )
            / 60_000
        )

    with setting("spark.sql.adaptive.enabled", "false"), setting(
        "spark.sql.shuffle.partitions", "32"
    ):
        assert max_partition_fraction(skewed.join(dim_df, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(lookup_join(skewed, dim_df, "key", "left")) < 1 / 10
        )


def test_is_broadcastable_respects_broadcast_threshold(spark, sample_lake, setting):
    orders = spark.read.parquet(f"{sample_lake}/raw_orders.parquet")
    assert is_broadcastable(orders)
    with setting("spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert not is_broadcastable(orders)


def test_ranges_cover_all_keys_and_are_exact_for_small_key_sets(spark):
    all_keys = spark.range(100_000)
    many_keys = spark.range(0, 100_000, 7)
    ranges = compute_covering_ranges(many_keys, "id")
    assert len(ranges) <= 32 and many_keys.filter(~in_ranges("id", ranges)).isEmpty()
    few_keys = create_local_df(
        spark, [(5,), (None,), (70_000,), (5,), (900,)], "id bigint"
    )
    assert [
        row.id
        for row in all_keys.filter(
            in_ranges("id", compute_covering_ranges(few_keys, "id"))
        ).collect()
    ] == [5, 900, 70_000]


@pytest.mark.parametrize(
    ("data_type", "old", "new"), [("string", "old", "new"), ("double", 1.0, 2.0)]
)
def test_get_current_rows_returns_entire_latest_row_per_key(spark, data_type, old, new):
    versions = [
        (1, 1, old, 1),
        (1, 1, None, 2),
        (1, 2, new, 5),
        (1, 2, new, 5),
        (1, 2, old, 4),
        (1, None, new, 9),
    ]
    df = create_local_df(
        spark, versions, f"a int, b int, value {data_type}, version int"
    )
    assert_same_rows(
        get_current_rows(df, ["a", "b"], "version").collect(),
        [(1, 1, None, 2), (1, 2, new, 5)],
    )


@pytest.mark.parametrize(
    ("task_rows", "broadcast_limit"), [(10_000, "10m"), (1, "10m"), (1000, "-1")]
)
def test_weighted_percentiles_are_exact(spark, setting, task_rows, broadcast_limit):
    rng = random.Random(1)
    edge_cases = [None, 0.0, -0.0, 5.0, 5.0, -1e-9, 1e15]
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([rng.choice(edge_cases), rng.uniform(-50, 900)]),
            rng.randint(1, 4),
        )
        for _ in range(3000)
    ]
    rows += [
        ("only nulls", None, 3),
        ("single", -4.0, 1),
        *(("even", value, 1) for value in (1.0, 2.0, 3.0, 10.0)),
    ]
    percentiles = [1, 50, 95, 100]

    groups = defaultdict(list)
    for group, value, weight in rows:
        groups[group] += [value] * weight
    expected = []
    for group, all_values in groups.items():
        values = sorted(value for value in all_values if value is not None)
        if values:
            percentile_values = [
                values[-(-percentile * len(values) // 100) - 1]
                for percentile in percentiles
            ]
            aggregates = (
                len(all_values),
                2 * len(all_values),
                sum(values),
                statistics.fmean(values),
            )
            expected.append(
                (group, *aggregates, values[0], values[-1], *percentile_values)
            )
        else:
            expected.append((group, len(all_values), 2 * len(all_values), *[None] * 8))

    df = create_local_df(spark, rows, "name string, price double, weight bigint")
    weights = {"price": col("weight")}
    tallies = {"price": 2 * col("weight")}
    measures_df = unpivot_measures(
        df, ["name"], weights=weights, tallies=tallies, price=col("price")
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        stats_df = describe_groups(
            measures_df, ["name"], ["price"], percentiles, task_rows
        )
        assert_same_rows(stats_df.select("name", "price.*").collect(), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_percentiles_of_large_inputs_take_two_passes(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    prices = spark.range(9000).selectExpr("id % 3 AS name", "id AS price")
    measures_df = unpivot_measures(
        prices.mapInArrow(count_rows, prices.schema), ["name"], price=col("price")
    )
    medians = {
        name: price.p50
        for name, price in describe_groups(
            measures_df, ["name"], ["price"], [50]
        ).collect()
    }
    assert medians == {0: 4497.0, 1: 4498.0, 2: 4499.0}
    assert rows_read.value == 2 * 9000


@pytest.mark.parametrize(
    "price", ["100 + id * 1e-9", "100 + least(id, 10) * 1e-9", "100 + pow(0.999, id)"]
)
def test_large_group_of_near_equal_values_is_not_sorted_in_one_task(spark, price):
    prices = spark.range(40_000).selectExpr("'all' AS name", f"{price} AS price")
    measures_df = unpivot_measures(prices, ["name"], price=col("price"))
    assert build_spans(measures_df, ["name"], [50], task_rows=100).count() < 40_000 / 5
    median = (
        describe_groups(measures_df, ["name"], ["price"], [50], task_rows=100)
        .first()
        .price.p50
    )
    assert median == statistics.median_low(row.price for row in prices.collect())


@pytest.mark.usefixtures("many_partitions")
def test_blocks_are_balanced_under_key_skew(spark):
    df = spark.range(40_000).select(
        least("id", lit(50)).alias("key"), col("id").alias("moment")
    )
    block_sizes = dict(
        assign_ordered_blocks(df, ["key", "moment"]).groupBy("block").count().collect()
    )
    assert len(block_sizes) == 8 and max(block_sizes.values()) < 40_000 / 5


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(8)
    rows = [
        (row_id, rng.choice([None, 5, 5, 5, -2, rng.randrange(1000)]))
        for row_id in range(500)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    totals = list(accumulate(amount or 0 for _, amount in sorted_rows))
    expected = [
        (*row, index + 1, totals[index], totals[-1])
        for index, row in enumerate(sorted_rows)
    ]
    df = create_local_df(spark, rows, "id int, amount bigint")
    assert_same_rows(
        with_running_totals(df, [desc("amount"), "id"], "amount").collect(), expected
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("blocks", ["1", "8", "100"])
def test_validity_periods_merge_within_and_across_blocks(spark, setting, blocks):
    rng = random.Random(2)
    segments = ["x"] * 6 + ["y", None]
    versions = [
        (
            rng.choice([1, 1, 1, 2, rng.randrange(3, 40)]),
            START + timedelta(minutes=minute),
            rng.choice(segments),
        )
        for minute in rng.sample(range(-3000, 3000), 700)
    ]
    expected = []
    for key, history in groupby(
        sorted(versions, key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        period_starts = [
            next(run) for _, run in groupby(history, key=lambda row: row[2])
        ]
        for period_no, (start, next_start) in enumerate(
            pairwise([*period_starts, (key, None, None)]), start=1
        ):
            expected.append((key, period_no, start[2], start[1], next_start[1]))

    df = create_local_df(
        spark,
        versions + versions[:100],
        "id bigint, seen timestamp_ntz, segment string",
    )
    with setting("spark.sql.shuffle.partitions", blocks):
        assert_same_rows(
            build_validity_periods(df, "id", "seen", ["segment"]).collect(), expected
        )


@pytest.mark.parametrize("merge_small_partitions", ["true", "false"])
def test_connected_components_handle_chain_star_self_loop_and_pair(
    spark, setting, merge_small_partitions
):
    chain = random.Random(3).sample(range(1000), 300)
    star = list(range(2000, 2400))
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        (-5, -5),
        (2**63 - 1, -(2**63)),
    ]
    nodes_by_component = defaultdict(list)
    edges_df = create_local_df(spark, edges * 2, "a bigint, b bigint").repartition(16)
    with setting(
        "spark.sql.adaptive.coalescePartitions.enabled", merge_small_partitions
    ):
        for node, component in connected_components(edges_df).collect():
            nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-(2**63), 2**63 - 1],
        [-5],
        sorted(chain),
        star,
    ]


@pytest.mark.parametrize("max_passes", [2, 10])
def test_sigma_clipping_detects_outliers_iteratively(spark, max_passes):
    rng = random.Random(4)
    groups = {
        "layered": [rng.gauss(100, 5) for _ in range(300)]
        + [1e9, 1e6, -1e4, 400.0, 400.0],
        None: [0.1] * 200 + [50.0],
        "equal": [0.1] * 50,
    }
    expected = []
    for name, remaining in groups.items():
        for pass_no in range(1, max_passes + 1):
            mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
            outliers = [value for value in remaining if abs(value - mean) > 5 * stddev]
            expected += [(name, value, pass_no, mean, stddev) for value in outliers]
            remaining = [value for value in remaining if value not in outliers]

    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "name string, price double")
    assert_same_rows(
        find_sigma_clipped_rows(df, "name", "price", 5, max_passes).collect(), expected
    )


def test_frequent_value_counts_are_lower_bounds_within_tolerance(spark, setting):
    rng = random.Random(5)
    values = [
        rng.choice(
            [None, 2**62 + 1, rng.randrange(10**6), math.floor(rng.paretovariate(1))]
        )
        for _ in range(9000)
    ]
    values += [-9] * 500
    counts = Counter(value for value in values if value is not None)
    df = create_local_df(
        spark, [(value, None) for value in values], "busy bigint, unused int"
    )

    with setting("spark.sql.execution.arrow.maxBytesPerBatch", "4k"):
        estimates = {
            (name, value): count
            for name, value, count in find_frequent_values(df, df.columns, 20).collect()
        }
    assert estimates.pop(("unused", None)) == 0
    assert estimates.pop(("busy", None)) == counts.total()
    assert set(estimates) <= {("busy", value) for value in counts}
    assert all(
        0 <= count - estimates.get(("busy", value), 0) <= counts.total() / 21
        for value, count in counts.items()
    )
