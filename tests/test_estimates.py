"""Test that approximate results stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from quaymart.plans.estimates import buyers, heavy_keys, quantiles
from quaymart.plans.marts.jobs import mart_lineitems
from quaymart.sources.tables import CUSTOMER, LINEITEM
from quaymart.streaming.marts import stream_mart_lineitems
from quaymart.streaming.running import Pace
from tests.comparing import query
from tests.lakes import land_rows, rows, write_lake


@pytest.fixture(scope="module")
def large_groups(tmp_path_factory) -> str:
    """Create a multi-file lake with few tied values and groups far too large for sketches to be exact."""
    rng = random.Random(6)
    root = write_lake(tmp_path_factory.mktemp("large-groups"))
    for file_index in range(12):
        amounts = [rng.lognormvariate(file_index / 4, 1) for _ in range(10_000)]
        line_items = ((1, amount, amount, rng.choice("AARNx")) for amount in amounts)
        land_rows(
            root,
            LINEITEM,
            rows("l_orderkey l_extendedprice l_discount l_returnflag", *line_items),
        )
        land_rows(
            root,
            CUSTOMER,
            rows(
                "c_nationkey c_acctbal",
                *((rng.choice([0, 0, 1, 2]), amount) for amount in amounts),
            ),
        )
    return root


@pytest.fixture
def lake(request, sample_data) -> str:
    name = request.param
    return (
        str(sample_data / name)
        if name.startswith("sf")
        else request.getfixturevalue(name)
    )


def sorted_values(lake: str, column: str, source: str) -> list[float]:
    return [
        value
        for (value,) in query(lake, f"SELECT {column} FROM {source} ORDER BY 1")
        if value is not None
    ]


def rank_error(values: list[float], estimate: float, percentile: int) -> int:
    """Return the rank distance between the estimate and the exact percentile. The estimate must be in `values`."""
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert min_rank <= max_rank
    target_rank = -(-percentile * len(values) // 100)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


@pytest.mark.parametrize(
    "lake", ["large_groups", "sf0.1", "awkward_lake"], indirect=True
)
def test_price_quantiles(spark, lake):
    estimates = (
        quantiles.approx_line_price_quantiles(spark, lake)
        .orderBy("percentile_no")
        .collect()
    )
    assert len(estimates) == 20
    for scope in ("all", "A", "R", "N"):
        values = sorted_values(
            lake,
            "l_extendedprice",
            f"raw_lineitem WHERE '{scope}' IN ('all', l_returnflag)",
        )
        scope_rows = [row for row in estimates if row.flag_scope == scope]
        assert [row.percentile_no for row in scope_rows] == [1, 25, 50, 75, 99]
        assert [row.price for row in scope_rows] == sorted(
            row.price for row in scope_rows
        )
        for row in scope_rows:
            assert row.value_count == len(values)
            assert rank_error(values, row.price, row.percentile_no) <= 1 + round(
                len(values) / 10_000
            )


def test_balance_medians_at_every_rollup_level(spark, large_groups):
    from_clause = "raw_customer JOIN raw_nation ON c_nationkey = n_nationkey JOIN raw_region ON n_regionkey = r_regionkey"
    estimates = quantiles.approx_balance_median_rollup(spark, large_groups).collect()
    assert len(estimates) == 6
    for row in estimates:
        group_filter = (
            f"r_name LIKE '{row.r_name or '%'}' AND n_name LIKE '{row.n_name or '%'}'"
        )
        values = sorted_values(
            large_groups, "c_acctbal", f"{from_clause} WHERE {group_filter}"
        )
        assert (row.balance_count, row.min_acctbal, row.max_acctbal) == (
            len(values),
            values[0],
            values[-1],
        )
        assert rank_error(values, row.median_acctbal, 50) <= round(len(values) / 10_000)


def test_large_order_median_in_batch_and_streaming(spark, large_groups):
    values = sorted_values(large_groups, "l_discount", "raw_lineitem")
    stream_result_df = stream_mart_lineitems(
        spark, large_groups, pace=Pace(files_per_batch=4)
    )
    for report_df in (mart_lineitems(spark, large_groups), stream_result_df):
        assert rank_error(values, report_df.first().mean_discount, 50) <= round(
            len(values) / 10_000
        )


@pytest.mark.parametrize("lake", ["sf0.1", "awkward_lake", "empty_lake"], indirect=True)
def test_distinct_buyers(spark, lake):
    exact_counts = query(
        lake,
        """SELECT label, count(*), count(DISTINCT o_custkey)
        FROM (SELECT *, unnest([strftime(o_orderdate, '%Y-%m'), strftime(o_orderdate, '%Y'), 'all']) AS label
              FROM raw_orders)
        WHERE label IS NOT NULL GROUP BY 1""",
    )
    estimates = sorted(buyers.approx_distinct_buyers(spark, lake).collect())
    for estimate, (label, row_count, distinct_count) in zip(
        estimates, sorted(exact_counts), strict=True
    ):
        assert (estimate.period_label, estimate.row_count) == (label, row_count)
        assert abs(estimate.buyers - distinct_count) <= max(2, 0.05 * distinct_count)


def test_month_with_only_null_customer_keys_has_zero_buyers(spark, make_lake):
    orders = rows(
        "o_custkey o_orderdate",
        (None, date(2023, 1, 1)),
        (1, date(2023, 2, 1)),
        (1, None),
        (2, None),
    )
    assert sorted(
        buyers.approx_distinct_buyers(spark, make_lake(orders=orders)).collect()
    ) == [
        ("2023", 2, 1),
        ("2023-01", 1, 0),
        ("2023-02", 1, 1),
        ("all", 4, 2),
    ]


@pytest.mark.parametrize(
    "lake", ["sf0.01", "sf0.1", "awkward_lake", "empty_lake"], indirect=True
)
def test_heavy_hitter_join_keys(spark, lake):
    estimates = heavy_keys.approx_heavy_join_keys(spark, lake).collect()
    for table, columns in heavy_keys.JOIN_KEYS.items():
        for column in columns:
            counts = dict(
                query(
                    lake,
                    f"SELECT {column}, count({column}) FROM {table.raw_name} GROUP BY 1",
                )
            )
            total = sum(counts.values())
            heavy_hitters = [row for row in estimates if row.column_name == column]
            assert {key for key, count in counts.items() if count >= total / 100} <= {
                row.key_value for row in heavy_hitters
            }
            for row in heavy_hitters:
                assert row.total_rows == total
                assert counts[row.key_value] >= total / 200
                assert abs(row.estimated_rows - counts[row.key_value]) <= total / 200
