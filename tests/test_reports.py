"""Boundary tests for the reports, using datasets small enough to verify by hand."""

from datetime import date, timedelta

from quaymart.plans.reports import (
    customers,
    fulfilment,
    nations,
    order_trends,
    restatement,
    stock,
    supply,
)
from tests.comparing import assert_same_rows
from tests.lakes import landing_time, rows


def test_abc_classes_use_preceding_cumulative_share_and_cover_exactly_the_known_customers(
    spark, make_lake
):
    orders = rows(
        "o_orderkey o_custkey o_totalprice",
        *[
            (1, 1, 70.0),
            (2, 3, 10.0),
            (3, 2, 10.0),
            (4, 4, 6.0),
            (5, 5, 5.0),
            (6, 5, -1.0),
        ],
        *[(7, 6, -9.0), (8, 7, None), (9, None, 500.0), (10, 99, 500.0)],
    )
    lake = make_lake(
        orders=orders, customer=[{"c_custkey": key} for key in range(1, 9)]
    )
    assert_same_rows(
        customers.customer_value_classes(spark, lake).collect(),
        [
            (1, 1, 1, 70.0, 0.7, "A"),
            (2, 2, 1, 10.0, 0.8, "A"),
            (3, 3, 1, 10.0, 0.9, "B"),
            (4, 4, 1, 6.0, 0.96, "B"),
            (5, 5, 2, 4.0, 1.0, "C"),
            (7, 6, 1, 0.0, 1.0, "C"),
            (8, 7, 0, 0.0, 1.0, "C"),
            (6, 8, 1, -9.0, 1.0, "C"),
        ],
    )


def test_cohorts_ignore_placeholder_dates(spark, make_lake):
    orders = rows(
        "o_orderkey o_custkey o_orderdate",
        (1, 1, date(1970, 1, 1)),
        (2, 1, date(2023, 12, 31)),
        (3, 2, date(2023, 12, 1)),
        (4, 2, date(2024, 2, 1)),
        (5, 2, date(2024, 2, 29)),
    )
    assert_same_rows(
        customers.customer_cohorts(spark, make_lake(orders=orders)).collect(),
        [("2023-12", 0, 2, 1.0, 2, None), ("2023-12", 2, 1, 0.5, 2, None)],
    )


def test_stock_cover_uses_only_demand_within_lookback_window(spark, make_lake):
    partsupp_rows = rows(
        "ps_partkey ps_suppkey ps_availqty",
        (1, 1, 30),
        (2, 1, 29),
        (3, 1, -4),
        (4, 1, None),
        (5, 1, 0),
    )
    line_items = rows(
        "l_orderkey l_linenumber l_partkey l_suppkey l_quantity l_shipdate",
        *((1, part, part, 1, 10.0, "2024-12-23") for part in (1, 2, 3, 4)),
        (2, 1, 1, 1, -5.0, "2025-01-01"),
        (2, 2, 5, 1, 10.0, "2024-12-22"),
        (2, 3, 5, 1, 10.0, "2025-01-02"),
    )
    cover_df = stock.stock_cover_by_offer(
        spark, make_lake(partsupp=partsupp_rows, lineitem=line_items), demand_days=10
    )
    assert_same_rows(
        cover_df.select("ps_partkey", "days_of_cover", "verdict").collect(),
        [
            (1, 30.0, "covered"),
            (2, 29.0, "short"),
            (3, 0.0, "out_of_stock"),
            (4, None, "unknown_stock"),
            (5, None, "idle"),
        ],
    )


def test_only_open_line_items_stay_in_transit_without_receipt_date(spark, make_lake):
    line_items = rows(
        "l_orderkey l_linenumber l_extendedprice l_shipdate l_receiptdate l_linestatus",
        (1, 1, 0.1, "2024-01-01", "2024-01-09", "F"),
        (1, 2, 0.2, "2024-01-01", None, "O"),
        (1, 3, 5.0, "2024-01-01", "2024-01-01", "F"),
        (1, 4, 5.0, "2024-01-02", "n/a", "F"),
        (1, 5, 5.0, "2024-01-03", "2024-01-02", "O"),
    )
    assert_same_rows(
        stock.goods_in_transit_by_day(spark, make_lake(lineitem=line_items)).collect(),
        [
            (None, date(2024, 1, 1), 3, 1, 2, 0.3),
            *(
                (None, date(2024, 1, inactive_day), 0, 0, 2, 0.3)
                for inactive_day in range(2, 9)
            ),
            (None, date(2024, 1, 9), 0, 1, 1, 0.2),
        ],
    )


def test_age_band_upper_bounds_are_inclusive(spark, make_lake):
    today = date(2024, 6, 1)
    ages = (-1, 0, 30, 31, 90, 91, 365, 366)
    orders = rows(
        "o_orderkey o_orderstatus o_orderdate",
        *((age, "P", today - timedelta(age)) for age in ages),
    )
    backlog_df = fulfilment.open_order_backlog(
        spark, make_lake(orders=orders), as_of=today
    )
    assert dict(backlog_df.select("age_band", "orders_count").collect()) == {
        "0-30": 2,
        "31-90": 2,
        "91-365": 2,
        "366+": 1,
    }


def test_order_ranking_rounds_to_cents_and_breaks_ties_by_key(spark, make_lake):
    lake = make_lake(
        customer=rows("c_custkey c_nationkey", (1, 1)),
        orders=rows("o_orderkey o_custkey", (1, 1), (2, 1), (3, 1)),
        lineitem=rows(
            "l_orderkey l_extendedprice", (1, 0.3), (2, 0.1), (2, 0.2), (3, 0.31)
        ),
    )
    ranks_df = nations.top_orders_by_nation(spark, lake, top=2).select(
        "order_rank", "l_orderkey"
    )
    assert dict(ranks_df.collect()) == {1: 3, 2: 1}


def test_trends_compare_calendar_months_not_adjacent_rows(spark, make_lake):
    orders = rows(
        "o_orderdate o_totalprice",
        (date(2023, 1, 9), 1.0),
        (date(2023, 12, 9), 2.0),
        (date(2024, 1, 9), 4.0),
    )
    assert_same_rows(
        order_trends.monthly_revenue_trend(spark, make_lake(orders=orders))
        .drop("n_name")
        .collect(),
        [
            ("2023-01", 1.0, None, None, 1.0),
            ("2023-12", 2.0, None, None, 3.0),
            ("2024-01", 4.0, 2.0, 1.0, 4.0),
        ],
    )


def test_restatement_uses_customer_nation_as_of_order_date(spark, make_lake):
    lake = make_lake(
        customer=rows(
            "c_custkey c_nationkey landed_at",
            (1, 0, landing_time(10)),
            (1, 1, landing_time(40.5)),
        ),
        orders=rows(
            "o_orderkey o_custkey o_orderdate",
            *((day, 1, landing_time(day).date()) for day in (0, 39, 40)),
        ),
    )
    assert_same_rows(
        restatement.restated_orders_by_month(spark, lake)
        .select("o_month", "n_name", "moved_orders")
        .collect(),
        [("2023-01", "ARDEN", 1), ("2023-02", "ARDEN", 1), ("2023-02", "BOREA", 0)],
    )


def test_part_and_supplier_key_collisions_do_not_merge_pools(spark, make_lake):
    partsupp_rows = rows(
        "ps_partkey ps_suppkey",
        (1, 7),
        (1, 8),
        (2, 8),
        (2, 9),
        (2, 9),
        (7, 1),
        (None, 1),
        (7, None),
    )
    assert_same_rows(
        supply.supplier_pools(spark, make_lake(partsupp=partsupp_rows)).collect(),
        [(7, 7, 3, 2), (8, 7, 3, 2), (9, 7, 3, 2), (1, 1, 1, 1)],
    )
