"""Business logic tests for the five mart reports, using inputs small enough to verify by hand."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from quaymart import Lake
from quaymart.errors import SchemaValidationError
from quaymart.operators.frames import create_local_df
from quaymart.plans.marts import expected_sql, jobs
from quaymart.plans.marts.declarations import (
    CUSTOMERS_MART,
    LINEITEMS_MART,
    MARTS,
    ORDERS_MART,
    PARTS_MART,
)
from quaymart.sources.tables import ORDERS, RAW_TABLES
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.lakes import rows


def test_customers_report_counts_distinct_keys_and_aggregates_all_balances(
    spark, make_lake
):
    customers = rows(
        "c_custkey c_nationkey c_mktsegment c_acctbal",
        (1, 0, "RETAIL", 1.0),
        (1, 0, "RETAIL", 2.0),
        (2, 0, "RETAIL", 3.0),
        (None, 0, "RETAIL", 10.0),
        (3, 0, None, None),
        (4, 3, "RETAIL", 5.0),
        (5, 99, "RETAIL", 5.0),
    )
    assert_same_rows(
        CUSTOMERS_MART.compute(Lake(spark, make_lake(customer=customers))).collect(),
        [
            ("NORTH", "ARDEN", "RETAIL", 2, 4.0, 2.0, 1.0, 10.0),
            ("NORTH", "ARDEN", None, 1, None, None, None, None),
        ],
    )


def test_lineitems_report_ignores_null_values_but_counts_all_rows(spark, make_lake):
    lineitems = rows(
        "l_orderkey l_extendedprice l_discount l_tax l_shipdate l_receiptdate l_returnflag",
        (1, 10.0, 0.02, 0.5, "2023-01-01", "2023-1-9 08:00", "A"),
        (1, 20.0, 0.08, None, "2023-01-05", "2023-01-03", "a"),
        (1, None, None, 0.0, "bad", "2023-01-03", None),
        (None, None, None, None, None, None, "R"),
    )
    assert_same_rows(
        LINEITEMS_MART.compute(Lake(spark, make_lake(lineitem=lineitems))).collect(),
        [
            (1, 3, 30.0, 0.02, 0.25, 3.0, 1, 0, 0),
            (None, 1, None, None, None, None, 0, 1, 0),
        ],
    )


@pytest.mark.parametrize("different", [20, 500])
@pytest.mark.parametrize(
    "strays", [[], [-1.0, 1 / 3, 250.0]], ids=["thousandths", "any values"]
)
def test_median_discount_is_exact_for_arbitrary_values(
    spark, make_lake, different, strays
):
    rng = random.Random(11)
    discounts = [None, *strays, *(i / 1000 for i in range(different))]
    lineitems = (
        (rng.choice([1, None, rng.randrange(300)]), rng.choice(discounts))
        for _ in range(4000)
    )
    lake = make_lake(lineitem=rows("l_orderkey l_discount", *lineitems))
    assert_matches_sql(
        LINEITEMS_MART.compute(Lake(spark, lake)), expected_sql.LINEITEMS_REPORT, lake
    )


def test_lineitems_report_scans_and_shuffles_once(spark, sample_lake, capsys):
    LINEITEMS_MART.compute(Lake(spark, sample_lake)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    ) and "partial_percentile_approx" in plan


def test_orders_report_counts_each_customer_match_and_keeps_unmatched_orders(
    spark, make_lake
):
    customers = rows(
        "c_custkey c_nationkey", (1, 0), (1, 0), (1, 1), (2, 99), (None, 0)
    )
    orders = rows(
        "o_custkey o_orderdate o_orderstatus o_totalprice",
        (1, date(2023, 5, 31), "F", 10.0),
        (1, date(2023, 5, 1), "O", None),
        (2, None, "P", 1.0),
        (3, None, "p", 2.0),
        (None, None, None, 6.0),
    )
    assert_same_rows(
        ORDERS_MART.compute(
            Lake(spark, make_lake(customer=customers, orders=orders))
        ).collect(),
        [
            ("2023-05", "ARDEN", None, 4, 10.0, 20.0, 10.0, 10.0, 2, 2, 0),
            ("2023-05", "BOREA", None, 2, 10.0, 10.0, 10.0, 10.0, 1, 1, 0),
            (None, None, None, 3, 3.0, 9.0, 1.0, 6.0, 0, 0, 1),
        ],
    )


def test_nan_price_propagates_to_avg_sum_and_max(spark, make_lake):
    (row,) = ORDERS_MART.compute(
        Lake(spark, make_lake(orders=rows("o_totalprice", (1.0,), (math.nan,))))
    ).collect()
    assert row.min_order_price == 1.0
    assert all(
        map(math.isnan, (row.avg_order_price, row.sum_order_price, row.max_order_price))
    )


def test_parts_report_weights_duplicates_without_materializing_the_join(
    spark, make_lake
):
    columns = "p_partkey p_type p_size p_retailprice"
    lake = make_lake(
        part=rows(columns, (1, "BOLT", 2, 5.0)) * 2000
        + rows(columns, (2, "BOLT", 7, 1.0)),
        supplier=rows("s_suppkey s_nationkey", (1, 0)) * 2000,
        partsupp=rows(
            "ps_partkey ps_suppkey ps_supplycost",
            *[(1, 1, 3.0)] * 2000,
            (2, 1, None),
            (2, 9, 0.5),
        ),
    )
    n_hot, n_cold = 2000**3, 2000
    mean_price = (5 * n_hot + n_cold) / (n_hot + n_cold)
    assert_same_rows(
        PARTS_MART.compute(Lake(spark, lake)).collect(),
        [
            (
                "ARDEN",
                "BOLT",
                None,
                n_hot + n_cold,
                mean_price,
                2 * n_hot + 7 * n_cold,
                5.0,
                1.0,
                5.0,
                3.0,
                3.0,
                3.0,
                3.0,
            )
        ],
    )


def test_parts_report_avoids_many_to_many_join_explosion(spark, make_lake):
    n_rows = 30_000
    lake = make_lake(
        part=rows(
            "p_partkey p_size p_retailprice",
            *((1, 2, float(price)) for price in range(1, n_rows + 1)),
        ),
        supplier=rows("s_suppkey s_nationkey", (1, 0)),
        partsupp=rows(
            "ps_partkey ps_suppkey ps_supplycost",
            *((1, 1, float(cost)) for cost in range(1, n_rows + 1)),
        ),
    )
    mean = (n_rows + 1) / 2
    median_min_max = (n_rows / 2, 1.0, float(n_rows))
    assert_same_rows(
        PARTS_MART.compute(Lake(spark, lake)).collect(),
        [
            (
                "ARDEN",
                None,
                None,
                n_rows**2,
                mean,
                2 * n_rows**2,
                *median_min_max,
                mean,
                *median_min_max,
            )
        ],
    )


def test_parts_report_combines_skewed_and_unskewed_groups(spark, make_lake):
    rng = random.Random(5)
    parts = (
        (key, ["BOLT", "NUT", None][key % 3], 3, rng.random())
        for key in [*range(30), *[2] * 40]
    )
    suppliers = ((key, key % 3) for key in [*range(9), *[0] * 40])
    offers = ((rng.randrange(30), rng.randrange(9), rng.random()) for _ in range(400))
    lake = make_lake(
        part=rows("p_partkey p_type p_size p_retailprice", *parts),
        supplier=rows("s_suppkey s_nationkey", *suppliers),
        partsupp=rows("ps_partkey ps_suppkey ps_supplycost", *offers),
    )
    assert_matches_sql(
        PARTS_MART.compute(Lake(spark, lake)), expected_sql.PARTS_REPORT, lake
    )


def test_median_of_many_near_equal_balances_is_within_rank_tolerance(
    spark, make_lake, tmp_path
):
    count = 400_000
    columns = ("id AS c_custkey", "0 AS c_nationkey", "'' AS c_mktsegment")
    customers = spark.range(0, count, 1, 8).selectExpr(
        *columns, f"100 + id * 7919 % {count} * 1e-9 AS c_acctbal"
    )
    customers.write.parquet(str(tmp_path / "customers"))
    lake = Lake(spark, make_lake()).with_locations(customer=str(tmp_path / "customers"))
    rank = round((CUSTOMERS_MART.compute(lake).first().mean_acctbal - 100) / 1e-9) + 1
    assert abs(rank - count / 2) <= count / 20_000


@pytest.mark.usefixtures("no_broadcast")
def test_parts_report_with_few_versions_matches_sql_without_broadcast(
    spark, sample_lake
):
    assert_matches_sql(
        PARTS_MART.compute(Lake(spark, sample_lake)),
        expected_sql.PARTS_REPORT,
        sample_lake,
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Honolulu"])
def test_typed_lake_order_months_ignore_session_time_zone(
    spark, sample_lake, setting, zone
):
    with setting("spark.sql.session.timeZone", zone):
        report = jobs.mart_orders_typed_lake(spark, sample_lake)
        assert_matches_sql(report, expected_sql.TYPED_LAKE_ORDERS_REPORT, sample_lake)


def test_tz_aware_order_timestamps_use_utc_month(spark, make_lake, tmp_path, setting):
    lake = Lake(spark, make_lake(orders=rows("o_orderkey", (1,))))
    order_ts = lit("2023-02-01T00:00:00Z").cast("timestamp")
    lake.read(ORDERS).withColumn("o_orderdate", order_ts).write.parquet(
        str(tmp_path / "zoned")
    )
    with setting("spark.sql.session.timeZone", "America/New_York"):
        assert (
            ORDERS_MART.compute(lake.with_locations(orders=str(tmp_path / "zoned")))
            .first()
            .O_MONTH
            == "2023-02"
        )


def test_reads_uppercase_columns_decimals_and_custom_layout(spark, tmp_path):
    tables = {
        "nation": ("N_NATIONKEY smallint, N_NAME string", (1, "BOREA")),
        "customer": ("C_CUSTKEY int, C_NATIONKEY int", (5, 1)),
        "orders": (
            "O_CUSTKEY bigint, O_ORDERDATE timestamp_ntz, O_ORDERPRIORITY string, O_ORDERSTATUS string, "
            "O_TOTALPRICE decimal(15,2)",
            (5, datetime(2023, 1, 31, 23, 59), "1-HIGH", "F", Decimal("10.25")),
        ),
    }
    for name, (schema, row) in tables.items():
        create_local_df(spark, [row], schema).write.parquet(str(tmp_path / name))
    report = jobs.mart_orders(spark, Lake(spark, tmp_path.as_uri(), layout="{table}"))
    assert_same_rows(
        report.collect(),
        [("2023-01", "BOREA", "1-HIGH", 1, 10.25, 10.25, 10.25, 10.25, 1, 0, 0)],
    )


def test_all_reports_match_on_typed_lake_without_landed_at(
    spark, sample_lake, tmp_path
):
    raw_lake = Lake(spark, sample_lake)
    type_map = {"bigint": "int", "double": "decimal(15,2)"}
    for table in RAW_TABLES:
        columns = table.business_columns.items()
        typed_cols = (
            col(name).cast(type_map.get(dtype, dtype)).alias(name.upper())
            for name, dtype in columns
        )
        raw_lake.read(table).select(*typed_cols).write.parquet(
            str(tmp_path / table.name)
        )
    for mart in MARTS:
        report = mart.check_columns(
            mart.compute(Lake(spark, str(tmp_path), layout="{table}"))
        )
        assert_same_rows(report.collect(), mart.compute(raw_lake).collect())


def test_schema_error_names_missing_source_column(spark, sample_lake):
    with pytest.raises(
        SchemaValidationError, match=r"l_receiptdate \(missing_column\)"
    ):
        LINEITEMS_MART.compute(Lake(spark, sample_lake, layout="{table}.parquet"))


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.table)
def test_reports_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, sample_lake, capsys, mart
):
    mart.compute(Lake(spark, sample_lake)).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan
    assert not any(
        token in plan
        for token in ("_comment", "landed_at", "Python", "Cartesian", "NestedLoop")
    )
