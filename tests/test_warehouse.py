"""Test warehouse loads with failures, reruns and out-of-order input."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from quaymart import Lake
from quaymart.errors import ReconciliationError, SchemaValidationError
from quaymart.plans.marts import expected_sql as marts_sql
from quaymart.plans.marts.declarations import ORDERS_MART, SUPPLIERS_MART
from quaymart.plans.marts.jobs import mart_lineitems, mart_orders, mart_suppliers
from quaymart.plans.processed.deliveries import load_deliveries, with_deliveries
from quaymart.plans.quality.structure import validate_schemas
from quaymart.plans.reports.order_trends import orders_mart_rollup
from quaymart.plans.warehouse import (
    expected_sql,
    housekeeping,
    loading,
    merging,
    refreshing,
    rehearsals,
    upserts,
)
from quaymart.sources.tables import CUSTOMER, LINEITEM, ORDERS
from quaymart.storage.warehouse import MAIN
from quaymart.streaming.current_rows import stream_customer_balances
from tests.comparing import assert_matches_sql, assert_same_rows, data_file_mtimes
from tests.lakes import landing_time, land_rows, rows, table_folder

SINCE = landing_time(100).date()


def test_pipeline_writes_nothing_when_schema_validation_fails(
    spark, sample_lake, warehouse, target
):
    lake = Lake(spark, sample_lake).with_locations(part=f"{sample_lake}/part.parquet")
    with pytest.raises(
        SchemaValidationError, match=r"part\.p_container \(missing_column\)"
    ):
        loading.lake_to_warehouse(spark, lake, warehouse)
    assert not target.exists()


@pytest.mark.parametrize(
    "column", ["o_totalprice", "o_orderdate", "o_clerk", "landed_at"]
)
def test_pipeline_fails_when_any_file_is_missing_a_column(
    spark, make_lake, warehouse, target, column
):
    root = make_lake(orders=rows("o_orderkey", (1,)))
    folder = table_folder(root, ORDERS)
    pq.write_table(
        pq.read_table(folder / "part-0000.parquet").drop_columns(column),
        folder / "part-0001 a.parquet",
    )
    with pytest.raises(
        SchemaValidationError,
        match=rf"orders\.{column} \(missing_column\) in .*part-0001 a",
    ):
        loading.lake_to_warehouse(spark, root, warehouse)
    assert not target.exists()


def test_null_and_extreme_values_are_not_reported_as_missing_columns(spark, make_lake):
    root = make_lake(
        orders=rows("o_orderkey o_orderdate", (-(2**31), date(1901, 2, 3)))
    )
    validate_schemas(Lake(spark, root), {ORDERS: tuple(ORDERS.columns)})


def test_pipeline_combines_raw_orders_and_deliveries_when_requested(
    spark, make_lake, warehouse
):
    records = rows(
        "file_name line_no entity record",
        ("orders/a", 1, "orders", "7|8|F|10.50|2024-02-29|HIGH|desk|0|x|"),
    )
    root = make_lake(
        orders=rows("o_orderkey o_orderdate", (1, date(2023, 1, 1))),
        landing_records=records,
    )
    load_deliveries(spark, root, warehouse)
    report_df = loading.lake_to_warehouse(
        spark, with_deliveries(Lake(spark, root), warehouse), warehouse
    )
    assert dict(report_df.select("O_MONTH", "sum_order_price").collect()) == {
        "2023-01": None,
        "2024-02": 10.5,
    }


def test_pipeline_can_be_rerun_after_failure(
    spark, awkward_lake, warehouse, reopened, monkeypatch
):
    original_replace_table = warehouse.replace_table

    def fail_on_main_orders_write(layer, table, df):
        failing_df = df.withColumn(
            "orders_count", raise_error("stopped").cast("bigint")
        )
        return original_replace_table(
            layer, table, failing_df if (layer, table) == (MAIN, "orders") else df
        )

    monkeypatch.setattr(warehouse, "replace_table", fail_on_main_orders_write)
    with pytest.raises(PySparkException):
        loading.lake_to_warehouse(spark, awkward_lake, warehouse)
    parts_before_rerun = warehouse.table(MAIN, "part").collect()

    main_orders_df = loading.lake_to_warehouse(spark, awkward_lake, reopened)
    assert_matches_sql(main_orders_df, expected_sql.CLEANED_ORDERS_REPORT, awkward_lake)
    assert_same_rows(reopened.table(MAIN, "part").collect(), parts_before_rerun)


def test_main_table_is_unaffected_by_report_overwrite_and_corrupt_staging_copy(
    spark, sample_lake, awkward_lake, warehouse, monkeypatch
):
    mart_suppliers(spark, sample_lake, warehouse)
    loading.load_report(SUPPLIERS_MART, warehouse)
    mart_suppliers(spark, awkward_lake, warehouse)

    original_replace_table = warehouse.replace_table

    def write_corrupt_copy(layer, table, df):
        return original_replace_table(
            layer, table, df.withColumn("max_acctbal", col("max_acctbal") + 0.01)
        )

    monkeypatch.setattr(warehouse, "replace_table", write_corrupt_copy)
    with pytest.raises(ReconciliationError):
        loading.load_report(SUPPLIERS_MART, warehouse)
    assert_matches_sql(
        warehouse.table(MAIN, "suppliers"), marts_sql.SUPPLIERS_REPORT, sample_lake
    )


def test_merge_applies_inserts_updates_and_deletes_idempotently(
    spark, make_lake, warehouse, reopened
):
    def run_merge(target_warehouse) -> dict:
        actions = merging.merge_orders_report(spark, root, target_warehouse).collect()
        return {(row.o_orderpriority, row.n_name): row.merge_action for row in actions}

    columns = "o_custkey o_orderpriority o_totalprice"
    root = make_lake(
        orders=rows(columns, (1, "moves", 1.0), (2, "grows", 1.0), (2, None, None))
    )
    assert set(run_merge(warehouse).values()) == {"inserted"}

    land_rows(root, ORDERS, rows(columns, (2, "grows", 2.0)))
    land_rows(root, CUSTOMER, rows("c_custkey c_nationkey", (1, 0)))
    assert run_merge(reopened) == {
        ("moves", None): "deleted",
        ("moves", "ARDEN"): "inserted",
        ("grows", None): "updated",
        (None, None): "unchanged",
    }
    assert set(run_merge(reopened).values()) == {"unchanged"}
    assert_matches_sql(reopened.table(MAIN, "orders"), marts_sql.ORDERS_REPORT, root)


def test_upserts_tolerate_out_of_order_batches_failures_and_replays(
    spark, awkward_lake, warehouse
):
    oldest_batch, *later_batches = upserts.stage_batches(
        Lake(spark, awkward_lake), warehouse
    )
    for batch in reversed(later_batches):
        upserts.upsert_batch(batch, warehouse)
    rows_before_failure = upserts.get_main_orders_table(warehouse).read().collect()
    with pytest.raises(PySparkException):
        upserts.upsert_batch(
            oldest_batch.withColumn("o_custkey", raise_error("stopped").cast("bigint")),
            warehouse,
        )
    assert_same_rows(
        upserts.get_main_orders_table(warehouse).read().collect(), rows_before_failure
    )

    upserts.upsert_batch(oldest_batch, warehouse)
    replayed_df = upserts.upsert_orders(spark, awkward_lake, warehouse, since=SINCE)
    assert_matches_sql(replayed_df, expected_sql.ORDER_HEADERS, awkward_lake)


def test_refresh_writes_only_orders_with_new_line_items(
    spark, make_lake, warehouse, target
):
    line_items = rows(
        "l_orderkey l_discount landed_at",
        *((key, 0.01, landing_time(0)) for key in (1, 2, None)),
        *((key, 0.05, landing_time(100)) for key in (2, 2, 3, None)),
    )
    root = make_lake(lineitem=line_items)
    first_run_df = rehearsals.rehearse_lineitems_refresh(
        spark, root, warehouse, since=SINCE
    )
    (changes_folder,) = (target / MAIN / "refreshed_lineitems").glob("*-changes")
    assert {
        row.L_ORDERKEY for row in spark.read.parquet(str(changes_folder)).collect()
    } == {2, 3, None}

    rerun_df = refreshing.refresh_lineitems_report(spark, root, warehouse, since=SINCE)
    assert_same_rows(rerun_df.collect(), first_run_df.collect())
    assert_matches_sql(rerun_df.drop("refreshed"), marts_sql.LINEITEMS_REPORT, root)


def test_refresh_does_not_rewrite_unaffected_month_partitions(
    spark, make_lake, warehouse, target
):
    def run_refresh() -> dict:
        months = refreshing.refresh_orders_report(
            spark, root, warehouse, since=SINCE
        ).collect()
        return {
            month.o_month: (month.refresh_action, month.orders_count)
            for month in months
        }

    january, february, march = (date(2023, month, 5) for month in (1, 2, 3))
    root = make_lake(orders=rows("o_orderdate", (january,), (february,), (None,)))
    assert run_refresh() == dict.fromkeys(["2023-01", "2023-02", None], ("new", 1))
    folder = target / "refreshed" / "orders_report"
    january_mtimes = data_file_mtimes(folder / "O_MONTH=2023-01")

    land_rows(
        root,
        ORDERS,
        rows(
            "o_orderdate landed_at",
            (february, landing_time(100)),
            (march, landing_time(101)),
            (None, landing_time(102)),
        ),
    )
    expected = {
        "2023-01": ("kept", 1),
        "2023-02": ("replaced", 2),
        "2023-03": ("new", 1),
        None: ("replaced", 2),
    }
    assert run_refresh() == expected
    assert run_refresh() == expected | {"2023-03": ("replaced", 1)}
    assert (
        january_mtimes
        and data_file_mtimes(folder / "O_MONTH=2023-01") == january_mtimes
    )
    stored_df = spark.read.schema(ORDERS_MART.ddl).parquet(str(folder))
    assert_matches_sql(
        stored_df.select("O_MONTH", *stored_df.columns[:-1]),
        marts_sql.ORDERS_REPORT,
        root,
    )


def test_affected_month_filters_are_pushed_down(spark, sample_lake, capsys):
    refreshing.read_orders_for_months(
        Lake(spark, sample_lake), [date(2024, 2, 1), None]
    ).explain("formatted")
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    assert (
        "LessThanOrEqual(o_orderdate,2024-02-29)" in pushed_filters
        and "IsNull(o_orderdate)" in pushed_filters
    )


def test_refreshes_are_visible_to_sql_and_downstream_reports(
    spark, make_lake, warehouse
):
    root = make_lake(
        orders=rows("o_orderdate", (date(2023, 1, 5),)),
        lineitem=rows("l_orderkey", (1,)),
    )
    for job in (mart_orders, mart_lineitems):
        job(spark, root, warehouse)
    for count in (2, 3):
        land_rows(
            root,
            ORDERS,
            rows("o_orderdate landed_at", (date(2023, count, 5), landing_time(100))),
        )
        land_rows(
            root, LINEITEM, rows("l_orderkey landed_at", (count, landing_time(100)))
        )
        refreshing.refresh_orders_report(spark, root, warehouse, since=SINCE)
        refreshing.refresh_lineitems_report(spark, root, warehouse, since=SINCE)
        for table in (".orders", ".lineitems", "_main.refreshed_lineitems"):
            assert (
                spark.sql(f"SELECT * FROM {warehouse.schema}{table}").count() == count
            )
        assert (
            orders_mart_rollup(spark, root, warehouse)
            .agg(F.max("orders_count"))
            .first()[0]
            == count
        )


def test_merge_simulation_rejects_non_empty_warehouse(spark, sample_lake, warehouse):
    mart_suppliers(spark, sample_lake, warehouse)
    with pytest.raises(FileExistsError):
        rehearsals.rehearse_merge(spark, sample_lake, warehouse)


def test_lists_superseded_commits_from_batch_loads_and_streams(
    spark, make_lake, warehouse
):
    root, load_folders = make_lake(), []
    for key in (1, 2):
        land_rows(root, CUSTOMER, rows("c_custkey c_nationkey", (key, 0)))
        stream_customer_balances(spark, root, warehouse)
        refreshing.store_lineitems_report(Lake(spark, root), warehouse)
        warehouse.replace_table(MAIN, "numbers", spark.range(key))
        load_folders.append(warehouse.loaded_folder(MAIN, "numbers"))
    assert [
        row.folder
        for row in housekeeping.list_obsolete_folders(spark, warehouse).collect()
    ] == [
        load_folders[0],
        warehouse.folder("main/customer_balances/version=000000000000-snapshot"),
        warehouse.folder("main/refreshed_lineitems/version=000000000000-snapshot"),
    ]
