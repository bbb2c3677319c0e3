"""Tests for mart publishing: output folders, external tables, reruns, resumed runs and releases."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from quaymart import Lake, Warehouse
from quaymart.errors import SchemaValidationError
from quaymart.plans.marts import expected_sql, jobs, preview, publishing, release, run
from quaymart.plans.marts.declarations import MARTS, SUPPLIERS_MART
from quaymart.plans.warehouse.housekeeping import list_obsolete_folders
from quaymart.storage.warehouse import EXTERNAL
from tests.comparing import assert_matches_sql, assert_same_rows, data_file_mtimes


def statuses_by_table(outcomes) -> dict[str, str]:
    return {outcome.mart.table: outcome.status for outcome in outcomes}


def all_tables_with_status(status: str) -> dict[str, str]:
    return {mart.table: status for mart in MARTS}


@pytest.fixture
def lake_without_offers(spark, sample_lake, tmp_path) -> Lake:
    return Lake(spark, sample_lake).with_locations(partsupp=str(tmp_path / "missing"))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.mart_customers, ["R_NAME", "N_NAME", "C_MKTSEGMENT"]),
        (jobs.mart_lineitems, ["L_ORDERKEY"]),
        (jobs.mart_orders, ["N_NAME", "O_ORDERPRIORITY"]),
        (jobs.mart_parts, ["N_NAME", "P_TYPE", "P_CONTAINER"]),
    ],
)
def test_report_files_are_globally_sorted(
    spark, sample_lake, warehouse, target, job, columns
):
    job(spark, sample_lake, warehouse)
    paths = sorted(data_file_mtimes(target))
    keys = [
        tuple(row.values())
        for path in paths
        for row in pq.read_table(path, columns=columns).to_pylist()
    ]
    assert len(paths) > 1
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )


def test_rerun_replaces_all_previous_files(
    spark, awkward_lake, sample_lake, warehouse, target
):
    jobs.mart_suppliers(spark, awkward_lake, warehouse).collect()
    mtimes_before = data_file_mtimes(target)
    jobs.mart_suppliers(spark, sample_lake, warehouse)
    assert not mtimes_before.keys() & data_file_mtimes(target).keys()
    table_df = spark.sql(f"SELECT * FROM {warehouse.schema}.suppliers")
    assert_matches_sql(table_df, expected_sql.SUPPLIERS_REPORT, sample_lake)


def test_drop_and_publish_leave_data_files_unchanged(
    spark, sample_lake, warehouse, target
):
    jobs.mart_suppliers(spark, sample_lake, warehouse)
    mtimes_before = data_file_mtimes(target)
    assert (
        spark.catalog.getTable(f"{warehouse.schema}.suppliers").tableType == "EXTERNAL"
    )
    warehouse.drop_external("suppliers")
    assert not warehouse.has_table(EXTERNAL, "suppliers")
    assert_matches_sql(
        publishing.publish(SUPPLIERS_MART, warehouse),
        expected_sql.SUPPLIERS_REPORT,
        sample_lake,
    )
    assert data_file_mtimes(target) == mtimes_before


def test_managed_table_with_conflicting_name_is_not_dropped(
    spark, sample_lake, warehouse
):
    spark.sql(f"CREATE SCHEMA {warehouse.schema}")
    spark.range(3).write.saveAsTable(f"{warehouse.schema}.suppliers")
    with pytest.raises(ValueError, match="not an external table"):
        jobs.mart_suppliers(spark, sample_lake, warehouse)
    assert spark.table(f"{warehouse.schema}.suppliers").count() == 3


def test_published_report_is_reused_when_path_has_special_characters(
    spark, sample_lake, warehouse, tmp_path
):
    custom_warehouse = Warehouse(
        spark, str(tmp_path / "the team's 100% marts"), warehouse.schema
    )
    jobs.mart_suppliers(spark, sample_lake, custom_warehouse)
    missing_lake = Lake(spark, str(tmp_path / "missing"))
    assert custom_warehouse.location(EXTERNAL, "suppliers") == custom_warehouse.folder(
        "suppliers_report"
    )
    reused_df = publishing.published(SUPPLIERS_MART, missing_lake, custom_warehouse)
    assert_matches_sql(reused_df, expected_sql.SUPPLIERS_REPORT, sample_lake)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda report: report.withColumnRenamed(
            "unique_supplers_count", "unique_suppliers_count"
        ),
        lambda report: report.withColumn("unique_supplers_count", lit(1)),
        lambda report: report.select(report.columns[::-1]),
    ],
    ids=["name", "type", "order"],
)
def test_build_and_publish_reject_schema_mismatch(spark, sample_lake, warehouse, spoil):
    lake = Lake(spark, sample_lake)
    invalid_df = spoil(SUPPLIERS_MART.compute(lake))
    with pytest.raises(SchemaValidationError):
        publishing.build(
            replace(SUPPLIERS_MART, compute=lambda _: invalid_df), lake, warehouse
        )
    warehouse.write(invalid_df, SUPPLIERS_MART.folder)
    with pytest.raises(SchemaValidationError):
        publishing.publish(SUPPLIERS_MART, warehouse)
    assert not warehouse.has_table(EXTERNAL, "suppliers")


def inject_failure(report):
    return report.withColumn("max_acctbal", raise_error("stopped").cast("double"))


def test_previous_report_stays_published_when_compute_fails(
    spark, sample_lake, warehouse
):
    lake = Lake(spark, sample_lake)
    publishing.build(SUPPLIERS_MART, lake, warehouse)
    failing_mart = replace(
        SUPPLIERS_MART,
        compute=lambda source: inject_failure(SUPPLIERS_MART.compute(source)),
    )
    with pytest.raises(PySparkException):
        publishing.build(failing_mart, lake, warehouse)
    assert_matches_sql(
        warehouse.table(EXTERNAL, "suppliers"),
        expected_sql.SUPPLIERS_REPORT,
        sample_lake,
    )


def test_failed_write_is_never_published(spark, sample_lake, warehouse, monkeypatch):
    lake = Lake(spark, sample_lake)
    write_report = publishing.write_report
    publishing.build(SUPPLIERS_MART, lake, warehouse)
    monkeypatch.setattr(
        publishing,
        "write_report",
        lambda mart, df, uri: write_report(mart, inject_failure(df), uri),
    )
    with pytest.raises(PySparkException):
        publishing.build(SUPPLIERS_MART, lake, warehouse)
    assert not warehouse.has_table(EXTERNAL, "suppliers")
    with pytest.raises(FileNotFoundError):
        publishing.publish(SUPPLIERS_MART, warehouse)


def test_failed_run_can_be_resumed_by_another_process(
    spark, sample_lake, lake_without_offers, warehouse, reopened, target
):
    with pytest.raises(ExceptionGroup, match="reports failed: part"):
        run.run_all_marts(spark, lake_without_offers, warehouse)
    assert [
        mart.table for mart in MARTS if not warehouse.has_table(EXTERNAL, mart.table)
    ] == ["part"]
    mtimes_before = data_file_mtimes(target)

    outcomes = (
        run.resume_marts(spark, sample_lake, reopened)
        .select("table_name", "outcome")
        .collect()
    )
    assert dict(outcomes) == all_tables_with_status("kept") | {"part": "built"}
    assert mtimes_before.items() < data_file_mtimes(target).items()
    assert_matches_sql(
        reopened.table(EXTERNAL, "part"), expected_sql.PARTS_REPORT, sample_lake
    )
    assert_matches_sql(
        reopened.table(EXTERNAL, "orders"), expected_sql.ORDERS_REPORT, sample_lake
    )


def test_resume_rebuilds_stale_report_from_older_run(
    spark, sample_lake, empty_lake, lake_without_offers, warehouse
):
    assert statuses_by_table(
        run.try_build_marts(Lake(spark, empty_lake), warehouse, resume=True)
    ) == all_tables_with_status("built")
    assert statuses_by_table(
        run.try_build_marts(lake_without_offers, warehouse)
    ) == all_tables_with_status("built") | {"part": "failed"}
    outcomes = run.try_build_marts(Lake(spark, sample_lake), warehouse, resume=True)
    assert statuses_by_table(outcomes) == all_tables_with_status("kept") | {
        "part": "built"
    }


def test_release_switches_all_tables_or_none(
    spark, awkward_lake, sample_lake, lake_without_offers, warehouse, reopened
):
    run.run_all_marts(spark, awkward_lake, warehouse)
    in_flight_df = warehouse.table(EXTERNAL, "orders")

    with pytest.raises(PySparkException):
        release.release_marts(spark, lake_without_offers, warehouse)
    assert_matches_sql(
        warehouse.table(EXTERNAL, "orders"), expected_sql.ORDERS_REPORT, awkward_lake
    )

    assert_matches_sql(
        release.release_marts(spark, sample_lake, warehouse),
        expected_sql.REPORT_TOTALS,
        sample_lake,
    )
    assert_matches_sql(in_flight_df, expected_sql.ORDERS_REPORT, awkward_lake)
    republished_df = publishing.publish(SUPPLIERS_MART, reopened)
    assert_same_rows(
        republished_df.collect(), warehouse.table(EXTERNAL, "suppliers").collect()
    )

    jobs.mart_suppliers(spark, awkward_lake, warehouse)
    assert_matches_sql(
        publishing.publish(SUPPLIERS_MART, reopened),
        expected_sql.SUPPLIERS_REPORT,
        awkward_lake,
    )


def test_read_during_release_switch_does_not_modify_table(
    spark, sample_lake, warehouse, monkeypatch
):
    lake = Lake(spark, sample_lake)
    point_table = warehouse.point_table
    read_counts = []
    previous_df = publishing.build(SUPPLIERS_MART, lake, warehouse)

    def read_then_point_table(*args):
        read_counts.append(
            publishing.published(SUPPLIERS_MART, lake, warehouse).count()
        )
        return point_table(*args)

    monkeypatch.setattr(warehouse, "point_table", read_then_point_table)
    monkeypatch.setattr(
        warehouse, "drop_external", lambda table: pytest.fail(f"{table} was dropped")
    )
    release.release_report(SUPPLIERS_MART, previous_df.limit(1), warehouse)
    assert (
        read_counts == [previous_df.count()]
        and warehouse.table(EXTERNAL, "suppliers").count() == 1
    )


def test_interrupted_pointer_write_does_not_restore_stale_report(
    spark, sample_lake, warehouse, reopened, target
):
    lake = Lake(spark, sample_lake)
    release.release_report(
        SUPPLIERS_MART,
        publishing.build(SUPPLIERS_MART, lake, warehouse).limit(1),
        warehouse,
    )
    (target / "current" / EXTERNAL / "suppliers" / f"{1:012d}").touch()
    assert [
        publishing.published(SUPPLIERS_MART, lake, wh).count()
        for wh in (warehouse, reopened)
    ] == [1, 1]


def test_can_roll_back_to_unexpired_release(
    spark, sample_lake, empty_lake, warehouse, target
):
    def get_obsolete_folders() -> list[str]:
        return [row.folder for row in list_obsolete_folders(spark, warehouse).collect()]

    release.release_marts(spark, sample_lake, warehouse)
    release.release_marts(spark, empty_lake, warehouse)
    previous_release, _ = sorted(path.name for path in (target / "releases").iterdir())
    assert get_obsolete_folders() == [warehouse.folder("releases", previous_release)]

    with pytest.raises(FileNotFoundError, match="customers_report"):
        release.switch_release(spark, warehouse, release="never-made")
    restored_totals = release.switch_release(spark, warehouse, release=previous_release)
    assert_matches_sql(restored_totals, expected_sql.REPORT_TOTALS, sample_lake)
    assert get_obsolete_folders() == []


def test_preview_detects_empty_source_without_modifying_reports(
    spark, sample_lake, empty_lake, warehouse, target
):
    run.run_all_marts(spark, sample_lake, warehouse)
    mtimes_before = data_file_mtimes(target)
    n_part_groups = warehouse.table(EXTERNAL, "part").count()
    lake = Lake(spark, sample_lake).with_locations(
        partsupp=f"{empty_lake}/raw_partsupp.parquet"
    )
    diff_df = preview.preview_release(spark, lake, warehouse)
    changes = diff_df.filter("added_groups + removed_groups + changed_groups > 0")
    assert changes.select(
        "table_name", "removed_groups", "counted_after"
    ).collect() == [("part", n_part_groups, 0)]
    assert mtimes_before.items() <= data_file_mtimes(target).items()


def test_preview_of_first_release_publishes_nothing(spark, sample_lake, warehouse):
    diff_df = preview.preview_release(spark, sample_lake, warehouse)
    totals = diff_df.select("table_name", "added_groups", "counted_after").toDF(
        "table_name", "row_count", "counted"
    )
    assert_matches_sql(totals, expected_sql.REPORT_TOTALS, sample_lake)
    assert not any(publishing.is_written(mart, warehouse) for mart in MARTS)
