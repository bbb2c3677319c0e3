from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quaymart import Lake
from quaymart.errors import ReconciliationError
from quaymart.plans.marts.jobs import mart_lineitems
from quaymart.plans.quality import (
    expected_sql,
    keys,
    landing,
    outliers,
    report_accounting,
    structure,
    volumes,
)
from quaymart.sources.tables import LINEITEM, ORDERS, PARTSUPP, SUPPLIER
from tests.comparing import assert_matches_sql, assert_same_rows, query
from tests.lakes import landing_time, land_rows, rows, table_folder


def test_validates_schemas_of_raw_and_shared_layouts(
    spark, sample_lake, warehouse, target
):
    findings = structure.validate_raw_structure(spark, sample_lake, warehouse).collect()
    assert Counter(finding.lake for finding in findings) == {"raw": 32, "shared": 32}
    assert {
        (row.lake, row.column_name): row.verdict
        for row in findings
        if row.verdict != "ok"
    } == {
        ("shared", "p_container"): "missing_column",
        ("shared", "l_receiptdate"): "missing_column",
        **{
            ("shared", column): "missing_table"
            for column in ("ps_partkey", "ps_suppkey", "ps_supplycost")
        },
    }
    for lake, table, column, _, verdict, *counts in findings:
        sql = f"SELECT count(*), count(*) - count({column}) FROM {'raw_' if lake == 'raw' else ''}{table}"
        assert [tuple(counts)] == (
            query(sample_lake, sql) if verdict == "ok" else [(None, None)]
        )
    assert spark.read.parquet(str(target / "validation" / "structure")).count() == 64


def test_reports_type_mismatches_and_corrupt_files(spark, make_lake, tmp_path):
    root = make_lake()
    # Write invalid Parquet bytes to the first orders file and to a later lineitem file.
    (table_folder(root, ORDERS) / "part-0000.parquet").write_bytes(
        b"not a parquet file"
    )
    (table_folder(root, LINEITEM) / "part-0001.parquet").write_bytes(
        b"not a parquet file"
    )
    suppliers_df = (
        Lake(spark, root).stored(SUPPLIER).withColumn("s_acctbal", lit("12.50"))
    )
    suppliers_df.withColumnRenamed("s_suppkey", "S_SUPPKEY").write.parquet(
        str(tmp_path / "suppliers")
    )

    lake = Lake(spark, root).with_locations(supplier=str(tmp_path / "suppliers"))
    failures = (
        structure.validate_raw_structure(spark, lake)
        .filter("verdict <> 'ok'")
        .collect()
    )
    assert Counter((failure.table_name, failure.verdict) for failure in failures) == {
        ("orders", "missing_table"): 5,
        ("lineitem", "missing_table"): 7,
        ("supplier", "wrong_type"): 1,
    }


def test_key_change_detection_ignores_landing_time(spark, make_lake):
    customers = rows(
        "c_custkey c_name c_address landed_at",
        (1, "same", None, landing_time(0)),
        (1, "same", None, landing_time(1)),
        (1, "same", None, landing_time(1)),
        (2, "moved", None, landing_time(0)),
        (2, None, "moved", landing_time(1)),
        (3, "single", None, landing_time(0)),
        *[(None, "keyless", None, landing_time(0))] * 4,
    )
    findings_df = keys.validate_raw_keys(spark, make_lake(customer=customers)).filter(
        "table_name = 'raw_customer'"
    )
    assert_same_rows(findings_df.collect(), [("raw_customer", 10, 4, 3, 2, 1, 3)])


def test_duplicate_landing_files_require_same_lines_in_same_order(spark, make_lake):
    deliveries = {
        ("b", "orders"): ["x", "y"],
        ("c", "orders"): ["x", "y"],
        ("d", "orders"): ["y", "x"],
        ("e", "orders"): ["x", "y", ""],
        ("a", "misc"): ["x", "y"],
    }
    records = rows(
        "file_name entity line_no record",
        *(
            (*file, line_no, line)
            for file, lines in deliveries.items()
            for line_no, line in enumerate(lines, start=1)
        ),
    )
    findings_df = landing.validate_landing_files(
        spark, make_lake(landing_records=records)
    )
    assert dict(findings_df.select("file_name", "first_copy").collect()) == dict(
        zip("abcde", "abbde", strict=True)
    )


def test_detects_duplicate_raw_files_and_missing_columns(spark, make_lake):
    columns = "ps_partkey ps_suppkey ps_availqty ps_supplycost ps_comment landed_at"

    def make_partsupp_rows(day: int) -> list[dict]:
        return rows(
            columns,
            (1, 1, 5, 2.5, None, landing_time(day)),
            (None, 2, None, 1.0, "note", landing_time(day + 1)),
        )

    root = make_lake(partsupp=make_partsupp_rows(0))
    land_rows(root, PARTSUPP, make_partsupp_rows(7)[::-1])
    land_rows(root, PARTSUPP, make_partsupp_rows(0) * 2)
    folder = table_folder(root, PARTSUPP)
    renamed_table = pq.read_table(folder / "part-0000.parquet").rename_columns(
        {"ps_supplycost": "cost"}
    )
    pq.write_table(renamed_table, folder / "part-0003.parquet")

    findings = {
        Path(name).stem: (
            row_count,
            first_landed,
            last_landed,
            empty_columns,
            Path(first_copy).stem,
        )
        for _, name, row_count, first_landed, last_landed, empty_columns, first_copy in landing.validate_raw_files(
            spark, root
        ).collect()
    }
    assert findings == {
        "part-0000": (2, landing_time(0), landing_time(1), "", "part-0000"),
        "part-0001": (2, landing_time(7), landing_time(8), "", "part-0000"),
        "part-0002": (4, landing_time(0), landing_time(1), "", "part-0002"),
        "part-0003": (
            2,
            landing_time(0),
            landing_time(1),
            "ps_supplycost",
            "part-0003",
        ),
    }


def test_column_missing_from_first_file_is_checked_in_all_files(spark, make_lake):
    root = make_lake(partsupp=rows("ps_partkey ps_supplycost", (1, 1.0)))
    first_file = table_folder(root, PARTSUPP) / "part-0000.parquet"
    pq.write_table(pq.read_table(first_file).drop_columns("ps_supplycost"), first_file)
    for cost in (3.5, 99.0):
        land_rows(root, PARTSUPP, rows("ps_partkey ps_supplycost", (1, cost)))
    findings = landing.validate_raw_files(spark, root).orderBy("file_name").collect()
    assert ["ps_supplycost" in finding.empty_columns for finding in findings] == [
        True,
        False,
        False,
    ]
    assert all(finding.first_copy == finding.file_name for finding in findings)


def test_flags_doubled_weekly_volume_as_high_and_empty_tables_as_silent(
    spark, make_lake
):
    orders = [
        {"landed_at": landing_time(7 * week)}
        for week, count in enumerate([100] * 10 + [200])
        for _ in range(count)
    ]
    weeks = volumes.landing_volume_by_week(spark, make_lake(orders=orders)).collect()
    last_week = {
        week.table_name: week.verdict
        for week in weeks
        if week.week_start == landing_time(64).date()
    }
    assert (
        Counter(last_week.values()) == {"high": 1, "silent": 5}
        and last_week["raw_orders"] == "high"
    )


def test_stale_report_fails_reconciliation(spark, make_lake, warehouse):
    root = make_lake(lineitem=rows("l_orderkey", (1,)))
    mart_lineitems(spark, root, warehouse)
    land_rows(root, LINEITEM, rows("l_orderkey", (2,)))
    with pytest.raises(ReconciliationError, match="lineitems counts 1, not 2"):
        report_accounting.reconcile_marts_to_raw(spark, root, warehouse)


def test_flags_stopped_feed_as_silent_while_other_feeds_continue(spark, make_lake):
    orders = [
        {"landed_at": landing_time(7 * week)}
        for week, count in enumerate([10, 10, 10, 2, 40])
        for _ in range(count)
    ]
    lake = make_lake(orders=orders, customer=[{"landed_at": landing_time(7 * 5)}])
    weekly_df = volumes.landing_volume_by_week(spark, lake, baseline_weeks=2).filter(
        "table_name = 'raw_orders'"
    )
    verdicts = [week.verdict for week in weekly_df.orderBy("week_start").collect()]
    assert verdicts == ["warming_up", "warming_up", "usual", "low", "high", "silent"]


def test_outlier_detection_runs_multiple_iterations_on_larger_dataset(
    spark, sample_data
):
    lake = str(sample_data / "sf0.1")
    outliers_df = outliers.order_price_outliers(spark, lake)
    assert_matches_sql(outliers_df, expected_sql.PRICE_OUTLIERS, lake)
    assert not outliers_df.filter("removed_in_round > 1").isEmpty()
