"""Test that streaming results match batch results regardless of file order, micro-batch size and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quaymart.plans.marts.expected_sql import LINEITEMS_REPORT, ORDERS_REPORT
from quaymart.plans.processed.expected_sql import PROCESSED_LINES
from quaymart.sources.expected_sql import WELL_FORMED_RECORD, parse_date_sql
from quaymart.sources.tables import CUSTOMER, LANDING_RECORDS, LINEITEM, ORDERS
from quaymart.storage import files
from quaymart.storage.versioned import VersionedTable
from quaymart.streaming import expected_sql
from quaymart.streaming.current_rows import (
    stream_customer_balances,
    stream_processed_lineitem,
)
from quaymart.streaming.daily_counts import (
    stream_daily_shipments,
    stream_landing_validation,
)
from quaymart.streaming.marts import stream_mart_lineitems, stream_mart_orders
from quaymart.streaming.order_matching import stream_order_line_match
from quaymart.streaming.running import Pace
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.lakes import (
    landing_time,
    generate_dirty_tables,
    land_rows,
    rows,
    table_folder,
)

STREAMS = {
    stream_mart_orders: (ORDERS_REPORT, [ORDERS]),
    stream_mart_lineitems: (LINEITEMS_REPORT, [LINEITEM]),
    stream_customer_balances: (expected_sql.CUSTOMER_BALANCES, [CUSTOMER]),
    stream_processed_lineitem: (PROCESSED_LINES, [LINEITEM]),
    stream_landing_validation: (expected_sql.DAILY_LANDINGS, [LANDING_RECORDS]),
    stream_daily_shipments: (expected_sql.DAILY_SHIPMENTS, [LINEITEM]),
    stream_order_line_match: (expected_sql.ORDER_LINE_MATCHES, [ORDERS, LINEITEM]),
}
QUARANTINE_OUTPUTS = {
    stream_processed_lineitem: (
        "processed_lineitem/rejected",
        "FROM raw_lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL",
    ),
    stream_landing_validation: (
        "landing_validation/quarantine",
        f"FROM landing_records WHERE NOT {WELL_FORMED_RECORD}",
    ),
    stream_daily_shipments: (
        "daily_shipments/late",
        f"SELECT *, {parse_date_sql('l_shipdate')} AS ship_date FROM raw_lineitem WHERE landed_at::DATE - ship_date > 45",
    ),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
@pytest.mark.parametrize("lake_name", ["sample_lake", "empty_lake"])
def test_single_batch_matches_expected_sql(spark, request, job, lake_name):
    lake = request.getfixturevalue(lake_name)
    assert_matches_sql(job(spark, lake), STREAMS[job][0], lake)


@parametrize_streams
@pytest.mark.usefixtures("no_broadcast")
def test_result_is_unaffected_by_out_of_order_data_and_crash_recovery(
    spark, make_lake, warehouse, target, monkeypatch, job
):
    sql, source_tables = STREAMS[job]
    table_rows = generate_dirty_tables()
    for table in source_tables:
        random.Random(1).shuffle(table_rows[table.name])
    root = make_lake(
        **table_rows
        | {table.name: table_rows[table.name][0::3] for table in source_tables}
    )
    assert_matches_sql(job(spark, root, warehouse, pace=ONE_FILE_PER_BATCH), sql, root)

    for table in source_tables:
        land_rows(root, table, table_rows[table.name][1::3])
        land_rows(root, table, table_rows[table.name][2::3])
    original_write_note = files.write_note

    def crash_after_second_batch_commit(session, uri, text):
        original_write_note(session, uri, text)
        if "000000000001-" in text:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(files, "write_note", crash_after_second_batch_commit)
        job(spark, root, warehouse, pace=ONE_FILE_PER_BATCH)
    assert not spark.streams.active

    assert_matches_sql(job(spark, root, warehouse, pace=ONE_FILE_PER_BATCH), sql, root)
    if job in QUARANTINE_OUTPUTS:
        folder, quarantine_sql = QUARANTINE_OUTPUTS[job]
        assert_matches_sql(
            spark.read.parquet(str(target / "streams" / folder)), quarantine_sql, root
        )


def test_each_batch_publishes_running_medians(spark, make_lake, warehouse, monkeypatch):
    root = make_lake(lineitem=rows("l_orderkey l_discount", (1, 0.0125)))
    os.utime(table_folder(root, LINEITEM) / "part-0000.parquet", (1e9, 1e9))
    land_rows(root, LINEITEM, rows("l_orderkey l_discount", (1, 0.09), (1, 1 / 3)))
    original_upsert = VersionedTable.upsert
    published_rows = []

    def upsert_and_capture_rows(*args):
        original_upsert(*args)
        published_rows.extend(
            spark.sql(
                f"SELECT count, mean_discount FROM {warehouse.schema}_main.streamed_lineitems"
            ).collect()
        )

    monkeypatch.setattr(VersionedTable, "upsert", upsert_and_capture_rows)
    stream_mart_lineitems(spark, root, warehouse, pace=ONE_FILE_PER_BATCH)
    assert published_rows == [(1, 0.0125), (3, 0.09)]


def test_batch_aggregates_only_affected_key_ranges_and_days(
    spark, make_lake, warehouse, target
):
    def make_customers(*keys):
        return rows("c_custkey c_nationkey", *((key << 20, 0) for key in keys))

    def make_records(*days):
        return rows(
            "file_name line_no entity record landed_at",
            *(("a", day, "orders", "", landing_time(day)) for day in days),
        )

    root = make_lake(
        customer=make_customers(*range(-20, 20)),
        landing_records=make_records(*range(40)),
    )
    for _ in range(2):
        stream_customer_balances(spark, root, warehouse)
        stream_landing_validation(spark, root, warehouse)
        land_rows(root, CUSTOMER, make_customers(-3, 11))
        land_rows(root, LANDING_RECORDS, make_records(3, 31))
    for table in ("account_lots", "daily_landings"):
        (changes_folder,) = (target / "main" / table).glob("*-changes")
        assert spark.read.parquet(str(changes_folder)).count() == 2


def test_group_is_removed_when_its_last_customer_is_reassigned(
    spark, make_lake, warehouse
):
    columns = "c_custkey c_nationkey c_mktsegment c_acctbal landed_at"
    root = make_lake(
        customer=rows(
            columns,
            (1, 0, "RETAIL", 5.0, landing_time(1)),
            (2, 1, "TRADE", 9.0, landing_time(1)),
        )
    )
    assert stream_customer_balances(spark, root, warehouse).count() == 2
    land_rows(
        root,
        CUSTOMER,
        rows(
            columns,
            (1, 1, "TRADE", 1.0, landing_time(2)),
            (2, 0, "OUTDATED", 0.0, landing_time(0)),
        ),
    )
    assert_same_rows(
        stream_customer_balances(spark, root, warehouse).collect(),
        [("NORTH", "BOREA", "TRADE", 2, 5.0, 1.0, 9.0)],
    )


def test_match_window_is_inclusive_and_anchored_to_earliest_header(
    spark, make_lake, warehouse
):
    def collect_matches() -> list:
        return stream_order_line_match(spark, root, warehouse).collect()

    epsilon = timedelta(microseconds=1)
    header_columns = "o_orderkey landed_at"
    line_columns = "l_orderkey l_linenumber landed_at"
    root = make_lake(
        orders=rows(header_columns, (1, landing_time(400)), (2, landing_time(400))),
        lineitem=rows(
            line_columns,
            (1, 1, landing_time(340) - epsilon),
            (1, 2, landing_time(340)),
            (1, 9, landing_time(10)),
            (3, 1, landing_time(400)),
        ),
    )
    assert_same_rows(
        collect_matches(),
        [(1, landing_time(400), 1, landing_time(340)), (2, landing_time(400), 0, None)],
    )

    land_rows(
        root,
        LINEITEM,
        rows(
            line_columns,
            (1, 2, landing_time(460)),
            (1, 3, landing_time(460)),
            (1, 4, landing_time(460) + epsilon),
        ),
    )
    assert_same_rows(
        collect_matches(),
        [(1, landing_time(400), 2, landing_time(340)), (2, landing_time(400), 0, None)],
    )

    land_rows(root, ORDERS, rows(header_columns, (1, landing_time(900))))
    assert_same_rows(
        collect_matches(),
        [(1, landing_time(400), 2, landing_time(340)), (2, landing_time(400), 0, None)],
    )

    land_rows(root, ORDERS, rows(header_columns, (1, landing_time(0))))
    assert_same_rows(
        collect_matches(),
        [(1, landing_time(0), 1, landing_time(10)), (2, landing_time(400), 0, None)],
    )


def test_running_stream_processes_newly_landed_files(
    spark, make_lake, warehouse, target
):
    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not list(target.glob(f"streams/*/checkpoints/report/commits/{batch_id}")):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    root = make_lake(lineitem=rows("l_orderkey", (1,)))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_mart_lineitems,
            spark,
            root,
            warehouse,
            pace=Pace(every="200 milliseconds"),
        )
        try:
            wait_for_commit(0)
            land_rows(root, LINEITEM, rows("l_orderkey", (1,), (2,)))
            wait_for_commit(1)
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert_matches_sql(future.result(), LINEITEMS_REPORT, root)
