"""Tests for ingestion, parsing and cleaning. All malformed records are synthetic."""

import calendar
import gzip
import os
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from quaymart import Lake
from quaymart.operators.frames import create_local_df
from quaymart.plans.marts.lineitems import lineitems_report
from quaymart.plans.processed import cleaning, deliveries, ingest
from quaymart.plans.reports.expected_sql import TRADE_FLOWS
from quaymart.plans.reports.nations import trade_flows
from quaymart.sources.delimited import RecordFormat
from quaymart.sources.tables import LINEITEM
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.lakes import landing_time, rows


def test_invalid_records_are_quarantined_verbatim_with_most_severe_error(
    spark, make_lake, warehouse, target
):
    expected_verdicts = {
        " 7 |-8| F |10.50|2024-02-29||  |0|\tnote |": "ok",
        "": "bad_shape",
        "7|8|F|10.50|2024-02-29|1-HIGH|desk|0|no last bar": "bad_shape",
        "7|8|F|10.50|2024-02-29|1-HIGH|desk|0|a|b|": "bad_shape",
        "key|customer|status|price|date|priority|clerk|ship|comment|": "bad_value",
        "7|8|F|10,50|2024-02-29|1-HIGH|desk|0|note|": "bad_value",
        "1234567890123456789|8|F|1|2024-02-29|1-HIGH|desk|0|note|": "bad_value",
        "|8|F|10.50|2023-02-29|1-HIGH|desk|0|note|": "bad_value",
        "  |8|F|10.50|2024-02-29|1-HIGH|desk|0|note|": "no_key",
    }
    records = [
        ("a.tbl", line_no, record)
        for line_no, record in enumerate(expected_verdicts, start=1)
    ]
    lake = make_lake(
        landing_records=rows(
            "entity file_name line_no record", *(("orders", *row) for row in records)
        )
    )

    results = (
        ingest.ingest_order_files(spark, lake, warehouse).orderBy("line_no").collect()
    )
    assert [result.verdict for result in results] == list(expected_verdicts.values())
    assert_same_rows(
        spark.read.parquet(str(target / "ingested" / "orders")).collect(),
        [("a.tbl", 1, 7, -8, "F", 10.5, date(2024, 2, 29), None, None, 0, "\tnote")],
    )
    assert_same_rows(
        spark.read.parquet(str(target / "quarantine" / "orders")).collect(),
        [(*row, expected_verdicts[row[2]]) for row in records[1:]],
    )


def test_date_fields_accept_only_valid_calendar_dates(spark):
    dates = list(
        product(
            [1, 4, 100, 400, 1900, 1996, 2000, 2023, 2024, 2100, 9999],
            range(14),
            range(33),
        )
    )
    dates += [(year, 2, 29) for year in range(10_000)]
    valid_dates = [
        (y, m, d)
        for y, m, d in dates
        if y > 0 and 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1]
    ]

    def to_records(date_tuples) -> list[tuple[str]]:
        return [
            (f"{year:04d}-{month:02d}-{day:02d}|",) for year, month, day in date_tuples
        ]

    is_valid = RecordFormat("days", {"day": "date"}, ("day",)).accepts(col("record"))
    assert_same_rows(
        create_local_df(spark, to_records(dates), "record string")
        .filter(is_valid)
        .collect(),
        to_records(valid_dates),
    )


def test_landing_preserves_lines_and_line_numbers_across_splits(
    spark, tmp_path, warehouse, setting
):
    lines_by_file = {
        "orders/2024-01-05/large.tbl": [
            f"{number}|{'é' * (number % 50)}|" for number in range(3000)
        ],
        "orders/sent again + 100%.tbl": ["", " padded ", "", "x" * 40_000, "last"],
        "lineitem/packed.tbl.gz": ["one", "two"],
        "stray.txt": ["no folder"],
    }
    landed_at = datetime(2024, 1, 5, 6, 30)
    for name, lines in lines_by_file.items():
        path = tmp_path / "drop box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        os.utime(path, (0, landed_at.replace(tzinfo=UTC).timestamp()))

    with setting("spark.sql.files.maxPartitionBytes", "16k"), setting(
        "spark.sql.session.timeZone", "Asia/Tokyo"
    ):
        records = ingest.land_text_files(
            spark, str(tmp_path / "drop box"), warehouse
        ).collect()
    expected = [
        (name, line_no, name.partition("/")[0] if "/" in name else "", line, landed_at)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(records, expected)
    assert ingest.ingest_lineitem_files(spark, warehouse.root).count() == 2


def test_incremental_landing_keeps_existing_lines_without_duplicates(
    spark, tmp_path, warehouse
):
    files_by_day = {
        "monday": {"a.tbl": "1\n2\n", "b.tbl": "1\n"},
        "tuesday": {"b.tbl": "1\n2\n", "c.tbl": "1\n"},
    }
    for day, files in files_by_day.items():
        (tmp_path / day).mkdir()
        for name, content in files.items():
            (tmp_path / day / name).write_text(content)
        records = ingest.land_text_files(spark, str(tmp_path / day), warehouse)
    expected = [("a.tbl", 1), ("a.tbl", 2), ("b.tbl", 1), ("b.tbl", 2), ("c.tbl", 1)]
    assert_same_rows(records.select("file_name", "line_no").collect(), expected)


def test_rows_with_null_keys_are_rejected_unmodified(
    spark, make_lake, warehouse, target
):
    columns = "l_orderkey l_linenumber l_shipdate l_comment landed_at"
    null_key_rows = [
        (1, None, "n/a", " raw ", landing_time(3)),
        (None, 1, None, "", landing_time(3)),
        (None, 1, None, "", landing_time(3)),
    ]
    lake = make_lake(
        lineitem=rows(
            columns,
            (1, 1, "2023-1-2", "old", landing_time(0)),
            (1, 1, "n/a", " new ", landing_time(1)),
            *null_key_rows,
        )
    )

    processed_df = cleaning.processed_lineitem(spark, lake, warehouse)
    assert_same_rows(
        processed_df.select(columns.split()).collect(),
        [(1, 1, None, "new", landing_time(1))],
    )
    rejected_df = spark.read.parquet(str(target / "rejected" / "lineitem"))
    assert_same_rows(rejected_df.select(columns.split()).collect(), null_key_rows)


def test_redelivered_file_is_deduplicated_in_reports(spark, make_lake, warehouse):
    lines = [
        "7|1|2|3|4|5.5|0.05|0|R|F|2023-01-31||2023-02-03|none|VAN|note|",
        "cut off",
    ]
    records = rows(
        "entity file_name line_no record",
        *(
            ("lineitem", name, *line)
            for name in ("a.tbl", "a2.tbl")
            for line in enumerate(lines, start=1)
        ),
    )
    lake = Lake(spark, make_lake(landing_records=records))
    load_summary = deliveries.load_deliveries(spark, lake, warehouse)
    assert_same_rows(
        load_summary.collect(),
        [("lineitem", 2, 1, 4, 2, 1, 1), ("orders", 0, 0, 0, 0, 0, 0)],
    )

    delivered_lake = lake.with_locations(
        lineitem=warehouse.folder("delivered", "lineitem")
    )
    assert delivered_lake.stored(LINEITEM).dtypes == lake.stored(LINEITEM).dtypes
    assert_same_rows(
        lineitems_report(delivered_lake).collect(),
        [(7, 1, 5.5, 0.05, 0.0, 3.0, 0, 1, 0)],
    )


def test_reports_read_processed_layer_without_recleaning(
    spark, awkward_lake, warehouse, capsys
):
    raw_lake = Lake(spark, awkward_lake)
    with pytest.raises(FileNotFoundError, match="processed/lineitem"):
        cleaning.open_processed_lake(raw_lake, warehouse)

    processed_lake = cleaning.process_lake(raw_lake, warehouse)
    processed_lake.current(LINEITEM, "l_suppkey").explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_matches_sql(trade_flows(spark, processed_lake), TRADE_FLOWS, awkward_lake)
    with pytest.raises(ValueError, match="cleaned already"):
        cleaning.processed_orders(spark, processed_lake, warehouse)
