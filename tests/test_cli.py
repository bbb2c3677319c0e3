import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quaymart.cli import build_parser, run_job
from quaymart.jobs import JOBS
from quaymart.plans.marts.expected_sql import SUPPLIERS_REPORT, TYPED_LAKE_ORDERS_REPORT
from tests.comparing import assert_matches_sql, assert_same_rows, query

PROJECT = Path(__file__).resolve().parents[1]


def test_every_job_has_help_and_readme_entry(capsys):
    parser = build_parser()
    readme = (PROJECT / "README.md").read_text()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
        assert f"`{job.__name__}`" in readme


def test_job_parameters_become_typed_options():
    args = build_parser().parse_args(
        ["open_order_backlog", "--source", "lake", "--as-of", "2024-03-01"]
    )
    assert args.as_of == date(2024, 3, 1)


@pytest.mark.parametrize(
    "command",
    [
        "mart_orders --source lake",
        "mart_orders --source lake --target marts --table order=elsewhere",
        "upsert_orders --source lake --target marts",
        "upsert_orders --source lake --target marts --since yesterday",
    ],
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(command.split())


def test_table_option_overrides_source_paths(spark, sample_lake, warehouse):
    table_args = [
        f"--table={name}={sample_lake}/{name}.parquet"
        for name in ("orders", "customer", "nation")
    ]
    command = [
        "mart_orders",
        "--source",
        "/unused",
        *table_args,
        "--target",
        warehouse.root,
        "--schema",
        warehouse.schema,
    ]
    run_job(spark, build_parser().parse_args(command))
    assert_matches_sql(
        spark.table(f"{warehouse.schema}.orders"), TYPED_LAKE_ORDERS_REPORT, sample_lake
    )


def test_job_runs_in_subprocess(sample_lake, tmp_path, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", str(PROJECT))
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    command = [
        "mart_suppliers",
        "--source",
        sample_lake,
        "--target",
        "marts",
        "--output",
        "result",
    ]
    subprocess.run(
        [sys.executable, "-m", "quaymart", *command],
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    for output_dir in ("marts/suppliers_report", "result"):
        written_rows = [
            row.values() for row in pq.read_table(tmp_path / output_dir).to_pylist()
        ]
        assert_same_rows(written_rows, query(sample_lake, SUPPLIERS_REPORT))
