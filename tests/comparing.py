"""Compare Spark results with DuckDB over the same files."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(lake_root: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the lake."""
    connection = duckdb.connect()
    for path in Path(lake_root).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def query(lake_root: str | Path, sql: str) -> list[tuple]:
    with connect(lake_root) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, lake_root: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(lake_root) as connection:
        expected = connection.sql(sql)
        expected_types = [_spark_type(str(data_type)) for data_type in expected.types]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(
            (row.asDict(recursive=True).values() for row in actual_df.collect()),
            expected.fetchall(),
        )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type.removesuffix('[]'))}>"
    if duckdb_type.startswith("STRUCT"):
        fields = re.findall(r'(\w+)"? (\w+)', duckdb_type)
        return (
            "struct<"
            + ",".join(
                f"{field_name}:{_spark_type(field_type)}"
                for field_name, field_type in fields
            )
            + ">"
        )
    return SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 4) for value in row if isinstance(value, float)
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
