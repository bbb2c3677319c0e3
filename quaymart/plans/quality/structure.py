"""Validate that a lake has the tables and columns required by the reports."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, product
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quaymart.errors import SchemaValidationError
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import create_local_df
from quaymart.parallel import parallel_map
from quaymart.plans.marts.accounts import CUSTOMER_COLUMNS, SUPPLIER_COLUMNS
from quaymart.plans.marts.lineitems import LINE_COLUMNS
from quaymart.plans.marts.orders import ORDER_COLUMNS
from quaymart.plans.marts.parts import OFFER_COLUMNS, PART_COLUMNS
from quaymart.sources import tables
from quaymart.sources.lake import PLAIN_LAYOUT, Lake
from quaymart.sources.tables import Table
from quaymart.storage import files

REPORT_INPUTS = {
    tables.REGION: ("r_regionkey", "r_name"),
    tables.NATION: ("n_nationkey", "n_name", "n_regionkey"),
    tables.CUSTOMER: CUSTOMER_COLUMNS,
    tables.SUPPLIER: SUPPLIER_COLUMNS,
    tables.PART: PART_COLUMNS,
    tables.PARTSUPP: OFFER_COLUMNS,
    tables.ORDERS: ORDER_COLUMNS,
    tables.LINEITEM: LINE_COLUMNS,
}

_SENTINEL_VALUES = {
    "string": "\U0010ffff",
    **dict.fromkeys(("integer", "long", "float", "double"), -(2**31)),
    **dict.fromkeys(("date", "timestamp", "timestamp_ntz"), "1901-02-03"),
}
_FINDINGS_DDL = """lake string, table_name string, column_name string, expected_kind string, verdict string,
row_count bigint, null_count bigint"""


def validate_raw_structure(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate every column required by the reports, and count rows and nulls for the valid ones.

    A `Lake` is checked as is. A URI is checked in both layouts: 'raw' for the tables with the `raw_` prefix
    and 'shared' for those without. An unreadable table is reported as a finding instead of raising an error.
    """
    lake, warehouse = open_locations(spark, source, target)
    lakes = (
        {"raw": lake}
        if isinstance(source, Lake)
        else {"raw": lake, "shared": Lake(spark, source, PLAIN_LAYOUT)}
    )

    def check_table(lake_and_table: tuple[str, Table]) -> list[tuple]:
        lake_name, table = lake_and_table
        return [
            (lake_name, table.name, *finding)
            for finding in _collect_column_findings(
                lakes[lake_name], table, REPORT_INPUTS[table]
            )
        ]

    findings = parallel_map(spark, product(lakes, REPORT_INPUTS), check_table)
    return warehouse.write(
        create_local_df(spark, chain(*findings), _FINDINGS_DDL),
        "validation",
        "structure",
    )


def check_columns(lake: Lake, table: Table, columns: Sequence[str]) -> dict[str, str]:
    """Classify each column as 'missing_table', 'missing_column', 'wrong_type' or 'ok', reading only file footers."""
    try:
        stored_schema = lake.stored(table).schema
    except (PySparkException, Py4JJavaError):
        return dict.fromkeys(columns, "missing_table")
    return {column: table.verdict(stored_schema, column) for column in columns}


def validate_schemas(
    lake: Lake, required_columns: Mapping[Table, Sequence[str]]
) -> None:
    """Raise a single `SchemaValidationError` listing any missing or mistyped columns, or a file that lacks one."""

    def collect_table_errors(table: Table) -> list[str]:
        table_errors = _format_schema_errors(
            table, check_columns(lake, table, required_columns[table])
        )
        return table_errors or next(
            filter(
                None, _iter_file_schema_errors(lake, table, required_columns[table])
            ),
            [],
        )

    if errors := list(
        chain(*parallel_map(lake.spark, required_columns, collect_table_errors))
    ):
        raise SchemaValidationError(
            f"the lake at {lake.root} cannot be read: {', '.join(errors)}"
        )


def _format_schema_errors(
    table: Table, verdicts: Mapping[str, str], suffix: str = ""
) -> list[str]:
    return [
        f"{table.name}.{column} ({verdict}){suffix}"
        for column, verdict in verdicts.items()
        if verdict != "ok"
    ]


def _iter_file_schema_errors(
    lake: Lake, table: Table, columns: Sequence[str]
) -> Iterator[list[str]]:
    """Yield the schema errors of each file that may be missing a required column.

    Spark infers a table's schema from one file, so the others need a separate check. A missing column is read as
    its default, set here to a sentinel that is rare in real data. Filtering on the sentinels skips valid files
    using their Parquet statistics alone, and only matching files have their schema read.
    """
    fields = lake.stored(table).select(*columns).schema
    defaults = {field.name: _sentinel_value_sql(field.dataType) for field in fields}
    schema = [
        StructField(
            name, fields[name].dataType, True, {"EXISTS_DEFAULT": defaults[name]}
        )
        for name in defaults
    ]
    df = lake.spark.read.schema(StructType(schema)).parquet(*lake.paths(table))
    sentinel_rows = df.filter(
        " OR ".join(f"{name} = {value}" for name, value in defaults.items())
    )
    for (uri,) in (
        sentinel_rows.select("_metadata.file_path").distinct().toLocalIterator()
    ):
        file_schema = (
            lake.spark.read.option("basePath", _table_path(lake, table, unquote(uri)))
            .parquet(unquote(uri))
            .schema
        )
        yield _format_schema_errors(
            table,
            {column: table.verdict(file_schema, column) for column in columns},
            f" in {unquote(uri)}",
        )


def _table_path(lake: Lake, table: Table, file_uri: str) -> str:
    """Return the table directory containing a file, used as the base path for partition discovery."""
    path = next(
        (
            path
            for path in lake.paths(table)
            if files.uris_overlap(lake.spark, path, file_uri)
        ),
        file_uri,
    )
    return file_uri.rpartition("/")[0] if files.is_file(lake.spark, path) else path


def _sentinel_value_sql(data_type: DataType) -> str:
    return f"CAST('{_SENTINEL_VALUES.get(data_type.typeName(), 0)}' AS {data_type.simpleString()})"


def _collect_column_findings(
    lake: Lake, table: Table, columns: Sequence[str]
) -> list[tuple]:
    """Return each column's name, expected kind and verdict, plus row and null counts if it is valid."""
    verdicts = check_columns(lake, table, columns)
    try:
        counts = _count_rows_and_nulls(
            lake, table, [column for column in columns if verdicts[column] == "ok"]
        )
    except (PySparkException, Py4JJavaError) as error:
        # The schema is inferred from one file, so corruption in another is only detected during the scan.
        if "FAILED_READ_FILE" not in str(error):
            raise
        verdicts, counts = dict.fromkeys(columns, "missing_table"), {}
    return [
        (
            column,
            table.kind(column),
            verdicts[column],
            *counts.get(column, (None, None)),
        )
        for column in columns
    ]


def _count_rows_and_nulls(
    lake: Lake, table: Table, columns: Sequence[str]
) -> dict[str, tuple[int, int]]:
    if not columns:
        return {}
    row_count, *non_null_counts = (
        lake.stored(table).agg(F.count("*"), *map(F.count, columns)).first()
    )
    return {
        column: (row_count, row_count - count)
        for column, count in zip(columns, non_null_counts, strict=True)
    }
