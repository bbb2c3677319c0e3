"""Lake table definitions, with schema validation and casting to the declared types."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quaymart.errors import SchemaValidationError
from quaymart.functions.dates import parse_day, to_utc_time

LANDED_AT = "landed_at"

_KINDS = {
    "int": "integer",
    "bigint": "integer",
    "double": "number",
    "date": "date",
    "string": "text",
    "timestamp_ntz": "timestamp",
}
_USABLE_TYPES = {
    "integer": IntegralType,
    "number": NumericType,
    "date": (DateType, TimestampType, TimestampNTZType, StringType),
    "text": StringType,
    "timestamp": (TimestampType, TimestampNTZType),
}


@dataclass(frozen=True)
class Table:
    """A table's name, primary key (not enforced by the lake) and the schema that jobs expect.

    `date_texts` lists the date columns that are delivered as strings.
    """

    name: str
    key: tuple[str, ...]
    ddl: str
    date_texts: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> dict[str, str]:
        """Column names and their declared types, in order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def business_columns(self) -> dict[str, str]:
        """The columns provided by the source system, which excludes the lake's landing timestamp."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != LANDED_AT
        }

    @property
    def raw_name(self) -> str:
        """The table name used in validation reports."""
        return f"raw_{self.name}"

    @property
    def delivered_columns(self) -> dict[str, str]:
        """The column names and types of the table's incoming files."""
        return self.columns | dict.fromkeys(self.date_texts, "string")

    @property
    def delivered_ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.delivered_columns.items()
        )

    def kind(self, column: str) -> str:
        """Return the family of source types that are compatible with a column."""
        return _KINDS[self.columns[column]]

    def verdict(self, source_schema: StructType, column: str) -> str:
        """Validate a column in the source schema, returning 'ok', 'missing_column' or 'wrong_type'."""
        field = _find_field(source_schema, column)
        if field is None:
            return "missing_column"
        return (
            "ok"
            if isinstance(field.dataType, _USABLE_TYPES[self.kind(column)])
            else "wrong_type"
        )

    def conform(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Select the given columns (all by default) with their declared names and types.

        Narrow integers and decimals are widened, timestamps are read in UTC, and invalid date strings
        become null. Raises `SchemaValidationError` if a column is missing or has an incompatible type.
        """
        selected_columns = columns or tuple(self.columns)
        statuses = {
            column: self.verdict(df.schema, column) for column in selected_columns
        }
        errors = [
            f"{column} ({status})"
            for column, status in statuses.items()
            if status != "ok"
        ]
        if errors:
            raise SchemaValidationError(
                f"table {self.name} cannot be read: {', '.join(errors)}"
            )
        return df.select(
            [
                self._typed(_find_field(df.schema, column), column)
                for column in selected_columns
            ]
        )

    def _typed(self, field: StructField, column: str) -> Column | str:
        declared_type = self.columns[column]
        if (field.name, field.dataType.simpleString()) == (column, declared_type):
            return column
        if declared_type == "date" and isinstance(field.dataType, StringType):
            return parse_day(col(field.name)).alias(column)
        if isinstance(field.dataType, TimestampType):
            return to_utc_time(col(field.name)).cast(declared_type).alias(column)
        return col(field.name).cast(declared_type).alias(column)


def _find_field(schema: StructType, column: str) -> StructField | None:
    """Find the schema field for a declared column, ignoring the case of the field name."""
    return next((field for field in schema if field.name.lower() == column), None)


REGION = Table(
    "region", ("r_regionkey",), "r_regionkey bigint, r_name string, r_comment string"
)
NATION = Table(
    "nation",
    ("n_nationkey",),
    "n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string",
)
CUSTOMER = Table(
    "customer",
    ("c_custkey",),
    """c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string, c_acctbal double,
    c_mktsegment string, c_comment string, landed_at timestamp_ntz""",
)
SUPPLIER = Table(
    "supplier",
    ("s_suppkey",),
    """s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, s_phone string, s_acctbal double,
    s_comment string, landed_at timestamp_ntz""",
)
PART = Table(
    "part",
    ("p_partkey",),
    """p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int,
    p_container string, p_retailprice double, p_comment string, landed_at timestamp_ntz""",
)
PARTSUPP = Table(
    "partsupp",
    ("ps_partkey", "ps_suppkey"),
    """ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost double, ps_comment string,
    landed_at timestamp_ntz""",
)
ORDERS = Table(
    "orders",
    ("o_orderkey",),
    """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate date,
    o_orderpriority string, o_clerk string, o_shippriority int, o_comment string, landed_at timestamp_ntz""",
)
LINEITEM = Table(
    "lineitem",
    ("l_orderkey", "l_linenumber"),
    """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber bigint, l_quantity double,
    l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
    l_shipdate date, l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string,
    l_comment string, landed_at timestamp_ntz""",
    date_texts=("l_shipdate", "l_commitdate", "l_receiptdate"),
)
LANDING_RECORDS = Table(
    "landing_records",
    ("file_name", "line_no"),
    "file_name string, line_no bigint, entity string, record string, landed_at timestamp_ntz",
)

INCREMENTAL_TABLES = (CUSTOMER, SUPPLIER, PART, PARTSUPP, ORDERS, LINEITEM)
RAW_TABLES = (REGION, NATION, *INCREMENTAL_TABLES)
ALL_TABLES = (*RAW_TABLES, LANDING_RECORDS)
