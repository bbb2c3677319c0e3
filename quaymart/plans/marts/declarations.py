"""Data contracts for the published reports: table name, output folder and schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quaymart.errors import SchemaValidationError
from quaymart.plans.marts.accounts import customers_report, suppliers_report
from quaymart.plans.marts.lineitems import lineitems_report
from quaymart.plans.marts.orders import orders_report
from quaymart.plans.marts.parts import parts_report
from quaymart.sources.lake import Lake


@dataclass(frozen=True)
class Mart:
    """A published report with one row per `key`. The sum of `counting_column` is the number of records it covers."""

    table: str
    folder: str
    compute: Callable[[Lake], DataFrame]
    key: tuple[str, ...]
    sort_by: tuple[str, ...]
    counting_column: str
    ddl: str

    @property
    def columns(self) -> dict[str, str]:
        """Column names and their declared types, in order."""
        return dict(column.split() for column in self.ddl.split(","))

    def check_columns(self, df: DataFrame) -> DataFrame:
        """Return `df` if its column names, types and order match the schema, or raise `SchemaValidationError`."""
        expected = list(self.columns.items())
        if df.dtypes != expected:
            raise SchemaValidationError(
                f"report {self.table} must have the columns {expected}, not {df.dtypes}"
            )
        return df


CUSTOMERS_MART = Mart(
    table="customers",
    folder="customers_report",
    compute=customers_report,
    key=("R_NAME", "N_NAME", "C_MKTSEGMENT"),
    sort_by=("R_NAME", "N_NAME", "C_MKTSEGMENT"),
    counting_column="unique_customers_count",
    ddl="""R_NAME string, N_NAME string, C_MKTSEGMENT string, unique_customers_count bigint,
    avg_acctbal double, mean_acctbal double, min_acctbal double, max_acctbal double""",
)
LINEITEMS_MART = Mart(
    table="lineitems",
    folder="lineitems_report",
    compute=lineitems_report,
    key=("L_ORDERKEY",),
    sort_by=("L_ORDERKEY",),
    counting_column="count",
    ddl="""L_ORDERKEY bigint, count bigint, sum_extendprice double, mean_discount double, mean_tax double,
    delivery_days double, A_return_flags bigint, R_return_flags bigint, N_return_flags bigint""",
)
ORDERS_MART = Mart(
    table="orders",
    folder="orders_report",
    compute=orders_report,
    key=("O_MONTH", "N_NAME", "O_ORDERPRIORITY"),
    sort_by=("N_NAME", "O_ORDERPRIORITY", "O_MONTH"),
    counting_column="orders_count",
    ddl="""O_MONTH string, N_NAME string, O_ORDERPRIORITY string, orders_count bigint,
    avg_order_price double, sum_order_price double, min_order_price double, max_order_price double,
    f_order_status bigint, o_order_status bigint, p_order_status bigint""",
)
SUPPLIERS_MART = Mart(
    table="suppliers",
    folder="suppliers_report",
    compute=suppliers_report,
    key=("R_NAME", "N_NAME"),
    sort_by=(),
    counting_column="unique_supplers_count",
    ddl="""R_NAME string, N_NAME string, unique_supplers_count bigint,
    avg_acctbal double, mean_acctbal double, min_acctbal double, max_acctbal double""",
)
PARTS_MART = Mart(
    table="part",
    folder="parts_report",
    compute=parts_report,
    key=("N_NAME", "P_TYPE", "P_CONTAINER"),
    sort_by=("N_NAME", "P_TYPE", "P_CONTAINER"),
    counting_column="parts_count",
    ddl="""N_NAME string, P_TYPE string, P_CONTAINER string, parts_count bigint,
    avg_retailprice double, size bigint, mean_retailprice double, min_retailprice double, max_retailprice double,
    avg_supplycost double, mean_supplycost double, min_supplycost double, max_supplycost double""",
)

MARTS = (CUSTOMERS_MART, LINEITEMS_MART, ORDERS_MART, SUPPLIERS_MART, PARTS_MART)
