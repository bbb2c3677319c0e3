"""The five reports in DuckDB SQL."""

from quaymart.plans.marts.declarations import MARTS, Mart
from quaymart.sources.expected_sql import LINES_WITH_PARSED_DATES
from quaymart.sources.tables import INCREMENTAL_TABLES

CUSTOMERS_REPORT = """
SELECT r_name AS R_NAME, n_name AS N_NAME, c_mktsegment AS C_MKTSEGMENT,
       count(DISTINCT c_custkey) AS unique_customers_count, avg(c_acctbal) AS avg_acctbal,
       quantile_disc(c_acctbal, 0.5) AS mean_acctbal, min(c_acctbal) AS min_acctbal, max(c_acctbal) AS max_acctbal
FROM raw_customer JOIN raw_nation ON c_nationkey = n_nationkey JOIN raw_region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

SUPPLIERS_REPORT = """
SELECT r_name AS R_NAME, n_name AS N_NAME,
       count(DISTINCT s_suppkey) AS unique_supplers_count, avg(s_acctbal) AS avg_acctbal,
       quantile_disc(s_acctbal, 0.5) AS mean_acctbal, min(s_acctbal) AS min_acctbal, max(s_acctbal) AS max_acctbal
FROM raw_supplier JOIN raw_nation ON s_nationkey = n_nationkey JOIN raw_region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

LINEITEMS_REPORT = f"""
SELECT l_orderkey AS L_ORDERKEY, count(*) AS "count", sum(l_extendedprice) AS sum_extendprice,
       quantile_disc(l_discount, 0.5) AS mean_discount, avg(l_tax) AS mean_tax,
       avg(l_receiptdate - l_shipdate) AS delivery_days,
       count(*) FILTER (l_returnflag = 'A') AS A_return_flags,
       count(*) FILTER (l_returnflag = 'R') AS R_return_flags,
       count(*) FILTER (l_returnflag = 'N') AS N_return_flags
FROM {LINES_WITH_PARSED_DATES}
GROUP BY ALL
"""


def orders_report_sql(orders: str, customers: str, nations: str = "raw_nation") -> str:
    """Return the orders report query for the given tables or subqueries."""
    return f"""
SELECT strftime(o_orderdate, '%Y-%m') AS O_MONTH, n_name AS N_NAME, o_orderpriority AS O_ORDERPRIORITY,
       count(*) AS orders_count, avg(o_totalprice) AS avg_order_price, sum(o_totalprice) AS sum_order_price,
       min(o_totalprice) AS min_order_price, max(o_totalprice) AS max_order_price,
       count(*) FILTER (o_orderstatus = 'F') AS f_order_status,
       count(*) FILTER (o_orderstatus = 'O') AS o_order_status,
       count(*) FILTER (o_orderstatus = 'P') AS p_order_status
FROM {orders} LEFT JOIN {customers} ON o_custkey = c_custkey LEFT JOIN {nations} ON c_nationkey = n_nationkey
GROUP BY ALL
"""


ORDERS_REPORT = orders_report_sql("raw_orders", "raw_customer")
TYPED_LAKE_ORDERS_REPORT = orders_report_sql("orders", "customer", "nation")

PARTS_REPORT = """
SELECT n_name AS N_NAME, p_type AS P_TYPE, p_container AS P_CONTAINER, count(*) AS parts_count,
       avg(p_retailprice) AS avg_retailprice, sum(p_size)::BIGINT AS size,
       quantile_disc(p_retailprice, 0.5) AS mean_retailprice,
       min(p_retailprice) AS min_retailprice, max(p_retailprice) AS max_retailprice,
       avg(ps_supplycost) AS avg_supplycost, quantile_disc(ps_supplycost, 0.5) AS mean_supplycost,
       min(ps_supplycost) AS min_supplycost, max(ps_supplycost) AS max_supplycost
FROM raw_partsupp JOIN raw_part ON ps_partkey = p_partkey JOIN raw_supplier ON ps_suppkey = s_suppkey
JOIN raw_nation ON s_nationkey = n_nationkey
GROUP BY ALL
"""

RUN_SUMMARY = f"""
SELECT 'customers' AS table_name, 'customers_report' AS folder, 8 AS column_count, count(*) AS row_count,
       coalesce(sum(unique_customers_count), 0)::BIGINT AS counted FROM ({CUSTOMERS_REPORT})
UNION ALL
SELECT 'lineitems', 'lineitems_report', 9, count(*), coalesce(sum("count"), 0)::BIGINT FROM ({LINEITEMS_REPORT})
UNION ALL
SELECT 'orders', 'orders_report', 11, count(*), coalesce(sum(orders_count), 0)::BIGINT FROM ({ORDERS_REPORT})
UNION ALL
SELECT 'suppliers', 'suppliers_report', 7, count(*), coalesce(sum(unique_supplers_count), 0)::BIGINT
FROM ({SUPPLIERS_REPORT})
UNION ALL
SELECT 'part', 'parts_report', 13, count(*), coalesce(sum(parts_count), 0)::BIGINT FROM ({PARTS_REPORT})
"""

REPORT_TOTALS = f"SELECT table_name, row_count, counted FROM ({RUN_SUMMARY})"

_DECLARED_COLUMNS = ", ".join(
    str((mart.table, position, name.lower(), data_type))
    for mart in MARTS
    for position, (name, data_type) in enumerate(mart.columns.items(), start=1)
)

CATALOG_LISTING = f"""
SELECT table_name, column_position, column_name, data_type, row_count
FROM (VALUES {_DECLARED_COLUMNS}) AS declared(table_name, column_position, column_name, data_type)
JOIN ({REPORT_TOTALS}) USING (table_name)
"""

LAKE_BEFORE_OCTOBER_2024 = ", ".join(
    f"{table.raw_name} AS (FROM main.{table.raw_name} WHERE landed_at < DATE '2024-10-01')"
    for table in INCREMENTAL_TABLES
)


def _changes_since_october_2024(mart: Mart, report: str) -> str:
    join_condition = " AND ".join(
        f"earlier.{name} IS NOT DISTINCT FROM later.{name}" for name in mart.key
    )
    measures_match = " AND ".join(
        f"coalesce(abs(earlier.{name} - later.{name}) <= 1e-6 + 1e-10 * abs(later.{name}),"
        f" coalesce(earlier.{name}, later.{name}) IS NULL)"
        for name in mart.columns
        if name not in mart.key
    )
    return f"""
SELECT '{mart.table}' AS table_name, count(*) FILTER (was IS NULL) AS added_groups,
       count(*) FILTER (stays IS NULL) AS removed_groups,
       count(*) FILTER (was AND stays AND NOT ({measures_match})) AS changed_groups,
       count(*) FILTER (was AND stays AND {measures_match}) AS unchanged_groups,
       coalesce(sum(earlier.{mart.counting_column}), 0)::BIGINT AS counted_before,
       coalesce(sum(later.{mart.counting_column}), 0)::BIGINT AS counted_after
FROM (SELECT *, true AS was FROM (WITH {LAKE_BEFORE_OCTOBER_2024} {report})) AS earlier
FULL JOIN (SELECT *, true AS stays FROM ({report})) AS later ON {join_condition}
"""


_REPORTS = (
    CUSTOMERS_REPORT,
    LINEITEMS_REPORT,
    ORDERS_REPORT,
    SUPPLIERS_REPORT,
    PARTS_REPORT,
)
RELEASE_PREVIEW = "UNION ALL".join(map(_changes_since_october_2024, MARTS, _REPORTS))
