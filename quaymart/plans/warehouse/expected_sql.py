"""Expected results of the warehouse loads, in DuckDB SQL."""

from quaymart.plans.marts.expected_sql import (
    LINEITEMS_REPORT,
    ORDERS_REPORT,
    REPORT_TOTALS,
    orders_report_sql,
)
from quaymart.plans.processed.expected_sql import PROCESSED_CUSTOMERS, PROCESSED_ORDERS
from quaymart.sources import expected_sql as lake

CLEANED_ORDERS_REPORT = orders_report_sql(
    f"({PROCESSED_ORDERS})", f"({PROCESSED_CUSTOMERS})"
)

LAYER_TOTALS = f"""
SELECT table_name, unnest(['external', 'staging', 'main']) AS layer, row_count, counted FROM ({REPORT_TOTALS})
"""

_REPORT_BEFORE_2024 = orders_report_sql(
    "(FROM raw_orders WHERE landed_at < DATE '2024-01-01')",
    "(FROM raw_customer WHERE landed_at < DATE '2024-01-01')",
)
MERGE_ACTIONS = f"""
SELECT coalesce(b.o_month, a.o_month) AS o_month, coalesce(b.n_name, a.n_name) AS n_name,
       coalesce(b.o_orderpriority, a.o_orderpriority) AS o_orderpriority,
       CASE WHEN a.orders_count IS NULL THEN 'inserted' WHEN b.orders_count IS NULL THEN 'deleted'
            WHEN a.orders_count <> b.orders_count OR abs(a.sum_order_price - b.sum_order_price) > 0.005
                 OR (a.sum_order_price IS NULL) <> (b.sum_order_price IS NULL) THEN 'updated'
            ELSE 'unchanged' END AS merge_action,
       b.orders_count, b.sum_order_price
FROM ({_REPORT_BEFORE_2024}) AS a FULL JOIN ({ORDERS_REPORT}) AS b
ON a.o_month IS NOT DISTINCT FROM b.o_month AND a.n_name IS NOT DISTINCT FROM b.n_name
AND a.o_orderpriority IS NOT DISTINCT FROM b.o_orderpriority
"""

ORDER_HEADERS = f"""
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, landed_at, first_landed_at
FROM {lake.CURRENT_ORDERS}
JOIN (SELECT o_orderkey, min(landed_at) AS first_landed_at FROM raw_orders GROUP BY ALL) USING (o_orderkey)
"""

REFRESHED_LINEITEMS_REPORT = f"""
SELECT report.*, refreshed
FROM ({LINEITEMS_REPORT}) AS report
JOIN (SELECT l_orderkey, max(landed_at) >= DATE '2024-10-01' AS refreshed FROM raw_lineitem GROUP BY ALL) AS landings
ON report.l_orderkey IS NOT DISTINCT FROM landings.l_orderkey
"""

REFRESHED_MONTHS = f"""
WITH actions AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS order_month,
           CASE WHEN min(landed_at) >= DATE '2024-10-01' THEN 'new'
                WHEN max(landed_at) >= DATE '2024-10-01' THEN 'replaced' ELSE 'kept' END AS refresh_action
    FROM raw_orders GROUP BY 1)
SELECT order_month AS o_month, refresh_action, count(*) AS group_count, sum(orders_count)::BIGINT AS orders_count,
       sum(sum_order_price) AS sum_order_price
FROM ({ORDERS_REPORT}) AS report JOIN actions ON report.o_month IS NOT DISTINCT FROM order_month
GROUP BY 1, 2
"""

ORDER_LINE_FACT = f"""
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, o_custkey, strftime(o_orderdate, '%Y-%m') AS o_month,
       o_orderpriority, buyer.n_name AS customer_nation, seller.n_name AS supplier_nation, p_type, p_container,
       l_returnflag, l_extendedprice, l_shipdate AS ship_date, (l_receiptdate - l_shipdate)::INT AS delivery_days
FROM {lake.CURRENT_LINES}
LEFT JOIN {lake.CURRENT_ORDERS} ON l_orderkey = o_orderkey
LEFT JOIN {lake.CURRENT_CUSTOMERS} ON o_custkey = c_custkey
LEFT JOIN raw_nation AS buyer ON c_nationkey = buyer.n_nationkey
LEFT JOIN {lake.CURRENT_SUPPLIERS} ON l_suppkey = s_suppkey
LEFT JOIN raw_nation AS seller ON s_nationkey = seller.n_nationkey
LEFT JOIN {lake.CURRENT_PARTS} ON l_partkey = p_partkey
"""

CUSTOMER_HISTORY = """
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT c_custkey, c_nationkey, c_mktsegment, landed_at FROM raw_customer)
    WHERE c_custkey IS NOT NULL
    WINDOW in_order AS (PARTITION BY c_custkey ORDER BY landed_at)
    QUALIFY row_number() OVER in_order = 1 OR c_nationkey IS DISTINCT FROM lag(c_nationkey) OVER in_order
            OR c_mktsegment IS DISTINCT FROM lag(c_mktsegment) OVER in_order)
SELECT c_custkey, (row_number() OVER periods)::INT AS version_no, c_nationkey, c_mktsegment,
       landed_at AS valid_from, lead(landed_at) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY c_custkey ORDER BY landed_at)
"""
