"""DuckDB queries for the expected results of streaming jobs that have no batch equivalent."""

from quaymart.sources.expected_sql import (
    CURRENT_CUSTOMERS,
    LINES_WITH_PARSED_DATES,
    WELL_FORMED_RECORD,
)

CUSTOMER_BALANCES = f"""
SELECT r_name, n_name, c_mktsegment, count(*) AS customers_count, avg(c_acctbal) AS avg_acctbal,
       min(c_acctbal) AS min_acctbal, max(c_acctbal) AS max_acctbal
FROM {CURRENT_CUSTOMERS} JOIN raw_nation ON c_nationkey = n_nationkey JOIN raw_region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

DAILY_SHIPMENTS = f"""
SELECT l_shipdate AS ship_date, count(*) FILTER (NOT late) AS line_count, count(*) FILTER (late) AS late_lines,
       sum(l_extendedprice) FILTER (NOT late) AS sum_extendprice
FROM (SELECT *, landed_at::DATE - l_shipdate > 45 AS late FROM {LINES_WITH_PARSED_DATES} WHERE l_shipdate IS NOT NULL)
GROUP BY ALL
"""

DAILY_LANDINGS = f"""
SELECT landed_at::DATE AS landing_day, entity, count(DISTINCT file_name) AS file_count, count(*) AS record_count,
       count(*) FILTER (NOT {WELL_FORMED_RECORD}) AS rejected_records
FROM landing_records
GROUP BY ALL
"""

ORDER_LINE_MATCHES = """
SELECT o_orderkey, first_landed_at, count(DISTINCT l_linenumber) AS matched_lines, min(landed_at) AS first_line_at
FROM (SELECT o_orderkey, min(landed_at) AS first_landed_at FROM raw_orders WHERE o_orderkey IS NOT NULL GROUP BY ALL)
LEFT JOIN raw_lineitem ON l_orderkey = o_orderkey AND l_linenumber IS NOT NULL
AND landed_at BETWEEN first_landed_at - INTERVAL 1440 HOUR AND first_landed_at + INTERVAL 1440 HOUR
GROUP BY ALL
"""
