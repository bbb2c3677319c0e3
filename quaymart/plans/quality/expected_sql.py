"""DuckDB reference queries for the validation and reconciliation results."""

from quaymart.plans.quality.keys import FOREIGN_KEYS, ForeignKey
from quaymart.sources.expected_sql import (
    CURRENT_LINES,
    CURRENT_ORDERS,
    WELL_FORMED_RECORD,
    parse_date_sql,
)
from quaymart.sources.tables import INCREMENTAL_TABLES, RAW_TABLES, Table


def _column_profile_sql(table: Table, column: str) -> str:
    is_string = table.columns[column] == "string" or column in table.date_texts
    string_metrics = f"""count(*) FILTER (trim({column}, ' ') = '') AS blank_count,
        count(*) FILTER (trim({column}, ' ') NOT IN ('', {column})) AS padded_count,
        max(length({column}))::INT AS max_length"""
    null_placeholders = "NULL::BIGINT AS blank_count, NULL::BIGINT AS padded_count, NULL::INT AS max_length"
    return f"""
SELECT '{table.raw_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, {string_metrics if is_string else null_placeholders}
FROM {table.raw_name}
"""


COLUMN_PROFILES = "UNION ALL".join(
    _column_profile_sql(table, column)
    for table in RAW_TABLES
    for column in table.columns
)


def _key_findings_sql(table: Table) -> str:
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    return f"""
SELECT '{table.raw_name}' AS table_name, (SELECT count(*) FROM {table.raw_name}) AS row_count,
       (SELECT count(*) FROM {table.raw_name} WHERE NOT ({has_key})) AS keyless_rows,
       count(*) AS distinct_keys, count(*) FILTER (key_rows > 1) AS repeated_keys,
       count(*) FILTER (contents > 1) AS changed_keys, coalesce(max(key_rows), 0)::BIGINT AS max_rows_per_key
FROM (SELECT sum(copies) AS key_rows, count(*) AS contents
      FROM (SELECT * EXCLUDE (landed_at), count(*) AS copies FROM {table.raw_name} WHERE {has_key} GROUP BY ALL)
      GROUP BY {", ".join(table.key)})
"""


KEY_FINDINGS = "UNION ALL".join(map(_key_findings_sql, INCREMENTAL_TABLES))


def _orphan_findings_sql(foreign_key: ForeignKey) -> str:
    child, columns, parent = foreign_key
    is_null = " OR ".join(f"{name} IS NULL" for name in columns)
    join_condition = " AND ".join(
        f"{fk_col} = {pk_col}"
        for fk_col, pk_col in zip(columns, parent.key, strict=True)
    )
    return f"""
SELECT '{"+".join(columns)}' AS reference_name, '{parent.raw_name}' AS parent_table, count(*) AS row_count,
       count(*) FILTER (is_null) AS null_rows, count(*) FILTER (NOT is_null AND NOT has_parent) AS orphan_rows,
       count(DISTINCT [{", ".join(columns)}]) FILTER (NOT is_null AND NOT has_parent) AS orphan_keys
FROM (SELECT *, {is_null} AS is_null, EXISTS (SELECT 1 FROM {parent.raw_name} WHERE {join_condition}) AS has_parent
      FROM {child.raw_name})
"""


ORPHAN_FINDINGS = "UNION ALL".join(map(_orphan_findings_sql, FOREIGN_KEYS))

_SHIPPED = parse_date_sql("l_shipdate")
_RECEIVED = parse_date_sql("l_receiptdate")
RULE_FINDINGS = "UNION ALL".join(
    f"""
SELECT '{rule}' AS rule_name, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows
FROM {table} WHERE {checked_expr} IS NOT NULL
"""
    for rule, table, checked_expr, failure_condition in (
        (
            "order_status",
            "raw_orders",
            "o_orderstatus",
            "o_orderstatus NOT IN ('F', 'O', 'P')",
        ),
        (
            "return_flag",
            "raw_lineitem",
            "l_returnflag",
            "l_returnflag NOT IN ('A', 'R', 'N')",
        ),
        ("order_price", "raw_orders", "o_totalprice", "o_totalprice < 0"),
        ("line_price", "raw_lineitem", "l_extendedprice", "l_extendedprice < 0"),
        ("supply_cost", "raw_partsupp", "ps_supplycost", "ps_supplycost < 0"),
        ("part_size", "raw_part", "p_size", "p_size < 1"),
        ("discount", "raw_lineitem", "l_discount", "l_discount < 0 OR l_discount > 1"),
        ("ship_date", "raw_lineitem", "l_shipdate", f"{_SHIPPED} IS NULL"),
        ("receipt_date", "raw_lineitem", "l_receiptdate", f"{_RECEIVED} IS NULL"),
        (
            "receipt_order",
            "raw_lineitem",
            f"{_RECEIVED} - {_SHIPPED}",
            f"{_RECEIVED} < {_SHIPPED}",
        ),
    )
)

FILE_FINDINGS = f"""
SELECT * EXCLUDE (content),
       CASE WHEN entity NOT IN ('orders', 'lineitem') THEN 'unknown_entity'
            WHEN malformed_records > 0 THEN 'damaged' ELSE 'clean' END AS verdict,
       min(file_name) OVER (PARTITION BY entity, content) AS first_copy
FROM (SELECT file_name, entity, count(*) AS record_count, count(*) FILTER (record = '') AS empty_records,
             count(*) FILTER (record <> '' AND NOT {WELL_FORMED_RECORD}) AS malformed_records,
             list(line_no || ':' || record ORDER BY line_no) AS content
      FROM landing_records GROUP BY ALL)
"""

LANDING_DELAYS = f"""
WITH landings AS (
    SELECT o_orderkey, min(landed_at)::DATE AS first_day, count(DISTINCT landed_at) AS times
    FROM raw_orders GROUP BY ALL)
SELECT strftime(o_orderdate, '%Y-%m') AS o_month, count(*) AS orders_count,
       count(*) FILTER (first_day - o_orderdate > 7) AS late_orders, count(*) FILTER (times > 1) AS resent_orders,
       max(first_day - o_orderdate)::INT AS max_delay_days, max(landed_at) AS last_landed_at
FROM {CURRENT_ORDERS} JOIN landings USING (o_orderkey)
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
"""

_GEOGRAPHY_MATCH_COUNT = "SELECT count(*) FROM raw_nation JOIN raw_region ON n_regionkey = r_regionkey WHERE n_nationkey ="
ROW_RECONCILIATION = "UNION ALL".join(
    f"""
SELECT '{report}' AS table_name, count(*) AS source_rows, count(*) FILTER (weight = 0) AS dropped_rows,
       count(*) FILTER (weight > 1) AS multiplied_rows, coalesce(sum(weight), 0)::BIGINT AS counted_rows
FROM (SELECT {fanout} AS weight FROM {table})
"""
    for report, table, fanout in (
        ("customers", "raw_customer", f"({_GEOGRAPHY_MATCH_COUNT} c_nationkey)"),
        ("suppliers", "raw_supplier", f"({_GEOGRAPHY_MATCH_COUNT} s_nationkey)"),
        (
            "orders",
            "raw_orders",
            "greatest((SELECT count(*) FROM raw_customer WHERE c_custkey = o_custkey), 1)",
        ),
        ("lineitems", "raw_lineitem", "1"),
        (
            "part",
            "raw_partsupp",
            """(SELECT count(*) FROM raw_part WHERE p_partkey = ps_partkey) * (SELECT count(*)
                FROM raw_supplier JOIN raw_nation ON s_nationkey = n_nationkey WHERE s_suppkey = ps_suppkey)""",
        ),
    )
)

ORDERS_WITHOUT_NATION = """
SELECT o_custkey,
       CASE WHEN o_custkey IS NULL THEN 'no_customer_key' WHEN c_custkey IS NULL THEN 'unknown_customer'
            WHEN c_nationkey IS NULL THEN 'no_nation_key' ELSE 'unknown_nation' END AS reason,
       count(*) AS orders_count, sum(o_totalprice) AS sum_order_price
FROM raw_orders LEFT JOIN raw_customer ON o_custkey = c_custkey LEFT JOIN raw_nation ON c_nationkey = n_nationkey
WHERE n_nationkey IS NULL
GROUP BY ALL
"""

CLEANING_IMPACT = f"""
WITH reported AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS o_month, count(*) AS raw_count, sum(o_totalprice) AS raw_value
    FROM raw_orders LEFT JOIN raw_customer ON o_custkey = c_custkey GROUP BY ALL),
cleaned AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS clean_month, count(*) AS kept, sum(o_totalprice) AS clean_value
    FROM {CURRENT_ORDERS} GROUP BY ALL)
SELECT reported.*, coalesce(kept, 0) AS clean_count, clean_value
FROM reported LEFT JOIN cleaned ON o_month IS NOT DISTINCT FROM clean_month
"""

ORDER_TOTAL_VERDICTS = f"""
WITH lines AS (
    SELECT l_orderkey, count(*) AS line_rows,
           sum(l_extendedprice * (1 - coalesce(l_discount, 0)) * (1 + coalesce(l_tax, 0))) AS line_total
    FROM {CURRENT_LINES} GROUP BY ALL)
SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_totalprice, coalesce(line_rows, 0) AS line_count, line_total,
       CASE WHEN o_orderkey IS NULL THEN 'no_order' WHEN l_orderkey IS NULL THEN 'no_lines'
            WHEN o_totalprice IS NULL OR line_total IS NULL THEN 'no_price'
            WHEN abs(o_totalprice - line_total) > 1 THEN 'mismatch' ELSE 'ok' END AS verdict
FROM {CURRENT_ORDERS} FULL JOIN lines ON o_orderkey = l_orderkey
"""

_PASSES = range(1, 11)
_CLIPPING_PASSES = ",".join(f"""
pass_{pass_no} AS MATERIALIZED (
    SELECT o_orderkey, o_orderpriority, o_totalprice, {pass_no} AS removed_in_round,
           avg(o_totalprice) OVER peers AS group_mean, stddev_pop(o_totalprice) OVER peers AS group_stddev,
           min(o_totalprice) OVER peers < max(o_totalprice) OVER peers
           AND abs(o_totalprice - avg(o_totalprice) OVER peers) > 5 * stddev_pop(o_totalprice) OVER peers AS removed
    FROM (SELECT * FROM pass_{pass_no - 1} WHERE NOT removed)
    WINDOW peers AS (PARTITION BY o_orderpriority))""" for pass_no in _PASSES)
PRICE_OUTLIERS = f"""
WITH pass_0 AS (SELECT *, false AS removed FROM {CURRENT_ORDERS} WHERE o_totalprice IS NOT NULL), {_CLIPPING_PASSES}
SELECT * EXCLUDE (removed) FROM ({" UNION ALL ".join(f"FROM pass_{pass_no}" for pass_no in _PASSES)}) WHERE removed
"""

_LANDINGS = " UNION ALL ".join(
    f"SELECT '{table.raw_name}' AS table_name, date_trunc('week', landed_at)::DATE AS week_start FROM {table.raw_name}"
    for table in INCREMENTAL_TABLES
)
WEEKLY_VOLUMES = f"""
WITH counts AS (SELECT table_name, week_start, count(*) AS landed FROM ({_LANDINGS}) GROUP BY ALL),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(week_start), (SELECT max(week_start) FROM counts), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM counts GROUP BY 1),
compared AS (
    SELECT table_name, week_start, coalesce(landed, 0) AS row_count,
           if(count(*) OVER baseline = 8, avg(coalesce(landed, 0)) OVER baseline, NULL) AS usual_rows
    FROM calendar LEFT JOIN counts USING (table_name, week_start)
    WINDOW baseline AS (PARTITION BY table_name ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN usual_rows IS NULL THEN 'warming_up' WHEN row_count = 0 AND usual_rows > 0 THEN 'silent'
               WHEN row_count * 3 < usual_rows THEN 'low' WHEN row_count > usual_rows * 1.75 THEN 'high'
               ELSE 'usual' END AS verdict
FROM compared
UNION ALL
SELECT table_name, (SELECT max(week_start) FROM counts), 0, NULL, 'silent'
FROM (SELECT unnest({[table.raw_name for table in INCREMENTAL_TABLES]}) AS table_name) ANTI JOIN counts USING (table_name)
"""
