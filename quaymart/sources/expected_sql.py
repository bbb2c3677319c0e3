"""The lake's date parsing, deduplication and record validation rules in DuckDB SQL.

Each job package has an `expected_sql` module that defines its expected results in simple SQL, over views named
after the lake's tables. Jobs never run these reference queries; the tests compare job output against them.
"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a date, yielding null if it is invalid."""
    pattern = (
        r"^[ \t\n\v\f\r]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T]\d.*)?)?)?[ \t\n\v\f\r]*$"
    )
    year, month, day_of_month = (
        f"nullif(regexp_extract({expr}, '{pattern}', {group}), '')"
        for group in (1, 2, 3)
    )
    iso_date = f"nullif({year}, '0000') || '-' || coalesce({month}, '1') || '-' || coalesce({day_of_month}, '1')"
    return f"try_cast({iso_date} AS DATE)"


def _current(table: str, *key_columns: str) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    is_latest = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY landed_at DESC) = 1"
    return f"(SELECT * FROM {table} WHERE {key_not_null} QUALIFY {is_latest})"


LINES_WITH_PARSED_DATES = f"""(
SELECT * REPLACE ({parse_date_sql("l_shipdate")} AS l_shipdate, {parse_date_sql("l_commitdate")} AS l_commitdate,
                  {parse_date_sql("l_receiptdate")} AS l_receiptdate)
FROM raw_lineitem)"""

CURRENT_CUSTOMERS = _current("raw_customer", "c_custkey")
CURRENT_SUPPLIERS = _current("raw_supplier", "s_suppkey")
CURRENT_PARTS = _current("raw_part", "p_partkey")
CURRENT_OFFERS = _current("raw_partsupp", "ps_partkey", "ps_suppkey")
CURRENT_ORDERS = _current("raw_orders", "o_orderkey")
CURRENT_LINES = _current(LINES_WITH_PARSED_DATES, "l_orderkey", "l_linenumber")

WELL_FORMED_RECORD = """coalesce(ends_with(record, '|')
    AND len(string_split(record, '|')) - 1 = CASE entity WHEN 'orders' THEN 9 WHEN 'lineitem' THEN 16 END, false)"""
