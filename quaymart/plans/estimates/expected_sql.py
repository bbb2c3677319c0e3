"""DuckDB reference queries for exact percentiles. The sketch-based median matches them below 5,000 values."""

from quaymart.sources.expected_sql import CURRENT_LINES


def _percentile(column: str, percent: int) -> str:
    return f"(list({column} ORDER BY {column} NULLS LAST))[(count({column}) * {percent} + 99) // 100]"


SHIP_MODE_PERCENTILES = f"""
SELECT l_shipmode, count(*) AS line_count, {_percentile("l_extendedprice", 50)} AS median_price,
       {_percentile("days_taken", 50)} AS median_days, {_percentile("days_taken", 95)} AS p95_days
FROM (SELECT *, (l_receiptdate - l_shipdate)::INT AS days_taken FROM {CURRENT_LINES})
GROUP BY 1
"""

BALANCE_MEDIANS = f"""
SELECT ['nation', 'region', 'total'][grouping(r_name) + grouping(n_name) + 1] AS rollup_level, r_name, n_name,
       count(*) AS balance_count, min(c_acctbal) AS min_acctbal, {_percentile("c_acctbal", 50)} AS median_acctbal,
       max(c_acctbal) AS max_acctbal
FROM raw_customer JOIN raw_nation ON c_nationkey = n_nationkey JOIN raw_region ON n_regionkey = r_regionkey
WHERE c_acctbal IS NOT NULL
GROUP BY ROLLUP (r_name, n_name)
HAVING count(*) > 0
"""
