"""DuckDB reference queries for the expected results of the analyses."""

from quaymart.plans.marts import expected_sql as marts
from quaymart.sources import expected_sql as lake

ORDERS_ROLLUP = f"""
SELECT ['year_nation', 'year', 'nation', 'total'][grouping(o_year, nation) + 1] AS rollup_level, o_year,
       nation AS n_name, sum(orders_count)::BIGINT AS orders_count, sum(f_order_status)::BIGINT AS f_order_status,
       sum(sum_order_price) AS sum_order_price, min(min_order_price) AS min_order_price,
       max(max_order_price) AS max_order_price
FROM (SELECT *, left(o_month, 4) AS o_year, n_name AS nation FROM ({marts.ORDERS_REPORT}))
GROUP BY CUBE (o_year, nation)
HAVING count(*) > 0
"""

REVENUE_TREND = f"""
WITH months AS (
    SELECT n_name, o_month, (o_month || '-01')::DATE AS first_day, sum(sum_order_price) AS revenue
    FROM ({marts.ORDERS_REPORT}) WHERE o_month IS NOT NULL GROUP BY ALL)
SELECT m.n_name AS n_name, m.o_month AS o_month, any_value(m.revenue) AS revenue,
       sum(e.revenue) FILTER (e.first_day = m.first_day - INTERVAL 1 MONTH) AS previous_month_revenue,
       sum(e.revenue) FILTER (e.first_day = m.first_day - INTERVAL 1 YEAR) AS previous_year_revenue,
       sum(e.revenue) FILTER (year(e.first_day) = year(m.first_day)) AS year_to_date
FROM months AS m JOIN months AS e ON e.n_name IS NOT DISTINCT FROM m.n_name AND e.first_day <= m.first_day
GROUP BY 1, 2
"""

NATION_SCORECARD = f"""
SELECT nation AS n_name,
       (SELECT coalesce(sum(unique_customers_count), 0)::BIGINT FROM ({marts.CUSTOMERS_REPORT}) WHERE n_name = nation)
           AS customers_count,
       (SELECT coalesce(sum(unique_supplers_count), 0)::BIGINT FROM ({marts.SUPPLIERS_REPORT}) WHERE n_name = nation)
           AS suppliers_count,
       (SELECT coalesce(sum(orders_count), 0)::BIGINT FROM ({marts.ORDERS_REPORT}) WHERE n_name = nation)
           AS orders_count,
       (SELECT sum(sum_order_price) FROM ({marts.ORDERS_REPORT}) WHERE n_name = nation) AS sum_order_price,
       (SELECT coalesce(sum(parts_count), 0)::BIGINT FROM ({marts.PARTS_REPORT}) WHERE n_name = nation) AS offers_count
FROM (SELECT DISTINCT n_name AS nation FROM raw_nation)
"""

TOP_ORDERS = f"""
SELECT n_name,
       (row_number() OVER (PARTITION BY n_name ORDER BY round(sum_extendprice, 2) DESC, o_orderkey))::INT AS order_rank,
       o_orderkey AS l_orderkey, o_custkey, "count" AS line_count, sum_extendprice
FROM ({marts.LINEITEMS_REPORT}) AS report JOIN {lake.CURRENT_ORDERS} ON report.l_orderkey = o_orderkey
JOIN {lake.CURRENT_CUSTOMERS} ON o_custkey = c_custkey JOIN raw_nation ON c_nationkey = n_nationkey
WHERE sum_extendprice IS NOT NULL
QUALIFY order_rank <= 10
"""

TRADE_FLOWS = f"""
SELECT seller.n_name AS supplier_nation, buyer.n_name AS customer_nation, year(o_orderdate)::INT AS order_year,
       count(*) AS line_count, count(DISTINCT l_orderkey) AS orders_count, sum(l_extendedprice) AS sum_extendprice
FROM {lake.CURRENT_LINES}
LEFT JOIN {lake.CURRENT_ORDERS} ON l_orderkey = o_orderkey
LEFT JOIN {lake.CURRENT_CUSTOMERS} ON o_custkey = c_custkey
LEFT JOIN raw_nation AS buyer ON c_nationkey = buyer.n_nationkey
LEFT JOIN {lake.CURRENT_SUPPLIERS} ON l_suppkey = s_suppkey
LEFT JOIN raw_nation AS seller ON s_nationkey = seller.n_nationkey
GROUP BY ALL
"""

FULFILMENT = f"""
SELECT strftime(o_orderdate, '%Y-%m') AS o_month, o_orderpriority, count(*) AS orders_count,
       count(l_orderkey) AS orders_with_lines, coalesce(sum("count"), 0)::BIGINT AS line_count,
       coalesce(sum(r_return_flags), 0)::BIGINT AS returned_lines, avg(delivery_days) AS avg_delivery_days
FROM {lake.CURRENT_ORDERS} LEFT JOIN ({marts.LINEITEMS_REPORT}) ON o_orderkey = l_orderkey
GROUP BY ALL
"""

CUSTOMER_ORDERS = f"""
SELECT c_custkey, r_name, n_name, c_mktsegment, count(o_orderkey) AS orders_count,
       count(*) FILTER (o_orderstatus IN ('O', 'P')) AS open_orders, sum(o_totalprice) AS sum_order_price,
       min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date
FROM {lake.CURRENT_CUSTOMERS} LEFT JOIN {lake.CURRENT_ORDERS} ON c_custkey = o_custkey
LEFT JOIN raw_nation ON c_nationkey = n_nationkey LEFT JOIN raw_region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

ORDER_BACKLOG = f"""
SELECT o_orderpriority,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' ELSE '366+' END
           AS age_band,
       count(DISTINCT o_orderkey) AS orders_count, count(l_orderkey) AS open_lines, sum(l_extendedprice) AS open_value
FROM (SELECT *, DATE '2025-01-01' - o_orderdate AS age FROM {lake.CURRENT_ORDERS})
LEFT JOIN {lake.CURRENT_LINES} ON o_orderkey = l_orderkey AND l_linestatus = 'O'
WHERE o_orderstatus IN ('O', 'P') AND age >= 0
GROUP BY ALL
"""

PART_TYPE_RETURNS = f"""
SELECT p_type, p_container, count(*) AS line_count, count(*) FILTER (l_returnflag = 'A') AS accepted_lines,
       count(*) FILTER (l_returnflag = 'R') AS returned_lines,
       sum(l_extendedprice) FILTER (l_returnflag = 'R') AS returned_value,
       returned_lines / nullif(accepted_lines + returned_lines, 0) AS return_rate
FROM {lake.CURRENT_LINES} LEFT JOIN {lake.CURRENT_PARTS} ON l_partkey = p_partkey
GROUP BY 1, 2
"""

CHEAPEST_NATIONS = f"""
SELECT p_type AS p_type, p_container AS p_container, first(nation ORDER BY cost, nation) AS n_name,
       min(cost) AS min_supplycost, list(cost ORDER BY cost)[2] AS next_supplycost, count(*) AS nation_count
FROM (SELECT p_type, p_container, n_name AS nation, min_supplycost AS cost FROM ({marts.PARTS_REPORT}))
WHERE cost IS NOT NULL
GROUP BY 1, 2
"""

SUPPLIER_DELIVERIES = f"""
SELECT l_suppkey, n_name, count(*) AS line_count, sum(l_extendedprice) AS sum_extendprice,
       avg(l_receiptdate - l_shipdate) AS delivery_days, count(*) FILTER (l_receiptdate > l_commitdate) AS late_lines,
       count(*) FILTER (l_returnflag = 'R') AS returned_lines
FROM {lake.CURRENT_LINES} LEFT JOIN {lake.CURRENT_SUPPLIERS} ON l_suppkey = s_suppkey
LEFT JOIN raw_nation ON s_nationkey = n_nationkey
WHERE l_suppkey IS NOT NULL
GROUP BY ALL
"""

PART_SOURCING = f"""
WITH offers AS (
    SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, n_nationkey
    FROM {lake.CURRENT_OFFERS} JOIN {lake.CURRENT_SUPPLIERS} ON ps_suppkey = s_suppkey
    JOIN raw_nation ON s_nationkey = n_nationkey)
SELECT p_partkey, p_retailprice, count(ps_suppkey) AS supplier_count, count(DISTINCT n_nationkey) AS nation_count,
       sum(ps_availqty)::BIGINT AS total_availqty, min(ps_supplycost) AS min_supplycost,
       first(ps_suppkey ORDER BY ps_supplycost, ps_suppkey) FILTER (ps_supplycost IS NOT NULL) AS cheapest_suppkey
FROM {lake.CURRENT_PARTS} LEFT JOIN offers ON p_partkey = ps_partkey
GROUP BY 1, 2
"""

SUPPLY_MARGINS = f"""
SELECT n_name, year(l_shipdate)::INT AS ship_year, count(*) AS line_count,
       sum(l_extendedprice * (1 - coalesce(l_discount, 0))) AS revenue, sum(l_quantity * ps_supplycost) AS supply_cost,
       revenue - supply_cost AS margin
FROM {lake.CURRENT_LINES} JOIN {lake.CURRENT_OFFERS} ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
JOIN {lake.CURRENT_SUPPLIERS} ON l_suppkey = s_suppkey JOIN raw_nation ON s_nationkey = n_nationkey
WHERE l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND ps_supplycost IS NOT NULL
GROUP BY 1, 2
"""

SUPPLIER_POOLS = """
WITH RECURSIVE offers AS (
    SELECT DISTINCT ps_partkey, ps_suppkey FROM raw_partsupp WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL),
links AS (
    SELECT DISTINCT a.ps_suppkey AS here, b.ps_suppkey AS there FROM offers AS a JOIN offers AS b USING (ps_partkey)),
reached AS (
    SELECT here, there FROM links
    UNION SELECT reached.here, links.there FROM reached JOIN links ON reached.there = links.here),
members AS (SELECT here AS ps_suppkey, min(there) AS pool_id FROM reached GROUP BY 1),
pools AS (
    SELECT pool_id, count(DISTINCT ps_suppkey) AS pool_suppliers, count(DISTINCT ps_partkey) AS pool_parts
    FROM members JOIN offers USING (ps_suppkey) GROUP BY 1)
SELECT ps_suppkey, pool_id, pool_suppliers, pool_parts FROM members JOIN pools USING (pool_id)
"""

RESTATED_ORDERS = f"""
WITH versions AS (
    SELECT *, min(landed_at::DATE) OVER (PARTITION BY c_custkey) AS first_day FROM raw_customer),
matched AS (
    SELECT o_custkey, o_orderdate, o_totalprice, c_nationkey AS nation_then, c_mktsegment AS segment_then
    FROM {lake.CURRENT_ORDERS}
    LEFT JOIN versions ON o_custkey = c_custkey AND versions.landed_at::DATE <= greatest(o_orderdate, first_day)
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY versions.landed_at DESC) = 1)
SELECT strftime(o_orderdate, '%Y-%m') AS o_month, n_name, segment_then AS c_mktsegment, count(*) AS orders_count,
       sum(o_totalprice) AS sum_order_price,
       count(*) FILTER (nation_then IS DISTINCT FROM today.c_nationkey
                        OR segment_then IS DISTINCT FROM today.c_mktsegment) AS moved_orders
FROM matched LEFT JOIN {lake.CURRENT_CUSTOMERS} AS today ON o_custkey = c_custkey
LEFT JOIN raw_nation ON nation_then = n_nationkey
GROUP BY 1, 2, 3
"""

CUSTOMER_VALUE_CLASSES = f"""
WITH spending AS (
    SELECT c_custkey AS o_custkey, count(o_orderkey) AS orders_count,
           coalesce(sum(o_totalprice::DECIMAL(30, 2)), 0) AS spent
    FROM {lake.CURRENT_CUSTOMERS} LEFT JOIN {lake.CURRENT_ORDERS} ON o_custkey = c_custkey GROUP BY c_custkey),
ranked AS (
    SELECT *, row_number() OVER best AS spending_rank, sum(greatest(spent, 0)) OVER best AS so_far,
           nullif(sum(greatest(spent, 0)) OVER (), 0) AS overall
    FROM spending WINDOW best AS (ORDER BY spent DESC, o_custkey))
SELECT o_custkey, spending_rank, orders_count, spent::DOUBLE AS sum_order_price,
       so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - spent) * 100 < overall * 80 THEN 'A' WHEN (so_far - spent) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS value_class
FROM ranked
"""

CUSTOMER_COHORTS = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey)) AS cohort
    FROM {lake.CURRENT_ORDERS} WHERE o_custkey IS NOT NULL AND o_orderdate <> DATE '1970-01-01'),
sizes AS (SELECT cohort, count(DISTINCT o_custkey) AS customers FROM dated GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, o_orderdate)::INT AS months_later,
       count(DISTINCT o_custkey) AS active_customers, count(DISTINCT o_custkey) / any_value(customers) AS retention,
       count(*) AS orders_count, sum(o_totalprice) AS sum_order_price
FROM dated JOIN sizes USING (cohort)
GROUP BY 1, 2
"""

STOCK_COVER = f"""
WITH offers AS (
    SELECT ps_partkey, ps_suppkey, ps_availqty, sum(l_quantity) AS shipped_quantity
    FROM {lake.CURRENT_OFFERS}
    LEFT JOIN {lake.CURRENT_LINES} ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey AND l_quantity > 0
         AND l_shipdate BETWEEN DATE '2024-10-04' AND DATE '2025-01-01'
    GROUP BY ALL)
SELECT *, if(ps_availqty < 0, 0, ps_availqty) / shipped_quantity * 90 AS days_of_cover,
       CASE WHEN shipped_quantity IS NULL THEN 'idle' WHEN ps_availqty IS NULL THEN 'unknown_stock'
            WHEN ps_availqty <= 0 THEN 'out_of_stock' WHEN days_of_cover < 30 THEN 'short' ELSE 'covered' END AS verdict
FROM offers
"""

GOODS_IN_TRANSIT = f"""
WITH journeys AS (
    SELECT l_shipmode, l_shipdate AS shipped, l_receiptdate AS received, count(*) AS lines,
           sum(l_extendedprice) AS worth
    FROM {lake.CURRENT_LINES}
    WHERE l_receiptdate >= l_shipdate OR l_shipdate IS NOT NULL AND l_receiptdate IS NULL AND l_linestatus = 'O'
    GROUP BY ALL),
days AS (
    SELECT l_shipmode AS ship_mode, unnest(generate_series(
        min(shipped), (SELECT max(greatest(shipped, received)) FROM journeys), INTERVAL 1 DAY))::DATE AS transit_day
    FROM journeys GROUP BY 1),
seen AS (
    SELECT *, received IS NOT DISTINCT FROM transit_day AS arrived
    FROM days LEFT JOIN journeys ON l_shipmode IS NOT DISTINCT FROM ship_mode
         AND transit_day BETWEEN shipped AND coalesce(received, transit_day))
SELECT ship_mode AS l_shipmode, transit_day,
       coalesce(sum(lines) FILTER (shipped = transit_day), 0)::BIGINT AS shipped_lines,
       coalesce(sum(lines) FILTER (arrived), 0)::BIGINT AS received_lines,
       coalesce(sum(lines) FILTER (NOT arrived), 0)::BIGINT AS lines_in_transit,
       coalesce(sum(worth) FILTER (NOT arrived), 0) AS value_in_transit
FROM seen
GROUP BY ALL
"""
