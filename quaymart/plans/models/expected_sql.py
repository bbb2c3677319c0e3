"""The order forecast in DuckDB SQL. The other models are evaluated by their accuracy on held-out line items."""

from quaymart.plans.marts.expected_sql import ORDERS_REPORT

ORDERS_FORECAST = f"""
WITH counts AS (
    SELECT n_name AS nation, date_diff('month', DATE '2021-01-01', (o_month || '-01')::DATE) AS x,
           sum(orders_count) AS y
    FROM ({ORDERS_REPORT}) WHERE n_name IS NOT NULL AND o_month BETWEEN '2021-01' AND '2024-12' GROUP BY 1, 2),
calendar AS (SELECT nation, unnest(range(48)) AS x FROM (SELECT DISTINCT nation FROM counts)),
trends AS (
    SELECT nation, sum(y)::BIGINT AS training_orders, regr_slope(coalesce(y, 0), x) AS slope,
           regr_intercept(coalesce(y, 0), x) AS intercept
    FROM calendar LEFT JOIN counts USING (nation, x) GROUP BY 1)
SELECT nation AS n_name, o_month, training_orders, intercept + slope * x AS forecast_orders
FROM trends, (VALUES ('2025-01', 48), ('2025-02', 49), ('2025-03', 50)) AS ahead(o_month, x)
"""
