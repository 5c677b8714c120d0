"""Reference SQL (DuckDB) for the modelling jobs whose results are fully determined."""

from __future__ import annotations

from churnwise.plans.batch_sql import CUSTOMER_FEATURES_SQL, SALES_SQL

FEATURE_MATRIX_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL}),
levels AS (SELECT list(DISTINCT country_group ORDER BY country_group) AS names FROM features)
SELECT customer_id,
       list_concat(
           [CAST(COALESCE(recency, 0) AS DOUBLE), CAST(COALESCE(frequency, 0) AS DOUBLE),
            CAST(COALESCE(monetary, 0) AS DOUBLE), COALESCE(avg_order_value, 0.0),
            CAST(COALESCE(unique_products, 0) AS DOUBLE), CAST(COALESCE(total_items, 0) AS DOUBLE),
            CAST(COALESCE(tenure, 0) AS DOUBLE), COALESCE(return_rate, 0.0), CAST(COALESCE(season, 0) AS DOUBLE)],
           list_transform(levels.names, lambda l: CASE WHEN country_group = l THEN 1.0 ELSE 0.0 END)
       ) AS features,
       CAST(churned AS DOUBLE) AS label
FROM features, levels
"""

# What current churn scores are based on; the scores themselves come from a fitted model.
CURRENT_CUSTOMERS_SQL = f"""
WITH sales AS (
    SELECT customer_id, invoice_no, invoice_date, quantity, CAST(revenue AS DECIMAL(18,3)) AS revenue FROM ({SALES_SQL})
    UNION ALL
    SELECT customer_id, invoice_no, invoice_date, quantity, CAST(revenue AS DECIMAL(18,3)) FROM (
        SELECT DISTINCT invoice_no, customer_id, stock_code, quantity, unit_price, revenue, country, invoice_date
        FROM live_lines WHERE quantity > 0
    )
),
returned AS (
    SELECT customer_id, ABS(SUM(quantity)) AS units FROM invoice_lines
    WHERE quantity < 0 AND invoice_date <= TIMESTAMP '2011-12-24' GROUP BY customer_id
)
SELECT s.customer_id,
       (epoch_us(TIMESTAMP '2011-12-24') - epoch_us(MAX(invoice_date))) // 86400000000 AS recency,
       COUNT(DISTINCT invoice_no) AS frequency, CAST(SUM(revenue) AS DECIMAL(18,3)) AS monetary,
       COALESCE(ANY_VALUE(r.units), 0) / (SUM(quantity) + COALESCE(ANY_VALUE(r.units), 0)) AS return_rate
FROM sales s LEFT JOIN returned r USING (customer_id)
WHERE invoice_date <= TIMESTAMP '2011-12-24' GROUP BY s.customer_id
"""
