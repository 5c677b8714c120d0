"""Reference SQL (DuckDB) for the live-feed jobs: what each stream leaves behind once
it has consumed the whole feed, computed over the feed at rest."""

from __future__ import annotations

from churnwise.plans.batch_sql import CUSTOMER_FEATURES_SQL, SALES_SQL

CONTENT = "invoice_no, customer_id, stock_code, quantity, unit_price, revenue, country, invoice_date"

LIVE_INGEST_AUDIT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY inserted_at) AS batch_number, inserted_at, COUNT(*) AS rows,
       MIN(invoice_date) AS first_event, MAX(invoice_date) AS last_event
FROM live_lines GROUP BY inserted_at
"""

LIVE_LATE_LINES_SQL = f"""
SELECT {CONTENT}, inserted_at,
       CAST((epoch_us(inserted_at) - epoch_us(invoice_date)) // 60000000 AS BIGINT) AS delay_minutes
FROM live_lines
WHERE inserted_at > invoice_date + INTERVAL 1 HOUR
"""

LIVE_DEDUP_SQL = f"""
SELECT {CONTENT}, MIN(inserted_at) AS inserted_at FROM live_lines GROUP BY {CONTENT}
"""

LIVE_HOURLY_REVENUE_SQL = f"""
WITH distinct_lines AS (SELECT DISTINCT {CONTENT} FROM live_lines)
SELECT time_bucket(INTERVAL 1 HOUR, invoice_date) AS window_start,
       time_bucket(INTERVAL 1 HOUR, invoice_date) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS lines, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM distinct_lines GROUP BY 1, 2
"""

LIVE_CUSTOMER_UPSERT_SQL = f"""
WITH history AS (SELECT customer_id, invoice_no, invoice_date, revenue FROM ({SALES_SQL})),
fed AS (SELECT DISTINCT {CONTENT} FROM live_lines),
everything AS (
    SELECT * FROM history
    UNION ALL SELECT customer_id, invoice_no, invoice_date, CAST(revenue AS DECIMAL(18,3)) FROM fed
)
SELECT customer_id, MAX(invoice_date) AS last_purchase, COUNT(DISTINCT invoice_no) AS invoices,
       COUNT(*) AS lines, CAST(SUM(revenue) AS DECIMAL(28,3)) AS revenue
FROM everything GROUP BY customer_id
"""

LIVE_SESSIONS_SQL = f"""
WITH fed AS (SELECT DISTINCT {CONTENT} FROM live_lines),
marked AS (
    SELECT *, CASE WHEN invoice_date <= LAG(invoice_date) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM fed WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)
),
numbered AS (
    SELECT *, SUM(begins) OVER (PARTITION BY customer_id ORDER BY invoice_date ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked
)
SELECT customer_id, MIN(invoice_date) AS visit_start, MAX(invoice_date) AS visit_end,
       COUNT(DISTINCT invoice_no) AS invoices, COUNT(DISTINCT stock_code) AS products, COUNT(*) AS lines,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM numbered GROUP BY customer_id, visit
"""

ACTIVE_CUSTOMERS_SQL = f"""
WITH purchases AS (
    SELECT customer_id, CAST(invoice_date AS DATE) AS day FROM ({SALES_SQL})
    UNION SELECT customer_id, CAST(invoice_date AS DATE) FROM live_lines WHERE quantity > 0
)
SELECT d.day, COUNT(DISTINCT CASE WHEN p.day = d.day THEN p.customer_id END) AS active_1,
       COUNT(DISTINCT CASE WHEN p.day > d.day - 7 THEN p.customer_id END) AS active_7,
       COUNT(DISTINCT CASE WHEN p.day > d.day - 30 THEN p.customer_id END) AS active_30,
       COUNT(DISTINCT p.customer_id) AS active_90
FROM (SELECT DISTINCT day FROM purchases) d JOIN purchases p ON p.day <= d.day AND p.day > d.day - 90
GROUP BY d.day
"""

# Without the churn probability, which comes from a fitted model.
LIVE_WINBACKS_SQL = f"""
SELECT customer_id, MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase,
       COUNT(DISTINCT invoice_no) AS invoices, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT {CONTENT} FROM live_lines WHERE quantity > 0 AND invoice_date >= TIMESTAMP '2011-10-01')
WHERE customer_id IN (SELECT customer_id FROM ({CUSTOMER_FEATURES_SQL}) WHERE churned = 1)
GROUP BY customer_id
"""
