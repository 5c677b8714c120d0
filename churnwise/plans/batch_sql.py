"""Reference SQL for the batch jobs, written independently in DuckDB's dialect.

Each constant computes, over the raw tables registered as views under their own
names (``invoice_lines`` ...), what the job of the same name in ``batch.py``
returns. The test suite runs both and compares the results; the SQL is a
specification, not part of any job.
"""

from __future__ import annotations

SALES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price AS DECIMAL(18,3)) AS revenue
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
"""

CLEAN_TRANSACTIONS_SQL = SALES_SQL

RETURN_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(CAST(ABS(quantity) AS DECIMAL(18,0)) * unit_price AS DECIMAL(18,3)) AS return_value
FROM invoice_lines
WHERE quantity < 0 AND customer_id IS NOT NULL
"""

BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT invoice_no, stock_code FROM ({SALES_SQL})),
held AS (SELECT stock_code, COUNT(*) AS n FROM items GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code, b.stock_code AS companion, COUNT(*) AS baskets
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY baskets DESC, companion) AS INTEGER) AS rank FROM pairs
)
SELECT r.stock_code, r.rank, r.companion, r.baskets, r.baskets / p.n AS share,
       (r.baskets / p.n) / (c.n / (SELECT COUNT(DISTINCT invoice_no) FROM items)) AS lift
FROM ranked r JOIN held p ON p.stock_code = r.stock_code JOIN held c ON c.stock_code = r.companion
WHERE r.rank <= 5
"""

RETENTION_OFFERS_SQL = f"""
WITH items AS (SELECT DISTINCT customer_id, stock_code FROM ({SALES_SQL})),
candidates AS (
  SELECT i.customer_id, b.companion AS stock_code, COUNT(*) AS matches, CAST(SUM(b.baskets) AS BIGINT) AS baskets
  FROM items i JOIN ({BOUGHT_TOGETHER_SQL}) b ON b.stock_code = i.stock_code
  WHERE b.companion SIMILAR TO '[0-9].*'
    AND NOT EXISTS (SELECT 1 FROM items o WHERE o.customer_id = i.customer_id AND o.stock_code = b.companion)
  GROUP BY ALL
)
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY matches DESC, baskets DESC, stock_code) AS INTEGER) AS rank,
       stock_code, matches, baskets
FROM candidates QUALIFY rank <= 3
"""

MATCHED_RETURNS_SQL = f"""
SELECT r.invoice_no, r.customer_id, r.stock_code, r.quantity, r.invoice_date, r.return_value,
       s.invoice_no AS purchase_invoice_no, s.invoice_date AS purchase_date,
       CAST(FLOOR(EPOCH(r.invoice_date - s.invoice_date) / 86400) AS BIGINT) AS days_to_return
FROM ({RETURN_LINES_SQL}) r
ASOF LEFT JOIN (SELECT customer_id, stock_code, invoice_date, MIN(invoice_no) AS invoice_no
                FROM ({SALES_SQL}) GROUP BY ALL) s
  ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.invoice_date >= s.invoice_date
"""


def _return_rates_sql(until: str | None) -> str:
    window = f"AND invoice_date <= TIMESTAMP '{until}'" if until else ""
    return f"""
SELECT s.customer_id,
       CAST(s.units_sold AS BIGINT) AS units_sold,
       CAST(COALESCE(r.units_returned, 0) AS BIGINT) AS units_returned,
       CAST(COALESCE(r.units_returned, 0) AS DOUBLE) / CAST(s.units_sold + COALESCE(r.units_returned, 0) AS DOUBLE)
           AS return_rate
FROM (SELECT customer_id, SUM(quantity) AS units_sold FROM invoice_lines
      WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL {window} GROUP BY customer_id) s
LEFT JOIN (SELECT customer_id, ABS(SUM(quantity)) AS units_returned FROM invoice_lines
           WHERE quantity < 0 AND customer_id IS NOT NULL {window} GROUP BY customer_id) r
  ON s.customer_id = r.customer_id
"""


RETURN_RATES_SQL = _return_rates_sql(None)
RETURN_RATES_UNTIL_CUTOFF_SQL = _return_rates_sql("2011-09-30 00:00:00")


def customer_features_sql(lines: str = "invoice_lines", leak_free: bool = False) -> str:
    """Labelled customer features over the line table named ``lines``."""
    rates = _return_rates_sql("2011-09-30 00:00:00" if leak_free else None).replace("invoice_lines", lines)
    return f"""
WITH sales AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price AS DECIMAL(18,3)) AS revenue
    FROM {lines} WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
), hist AS (
    SELECT * FROM sales WHERE invoice_date <= TIMESTAMP '2011-09-30 00:00:00'
), agg AS (
    SELECT customer_id, MAX(invoice_date) AS last_ts, MIN(invoice_date) AS first_ts,
           COUNT(DISTINCT invoice_no) AS frequency, SUM(revenue) AS monetary, COUNT(*) AS n_lines,
           COUNT(DISTINCT stock_code) AS unique_products, SUM(quantity) AS total_items
    FROM hist GROUP BY customer_id
), country_lines AS (
    SELECT customer_id, country, COUNT(*) AS n FROM hist GROUP BY customer_id, country
), modal AS (
    SELECT customer_id, country FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC) AS rn
        FROM country_lines) WHERE rn = 1
), rates AS ({rates}
), active AS (
    SELECT DISTINCT customer_id FROM sales
    WHERE invoice_date BETWEEN TIMESTAMP '2011-10-01 00:00:00' AND TIMESTAMP '2011-12-31 00:00:00'
), f AS (
    SELECT a.customer_id,
           CAST(FLOOR((epoch_us(TIMESTAMP '2011-09-30 00:00:00') - epoch_us(a.last_ts)) / 86400000000) AS BIGINT)
               AS recency,
           CAST(a.frequency AS BIGINT) AS frequency,
           CAST(a.monetary AS DECIMAL(18,3)) AS monetary,
           CAST(a.monetary AS DOUBLE) / a.n_lines AS avg_order_value,
           CAST(a.unique_products AS BIGINT) AS unique_products,
           CAST(a.total_items AS BIGINT) AS total_items,
           CAST(FLOOR((epoch_us(a.last_ts) - epoch_us(a.first_ts)) / 86400000000) AS BIGINT) AS tenure,
           m.country,
           CAST(month(a.last_ts) AS INTEGER) AS last_purchase_month,
           CAST(FLOOR((month(a.last_ts) % 12) / 3) AS INTEGER) AS season,
           COALESCE(r.return_rate, 0.0) AS return_rate,
           CAST(CASE WHEN act.customer_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churned
    FROM agg a
    JOIN modal m ON a.customer_id = m.customer_id
    LEFT JOIN rates r ON a.customer_id = r.customer_id
    LEFT JOIN active act ON a.customer_id = act.customer_id
), top_countries AS (
    SELECT country FROM f GROUP BY country ORDER BY COUNT(*) DESC, country ASC LIMIT 5
)
SELECT customer_id, recency, frequency, monetary, avg_order_value, unique_products, total_items, tenure,
       country, last_purchase_month, season, return_rate,
       CASE WHEN country IN (SELECT country FROM top_countries) THEN country ELSE 'Other' END AS country_group,
       churned
FROM f
"""


CUSTOMER_FEATURES_SQL = customer_features_sql()
CUSTOMER_FEATURES_LEAK_FREE_SQL = customer_features_sql(leak_free=True)

CLASS_BALANCE_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL})
SELECT COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE churned = 1) AS churned,
       COUNT(*) FILTER (WHERE churned = 0) AS active,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE churned = 1) AS DOUBLE) / COUNT(*) END AS churn_rate
FROM features
"""

TOP_COUNTRIES_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, country ASC) AS INTEGER) AS rank,
       country, COUNT(*) AS customers
FROM features GROUP BY country ORDER BY COUNT(*) DESC, country ASC LIMIT 5
"""

STAGED_TRANSACTIONS_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date,
       CAST(ROUND(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
       customer_id, country,
       CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price AS DECIMAL(18,3)) AS revenue
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
"""


def customer_segments_sql(as_of: str = "2011-12-10", known_by: str | None = None) -> str:
    """The RFM segment mart as of a date, optionally from lines dated up to ``known_by`` only."""
    known = f"WHERE CAST(invoice_date AS DATE) <= DATE '{known_by}'" if known_by else ""
    return f"""
WITH staged AS (SELECT * FROM ({STAGED_TRANSACTIONS_SQL}) {known}
), base AS (
    SELECT customer_id, MAX(invoice_date) AS last_purchase_date, COUNT(DISTINCT invoice_no) AS frequency,
           SUM(revenue) AS monetary, COUNT(*) AS n_lines, COUNT(DISTINCT stock_code) AS unique_products
    FROM staged GROUP BY customer_id
), rfm AS (
    SELECT customer_id, last_purchase_date, CAST(frequency AS BIGINT) AS frequency,
           CAST(monetary AS DECIMAL(18,3)) AS monetary, CAST(monetary AS DOUBLE) / n_lines AS avg_order_value,
           CAST(unique_products AS BIGINT) AS unique_products,
           CAST(DATE '{as_of}' - CAST(last_purchase_date AS DATE) AS INTEGER) AS recency_days
    FROM base
), scored AS (
    SELECT *,
           CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id ASC) AS INTEGER) AS r_score,
           CAST(NTILE(5) OVER (ORDER BY frequency ASC, customer_id ASC) AS INTEGER) AS f_score,
           CAST(NTILE(5) OVER (ORDER BY monetary ASC, customer_id ASC) AS INTEGER) AS m_score
    FROM rfm
)
SELECT customer_id, last_purchase_date, frequency, monetary, avg_order_value, unique_products, recency_days,
       r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS DOUBLE) / 15 AS combined_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champion'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customer'
            WHEN r_score >= 4 THEN 'New Customer'
            WHEN r_score = 3 AND f_score >= 3 THEN 'Potential Loyalist'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            ELSE 'Lost Customer' END AS segment_label
FROM scored
"""


CUSTOMER_SEGMENTS_SQL = customer_segments_sql()

SEGMENT_MIGRATION_SQL = f"""
WITH before AS ({customer_segments_sql("2011-09-30", "2011-09-30")}),
after AS ({customer_segments_sql("2011-12-10", "2011-12-10")})
SELECT COALESCE(b.segment_label, 'Not yet a customer') AS from_segment, a.segment_label AS to_segment,
       COUNT(*) AS customers
FROM after a LEFT JOIN before b ON a.customer_id = b.customer_id
GROUP BY 1, 2
"""

REVENUE_AT_RISK_MART_SQL = f"""
WITH segments AS ({CUSTOMER_SEGMENTS_SQL}), features AS ({CUSTOMER_FEATURES_SQL})
SELECT s.customer_id, s.segment_label, s.monetary, s.recency_days, s.frequency,
       f.return_rate, f.churned,
       CAST(ROUND(s.monetary * 0.35, 2) AS DECIMAL(18,2)) AS estimated_revenue_at_risk
FROM segments s LEFT JOIN features f ON s.customer_id = f.customer_id
"""

TOP_FLAT_RISK_BY_SEGMENT_SQL = f"""
WITH mart AS ({REVENUE_AT_RISK_MART_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY estimated_revenue_at_risk DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, segment_label, monetary, estimated_revenue_at_risk
FROM mart ORDER BY estimated_revenue_at_risk DESC, customer_id ASC LIMIT 20
"""

MART_SEGMENT_CHURN_SQL = f"""
WITH mart AS ({REVENUE_AT_RISK_MART_SQL})
SELECT segment_label, COUNT(*) AS customers, COUNT(churned) AS labelled,
       COUNT(*) FILTER (WHERE churned = 1) AS churned,
       CASE WHEN COUNT(churned) > 0 THEN CAST(COUNT(*) FILTER (WHERE churned = 1) AS DOUBLE) / COUNT(churned) END
           AS churn_rate,
       CAST(SUM(estimated_revenue_at_risk) AS DECIMAL(28,2)) AS revenue_at_risk
FROM mart GROUP BY segment_label
"""

WAREHOUSE_DATA_TESTS_SQL = f"""
WITH staged AS ({STAGED_TRANSACTIONS_SQL}), segments AS ({CUSTOMER_SEGMENTS_SQL}),
     mart AS ({REVENUE_AT_RISK_MART_SQL}),
checks AS (
    SELECT 'staging_invoice_no_not_null' AS check_name, COUNT(*) FILTER (WHERE invoice_no IS NULL) AS failures FROM staged
    UNION ALL SELECT 'staging_customer_id_not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM staged
    UNION ALL SELECT 'staging_quantity_not_null', COUNT(*) FILTER (WHERE quantity IS NULL) FROM staged
    UNION ALL SELECT 'staging_revenue_not_null', COUNT(*) FILTER (WHERE revenue IS NULL) FROM staged
    UNION ALL SELECT 'segments_customer_id_not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM segments
    UNION ALL SELECT 'segments_customer_id_unique', (SELECT COUNT(*) FROM (SELECT customer_id FROM segments
        WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'risk_customer_id_not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM mart
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
"""

DATA_PROFILE_SQL = """
SELECT column_name, data_type, null_count, (SELECT COUNT(*) FROM invoice_lines) AS row_count FROM (
    SELECT 'invoice_no' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE invoice_no IS NULL) AS null_count FROM invoice_lines
    UNION ALL SELECT 'stock_code', 'string', COUNT(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
    UNION ALL SELECT 'description', 'string', COUNT(*) FILTER (WHERE description IS NULL) FROM invoice_lines
    UNION ALL SELECT 'quantity', 'bigint', COUNT(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
    UNION ALL SELECT 'invoice_date', 'timestamp_ntz', COUNT(*) FILTER (WHERE invoice_date IS NULL) FROM invoice_lines
    UNION ALL SELECT 'unit_price', 'decimal(12,3)', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM invoice_lines
    UNION ALL SELECT 'customer_id', 'bigint', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
    UNION ALL SELECT 'country', 'string', COUNT(*) FILTER (WHERE country IS NULL) FROM invoice_lines
)
"""

PUBLISH_WAREHOUSE_SQL = f"""
SELECT 'raw_transactions' AS table_name, (SELECT COUNT(*) FROM ({SALES_SQL})) AS row_count
UNION ALL
SELECT 'customer_features', (SELECT COUNT(*) FROM ({CUSTOMER_FEATURES_SQL}))
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       strftime(date_trunc('month', invoice_date), '%Y-%m') AS month_label,
       CAST(SUM(revenue) AS DECIMAL(28,3)) AS revenue
FROM ({SALES_SQL}) GROUP BY 1, 2
"""

COHORT_COUNTS_SQL = f"""
WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM ({SALES_SQL})
), cohorts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY customer_id
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS age, COUNT(*) AS customers
FROM months m JOIN cohorts c ON m.customer_id = c.customer_id
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH counts AS ({COHORT_COUNTS_SQL})
SELECT cohort_month, age, customers,
       CAST(customers AS DOUBLE) / MAX(CASE WHEN age = 0 THEN customers END) OVER (PARTITION BY cohort_month)
           AS retention
FROM counts
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_month,
{",".join(f"       MAX(CASE WHEN age = {a} THEN retention END) AS age_{a}" + chr(10) for a in range(12))}
FROM r GROUP BY cohort_month
"""

BEHAVIOUR_SEGMENT_CASE = """
CASE WHEN recency <= 30 AND frequency >= 5 THEN 'Champion'
     WHEN recency <= 60 AND frequency >= 3 THEN 'Loyal'
     WHEN recency <= 30 AND frequency < 3 THEN 'New Customer'
     WHEN recency > 120 AND frequency >= 3 THEN 'At Risk'
     WHEN recency > 180 THEN 'Lost'
     ELSE 'Potential Loyalist' END
"""

BEHAVIOUR_SEGMENTS_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, recency, frequency, {BEHAVIOUR_SEGMENT_CASE} AS segment FROM features
"""

CHURN_BY_BEHAVIOUR_SEGMENT_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL}),
seg AS (SELECT {BEHAVIOUR_SEGMENT_CASE} AS segment, churned FROM features),
agg AS (SELECT segment, COUNT(*) AS customers, AVG(CAST(churned AS DOUBLE)) AS churn_rate FROM seg GROUP BY segment)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY churn_rate DESC, segment ASC) AS INTEGER) AS rank, segment, customers,
       churn_rate
FROM agg
"""

RETURN_VALUE_POINTS_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, return_rate, monetary, CASE WHEN churned = 1 THEN 'Churned' ELSE 'Active' END AS status
FROM features
"""

REPURCHASE_CURVES_SQL = f"""
WITH purchases AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM ({SALES_SQL})),
waits AS (
    SELECT LEAST(ROW_NUMBER() OVER w, 5) AS purchase_number, day, LEAD(day) OVER w AS next_day,
           (SELECT MAX(day) FROM purchases) AS last_day
    FROM purchases WINDOW w AS (PARTITION BY customer_id ORDER BY day)
),
lengths AS (SELECT purchase_number, COALESCE(next_day, last_day) - day AS days, next_day FROM waits),
ends AS (SELECT purchase_number, days, COUNT(*) AS returned FROM lengths WHERE next_day IS NOT NULL GROUP BY ALL),
risks AS (
    SELECT e.*, (SELECT COUNT(*) FROM lengths l WHERE l.purchase_number = e.purchase_number AND l.days >= e.days) AS at_risk
    FROM ends e
)
SELECT CAST(purchase_number AS INT) AS purchase_number, CAST(days AS INT) AS days, at_risk, returned,
       PRODUCT(1 - returned / at_risk) OVER (PARTITION BY purchase_number ORDER BY days) AS waiting_share
FROM risks
"""
