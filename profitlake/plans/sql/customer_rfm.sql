-- Recency, frequency and monetary value as of 2026-11-30.
SELECT f.customer_id, MAX(d.full_date) AS last_order_date,
       CAST(DATE '2026-11-30' - MAX(d.full_date) AS INTEGER) AS recency_days,
       COUNT(DISTINCT CASE WHEN d.full_date > DATE '2026-11-30' - INTERVAL 365 DAY THEN invoice_no END) AS frequency,
       SUM(CASE WHEN d.full_date > DATE '2026-11-30' - INTERVAL 365 DAY THEN sales_amount END) AS monetary
FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
WHERE d.full_date <= DATE '2026-11-30'
GROUP BY f.customer_id
