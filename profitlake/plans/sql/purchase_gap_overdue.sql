-- Customer-item pairs idle for more than twice their mean reorder gap, as of 2026-11-30.
SELECT customer_id, item_id, purchase_days, last_date, mean_gap_days, days_since FROM (
    SELECT f.customer_id, f.item_id, COUNT(DISTINCT d.full_date) AS purchase_days,
           MAX(d.full_date) AS last_date,
           CAST(MAX(d.full_date) - MIN(d.full_date) AS DOUBLE) / (COUNT(DISTINCT d.full_date) - 1) AS mean_gap_days,
           CAST(DATE '2026-11-30' - MAX(d.full_date) AS INTEGER) AS days_since
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
    WHERE d.full_date <= DATE '2026-11-30'
    GROUP BY f.customer_id, f.item_id) t
WHERE purchase_days >= 3 AND days_since > 2 * mean_gap_days
