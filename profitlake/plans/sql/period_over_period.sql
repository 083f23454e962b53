-- Per customer: sales in 2026-10 against 2025-10.
SELECT customer_id, cur AS sales_current, pri AS sales_prior, cur - pri AS change FROM (
    SELECT f.customer_id,
           SUM(CASE WHEN d.full_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31' THEN sales_amount END) AS cur,
           SUM(CASE WHEN d.full_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31' THEN sales_amount END) AS pri
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
    WHERE d.full_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
       OR d.full_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
    GROUP BY f.customer_id) t
