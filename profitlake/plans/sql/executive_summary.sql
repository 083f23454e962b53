-- Period-to-date sales as of today; periods have no upper bound.
WITH wh AS (
    SELECT f.sales_amount, d.full_date
    FROM fact_sales_profitability f
    JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d ON d.date_key = f.date_key
)
SELECT
    SUM(CASE WHEN full_date = current_date THEN sales_amount END) AS sales_today,
    SUM(CASE WHEN full_date >= date_trunc('week', current_date) THEN sales_amount END) AS sales_wtd,
    SUM(CASE WHEN full_date >= date_trunc('month', current_date) THEN sales_amount END) AS sales_mtd,
    SUM(CASE WHEN full_date >= date_trunc('year', current_date) THEN sales_amount END) AS sales_ytd
FROM wh
