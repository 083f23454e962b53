-- The executive summary for each day from 2026-01-01 to 2026-11-30.
WITH days AS (
    SELECT CAST(d AS DATE) AS as_of
    FROM generate_series(DATE '2026-01-01', DATE '2026-11-30', INTERVAL 1 DAY) t(d)),
wh AS (
    SELECT f.sales_amount, d.full_date
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d ON d.date_key = f.date_key)
SELECT days.as_of,
       SUM(CASE WHEN wh.full_date = days.as_of THEN wh.sales_amount END) AS sales_today,
       SUM(CASE WHEN wh.full_date >= date_trunc('week', days.as_of) THEN wh.sales_amount END) AS sales_wtd,
       SUM(CASE WHEN wh.full_date >= date_trunc('month', days.as_of) THEN wh.sales_amount END) AS sales_mtd,
       SUM(CASE WHEN wh.full_date >= date_trunc('year', days.as_of) THEN wh.sales_amount END) AS sales_ytd
FROM days, wh
GROUP BY days.as_of
