-- Per customer and purchase day: the day's sales and the trailing 90 calendar days' sales.
WITH daily AS (
    SELECT f.customer_id, d.full_date, SUM(sales_amount) AS sales_day
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key GROUP BY f.customer_id, d.full_date)
SELECT customer_id, full_date, sales_day,
       SUM(sales_day) OVER (PARTITION BY customer_id ORDER BY full_date
                            RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS sales_90d
FROM daily
