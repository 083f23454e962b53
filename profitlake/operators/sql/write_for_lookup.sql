-- The fact with its invoice month key.
SELECT *, CAST(date_key // 100 AS INTEGER) AS month_key FROM fact_sales_profitability
