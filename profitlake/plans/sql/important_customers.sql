-- Customers whose sales since 90 days before today reach 3000.
SELECT f.customer_id
FROM fact_sales_profitability f
JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d ON d.date_key = f.date_key
WHERE d.full_date >= current_date - INTERVAL 90 DAY
GROUP BY f.customer_id
HAVING SUM(f.sales_amount) >= 3000
