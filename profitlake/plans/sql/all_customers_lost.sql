-- Customer names idle for more than 14 days, with lifetime sales.
SELECT c.customer_name,
       MAX(d.full_date) AS last_order_date,
       CAST(current_date - MAX(d.full_date) AS INTEGER) AS days_since_last_order,
       SUM(f.sales_amount) AS total_sales
FROM fact_sales_profitability f
JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d ON d.date_key = f.date_key
JOIN (SELECT DISTINCT * FROM dim_customer) c ON c.customer_id = f.customer_id
GROUP BY c.customer_name
HAVING current_date - MAX(d.full_date) > 14
ORDER BY total_sales DESC NULLS FIRST, c.customer_name
