-- Customers first buying in each month and their sales in that month.
WITH m AS (
    SELECT f.customer_id, date_trunc('month', d.full_date) AS month, SUM(sales_amount) AS sales
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key GROUP BY f.customer_id, date_trunc('month', d.full_date)),
first AS (SELECT customer_id, MIN(month) AS month FROM m GROUP BY customer_id)
SELECT CAST(fi.month AS DATE) AS month_start, COUNT(*) AS new_customers, SUM(m.sales) AS first_month_sales
FROM first fi JOIN m ON m.customer_id = fi.customer_id AND m.month = fi.month
GROUP BY fi.month
