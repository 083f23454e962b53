-- Lifetime summary per customer.
WITH a AS (
    SELECT f.customer_id, MIN(d.full_date) AS first_order_date, MAX(d.full_date) AS last_order_date,
           COUNT(DISTINCT d.full_date) AS active_days, COUNT(DISTINCT invoice_no) AS invoices,
           COUNT(*) AS lines, SUM(sales_amount) AS sales, SUM(profit_amount) AS profit
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key GROUP BY f.customer_id)
SELECT a.customer_id, c.cust_code, a.first_order_date, a.last_order_date, a.active_days, a.invoices,
       a.lines, a.sales, a.profit
FROM a LEFT JOIN (SELECT DISTINCT customer_id, cust_code FROM (SELECT DISTINCT * FROM dim_customer)) c ON c.customer_id = a.customer_id
