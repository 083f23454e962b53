-- Per customer over 2026-01-01..2026-11-30: lines, invoices, sales, cost, profit, margin.
WITH a AS (
    SELECT f.customer_id, COUNT(*) AS lines, COUNT(DISTINCT invoice_no) AS invoices,
           SUM(sales_amount) AS sales, SUM(cost_amount) AS cost, SUM(profit_amount) AS profit
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
    WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
    GROUP BY f.customer_id)
SELECT a.customer_id, c.cust_code, c.customer_name, a.lines, a.invoices, a.sales, a.cost, a.profit,
       CASE WHEN a.sales <> 0 THEN 100.0 * CAST(a.profit AS DOUBLE) / CAST(a.sales AS DOUBLE) END AS margin_pct
FROM a
LEFT JOIN (SELECT DISTINCT customer_id, cust_code, customer_name FROM (SELECT DISTINCT * FROM dim_customer)) c ON c.customer_id = a.customer_id
