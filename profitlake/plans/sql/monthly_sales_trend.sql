-- Per calendar month over all history.
SELECT d.year, d.month, COUNT(*) AS lines, COUNT(DISTINCT invoice_no) AS invoices,
       COUNT(DISTINCT customer_id) AS customers, SUM(sales_amount) AS sales,
       SUM(cost_amount) AS cost, SUM(profit_amount) AS profit,
       SUM(CASE WHEN sales_amount < 0 THEN sales_amount END) AS credits
FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
GROUP BY d.year, d.month
