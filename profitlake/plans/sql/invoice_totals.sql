-- Totals per invoice number.
SELECT invoice_no, COUNT(DISTINCT customer_id) AS customers, MIN(d.full_date) AS first_date,
       MAX(d.full_date) AS last_date, COUNT(*) AS lines, SUM(sales_amount) AS sales,
       SUM(profit_amount) AS profit
FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
