-- Sales and profit with year, quarter, month subtotals and a grand total.
SELECT CASE GROUPING(d.year, d.quarter, d.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       d.year, d.quarter, d.month, COUNT(*) AS lines, SUM(sales_amount) AS sales,
       SUM(profit_amount) AS profit
FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
GROUP BY ROLLUP (d.year, d.quarter, d.month)
