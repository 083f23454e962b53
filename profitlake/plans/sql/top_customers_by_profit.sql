-- The twenty most profitable customers in 2026-01-01..2026-11-30.
SELECT CAST(r.rnk AS INTEGER) AS rank, r.customer_id, c.customer_name, r.profit, r.sales FROM (
    SELECT customer_id, profit, sales,
           ROW_NUMBER() OVER (ORDER BY profit DESC, customer_id) AS rnk
    FROM (SELECT f.customer_id, SUM(profit_amount) AS profit, SUM(sales_amount) AS sales
          FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
          WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
          GROUP BY f.customer_id) p
    WHERE profit IS NOT NULL) r
LEFT JOIN (SELECT DISTINCT customer_id, customer_name FROM (SELECT DISTINCT * FROM dim_customer)) c ON c.customer_id = r.customer_id
WHERE r.rnk <= 20
