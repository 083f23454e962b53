-- Each customer's five best-selling items in 2026-01-01..2026-11-30.
SELECT customer_id, CAST(rnk AS INTEGER) AS rank, item_id, sales FROM (
    SELECT customer_id, item_id, sales,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY sales DESC, item_id) AS rnk
    FROM (SELECT f.customer_id, f.item_id, SUM(sales_amount) AS sales
          FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
          WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
          GROUP BY f.customer_id, f.item_id) p
    WHERE sales IS NOT NULL) r
WHERE rnk <= 5
