-- ABC classes of items with positive sales in 2026-01-01..2026-11-30.
WITH p AS (
    SELECT f.item_id, SUM(sales_amount) AS sales
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
    WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
    GROUP BY f.item_id HAVING SUM(sales_amount) > 0),
r AS (
    SELECT item_id, sales,
           SUM(sales) OVER (ORDER BY sales DESC, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           SUM(sales) OVER () AS total
    FROM p)
SELECT item_id, sales, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN running - sales < 0.80 * total THEN 'A'
            WHEN running - sales < 0.95 * total THEN 'B' ELSE 'C' END AS class
FROM r
