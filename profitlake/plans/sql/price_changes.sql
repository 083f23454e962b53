-- Changes of the daily unit price per customer and item.
WITH daily AS (
    SELECT f.customer_id, f.item_id, d.full_date, MAX(unit_price) AS price
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
    WHERE quantity > 0 AND unit_price IS NOT NULL
    GROUP BY f.customer_id, f.item_id, d.full_date),
l AS (
    SELECT customer_id, item_id, full_date, price,
           LAG(price) OVER (PARTITION BY customer_id, item_id ORDER BY full_date) AS old_price
    FROM daily)
SELECT customer_id, item_id, full_date, old_price, price AS new_price
FROM l WHERE old_price IS NOT NULL AND old_price <> price
