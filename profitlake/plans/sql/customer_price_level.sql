WITH own AS (
    SELECT f.customer_id, f.item_id, date_trunc('month', d.full_date) AS month, count(*) AS lines,
           CAST(sum(f.quantity) AS DOUBLE) AS quantity,
           CAST(sum(CAST(f.quantity AS DECIMAL(18,4)) * f.unit_price) AS DOUBLE) AS paid
    FROM fact_sales_profitability f
    JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d USING (date_key)
    WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30' AND f.quantity > 0 AND f.unit_price > 0
    GROUP BY ALL
), typical AS (
    SELECT item_id, month, median(paid / quantity) AS price FROM own GROUP BY ALL
)
SELECT customer_id, CAST(sum(lines) AS BIGINT) AS lines, sum(paid) AS paid, sum(quantity * price) AS typical,
       sum(paid) / sum(quantity * price) AS price_index
FROM own JOIN typical USING (item_id, month)
GROUP BY customer_id
