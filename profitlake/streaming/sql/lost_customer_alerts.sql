WITH lines AS (
    SELECT customer_id, full_date, sales_amount
    FROM fact_sales_profitability JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) USING (date_key)
    WHERE full_date <= DATE '2026-11-30'
), orders AS (
    SELECT customer_id, full_date AS day, sum(sales_amount) AS sales FROM lines GROUP BY ALL
), idle AS (
    SELECT customer_id, day AS last_order_date,
           coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day), DATE '2026-12-01') AS next_day
    FROM orders
), days AS (
    SELECT customer_id, last_order_date, CAST(unnest(range(last_order_date + 8, least(next_day, last_order_date + 91),
                                                           INTERVAL 1 DAY)) AS DATE) AS day
    FROM idle
), judged AS (
    SELECT d.customer_id, d.day, d.last_order_date, sum(o.sales) AS sales_90d
    FROM days d JOIN orders o ON o.customer_id = d.customer_id AND o.day BETWEEN d.day - 90 AND d.day
    GROUP BY ALL HAVING sum(o.sales) >= 3000
)
SELECT customer_id, day AS alert_date, last_order_date, CAST(sales_90d AS DECIMAL(28,4)) AS sales_90d
FROM judged
QUALIFY coalesce(lag(day) OVER (PARTITION BY customer_id ORDER BY day) <> day - 1, true)
