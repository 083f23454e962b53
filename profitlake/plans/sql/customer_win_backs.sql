-- Order days after which an important customer stayed away for over 8 days, up to 2026-11-30.
WITH daily AS (
    SELECT f.customer_id AS c, d.full_date AS day, SUM(sales_amount) AS sales
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d USING (date_key)
    WHERE d.full_date <= DATE '2026-11-30' GROUP BY ALL
), around AS (
    SELECT a.c, a.day, MIN(b.day) FILTER (b.day > a.day) AS back,
           SUM(b.sales) FILTER (b.day BETWEEN a.day - 82 AND a.day) AS recent,
           SUM(b.sales) FILTER (b.day BETWEEN a.day - 89 AND a.day) AS before,
           SUM(b.sales) FILTER (b.day BETWEEN a.day AND a.day + 89) AS since
    FROM daily a JOIN daily b ON a.c IS NOT DISTINCT FROM b.c GROUP BY ALL
)
SELECT a.c AS customer_id, a.day AS last_order_date, a.back AS return_date,
       CAST(a.back - a.day AS INTEGER) AS days_away, CAST(a.before AS DECIMAL(28,4)) AS sales_before,
       CASE WHEN a.back + 89 <= DATE '2026-11-30' THEN CAST(r.since AS DECIMAL(28,4)) END AS sales_after
FROM around a LEFT JOIN around r ON r.c IS NOT DISTINCT FROM a.c AND r.day = a.back
WHERE a.recent >= 3000 AND a.day + 8 <= DATE '2026-11-30' AND (a.back IS NULL OR a.back > a.day + 8)
