-- Per item over 2026-01-01..2026-11-30: lines, customers, quantity, sales, cost, profit, margin.
WITH a AS (
    SELECT f.item_id, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers,
           SUM(quantity) AS quantity, SUM(sales_amount) AS sales, SUM(cost_amount) AS cost,
           SUM(profit_amount) AS profit
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
    WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
    GROUP BY f.item_id)
SELECT a.item_id, i.item_code, i.item_description, a.lines, a.customers, a.quantity, a.sales,
       a.cost, a.profit,
       CASE WHEN a.sales <> 0 THEN 100.0 * CAST(a.profit AS DOUBLE) / CAST(a.sales AS DOUBLE) END AS margin_pct
FROM a
LEFT JOIN (SELECT DISTINCT item_id, item_code, item_description FROM (SELECT DISTINCT * FROM dim_item)) i ON i.item_id = a.item_id
