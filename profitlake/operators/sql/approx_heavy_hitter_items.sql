-- Items holding at least one percent of all fact lines, with their exact share.
SELECT item_id, share FROM (
    SELECT item_id, COUNT(*) / SUM(COUNT(*)) OVER () AS share
    FROM fact_sales_profitability GROUP BY item_id) t
WHERE share >= 0.01
