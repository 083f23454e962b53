-- Lines with negative profit in 2026-01-01..2026-11-30, with labels.
SELECT f.sales_id, d.full_date, c.cust_code, c.customer_name, i.item_code, i.item_description,
       f.sales_amount, f.cost_amount, f.profit_amount
FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key
LEFT JOIN (SELECT DISTINCT customer_id, cust_code, customer_name FROM (SELECT DISTINCT * FROM dim_customer)) c ON c.customer_id = f.customer_id
LEFT JOIN (SELECT DISTINCT item_id, item_code, item_description FROM (SELECT DISTINCT * FROM dim_item)) i ON i.item_id = f.item_id
WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30' AND f.profit_amount < 0
