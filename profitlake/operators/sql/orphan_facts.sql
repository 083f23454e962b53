-- Fact keys with no dimension row.
SELECT sales_id, 'date_key' AS foreign_key, CAST(date_key AS BIGINT) AS value
FROM fact_sales_profitability f
WHERE date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL
SELECT sales_id, 'customer_id', customer_id FROM fact_sales_profitability f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT sales_id, 'item_id', item_id FROM fact_sales_profitability f
WHERE item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_item i WHERE i.item_id = f.item_id)
