-- Key values held by more than one row, per checked key.
SELECT 'staged_lines' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM staged_lines WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_customer', 'customer_id', CAST(customer_id AS VARCHAR), COUNT(*) FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_customer', 'cust_code', cust_code, COUNT(*) FROM dim_customer WHERE cust_code IS NOT NULL GROUP BY cust_code HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_item', 'item_id', CAST(item_id AS VARCHAR), COUNT(*) FROM dim_item WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_item', 'item_code', item_code, COUNT(*) FROM dim_item WHERE item_code IS NOT NULL GROUP BY item_code HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), COUNT(*) FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_date', 'full_date', strftime(full_date, '%Y-%m-%d'), COUNT(*) FROM dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING COUNT(*) > 1
UNION ALL SELECT 'fact_sales_profitability', 'sales_id', CAST(sales_id AS VARCHAR), COUNT(*) FROM fact_sales_profitability WHERE sales_id IS NOT NULL GROUP BY sales_id HAVING COUNT(*) > 1
