-- NULL counts of every NOT NULL column of the warehouse tables.
SELECT 'dim_customer' AS table_name, 'cust_code' AS column_name, COUNT(*) FILTER (WHERE cust_code IS NULL) AS nulls FROM dim_customer
UNION ALL SELECT 'dim_customer', 'customer_name', COUNT(*) FILTER (WHERE customer_name IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_item', 'item_code', COUNT(*) FILTER (WHERE item_code IS NULL) FROM dim_item
UNION ALL SELECT 'dim_item', 'item_description', COUNT(*) FILTER (WHERE item_description IS NULL) FROM dim_item
UNION ALL SELECT 'dim_date', 'date_key', COUNT(*) FILTER (WHERE date_key IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'full_date', COUNT(*) FILTER (WHERE full_date IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'year', COUNT(*) FILTER (WHERE year IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'month', COUNT(*) FILTER (WHERE month IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'day', COUNT(*) FILTER (WHERE day IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'month_name', COUNT(*) FILTER (WHERE month_name IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'quarter', COUNT(*) FILTER (WHERE quarter IS NULL) FROM dim_date
UNION ALL SELECT 'fact_sales_profitability', 'date_key', COUNT(*) FILTER (WHERE date_key IS NULL) FROM fact_sales_profitability
UNION ALL SELECT 'fact_sales_profitability', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM fact_sales_profitability
UNION ALL SELECT 'fact_sales_profitability', 'item_id', COUNT(*) FILTER (WHERE item_id IS NULL) FROM fact_sales_profitability
UNION ALL SELECT 'fact_sales_profitability', 'invoice_no', COUNT(*) FILTER (WHERE invoice_no IS NULL) FROM fact_sales_profitability
UNION ALL SELECT 'fact_sales_profitability', 'load_timestamp', COUNT(*) FILTER (WHERE load_timestamp IS NULL) FROM fact_sales_profitability
