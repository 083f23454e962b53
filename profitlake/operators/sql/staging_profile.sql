-- Per staging column: rows, NULLs, distinct values, min and max as text (timestamps in UTC).
SELECT 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'cust_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(cust_code) AS nulls, COUNT(DISTINCT cust_code) AS distinct_values, CAST(MIN(cust_code) AS VARCHAR) AS min_value, CAST(MAX(cust_code) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'customer_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(customer_name) AS nulls, COUNT(DISTINCT customer_name) AS distinct_values, CAST(MIN(customer_name) AS VARCHAR) AS min_value, CAST(MAX(customer_name) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'item_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_code) AS nulls, COUNT(DISTINCT item_code) AS distinct_values, CAST(MIN(item_code) AS VARCHAR) AS min_value, CAST(MAX(item_code) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'item_description' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_description) AS nulls, COUNT(DISTINCT item_description) AS distinct_values, CAST(MIN(item_description) AS VARCHAR) AS min_value, CAST(MAX(item_description) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'invoice_date' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(invoice_date) AS nulls, COUNT(DISTINCT invoice_date) AS distinct_values, strftime(MIN(invoice_date), '%Y-%m-%d') AS min_value, strftime(MAX(invoice_date), '%Y-%m-%d') AS max_value FROM staged_lines
UNION ALL
SELECT 'invoice_no' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(invoice_no) AS nulls, COUNT(DISTINCT invoice_no) AS distinct_values, CAST(MIN(invoice_no) AS VARCHAR) AS min_value, CAST(MAX(invoice_no) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'quantity' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(quantity) AS nulls, COUNT(DISTINCT quantity) AS distinct_values, CAST(MIN(quantity) AS VARCHAR) AS min_value, CAST(MAX(quantity) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'price' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(price) AS nulls, COUNT(DISTINCT price) AS distinct_values, CAST(MIN(price) AS VARCHAR) AS min_value, CAST(MAX(price) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'amount' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(amount) AS nulls, COUNT(DISTINCT amount) AS distinct_values, CAST(MIN(amount) AS VARCHAR) AS min_value, CAST(MAX(amount) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'cost' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(cost) AS nulls, COUNT(DISTINCT cost) AS distinct_values, CAST(MIN(cost) AS VARCHAR) AS min_value, CAST(MAX(cost) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'profit' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(profit) AS nulls, COUNT(DISTINCT profit) AS distinct_values, CAST(MIN(profit) AS VARCHAR) AS min_value, CAST(MAX(profit) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'margin' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(margin) AS nulls, COUNT(DISTINCT margin) AS distinct_values, CAST(MIN(margin) AS VARCHAR) AS min_value, CAST(MAX(margin) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'source_file' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(source_file) AS nulls, COUNT(DISTINCT source_file) AS distinct_values, CAST(MIN(source_file) AS VARCHAR) AS min_value, CAST(MAX(source_file) AS VARCHAR) AS max_value FROM staged_lines
UNION ALL
SELECT 'created_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(created_at) AS nulls, COUNT(DISTINCT created_at) AS distinct_values, strftime(timezone('UTC', MIN(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', MAX(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM staged_lines
