-- Each (code, name) pair seen in staging, with its date span and first load.
SELECT cust_code, customer_name, MIN(invoice_date) AS first_invoice_date,
       MAX(invoice_date) AS last_invoice_date, COUNT(*) AS lines, MIN(created_at) AS first_loaded
FROM staged_lines
WHERE cust_code IS NOT NULL AND customer_name IS NOT NULL
GROUP BY cust_code, customer_name
