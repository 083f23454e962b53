-- Codes staged under more than one name, with the name an upsert keeps.
SELECT cust_code,
       list_sort(list(DISTINCT customer_name)) AS names,
       CAST(COUNT(DISTINCT customer_name) AS INTEGER) AS name_count,
       arg_max(customer_name, (COALESCE(invoice_date, DATE '0001-01-01'), invoice_date IS NOT NULL, customer_name)) AS kept_name
FROM staged_lines
WHERE cust_code IS NOT NULL AND customer_name IS NOT NULL
GROUP BY cust_code
HAVING COUNT(DISTINCT customer_name) > 1
