-- Latest invoice date and staged totals per customer code once all of staging has streamed.
SELECT cust_code, MAX(invoice_date) AS last_invoice_date, COUNT(*) AS lines, SUM(amount) AS amount
FROM staged_lines WHERE cust_code IS NOT NULL GROUP BY cust_code
