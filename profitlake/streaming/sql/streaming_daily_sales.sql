-- Daily lines and amount per invoice date once all of staging has streamed.
SELECT invoice_date, COUNT(*) AS lines, SUM(amount) AS amount
FROM staged_lines WHERE invoice_date IS NOT NULL GROUP BY invoice_date
