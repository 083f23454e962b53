-- Fact lines repeated on date, customer, item, invoice and amount.
SELECT date_key, customer_id, item_id, invoice_no, sales_amount, COUNT(*) AS rows
FROM fact_sales_profitability
GROUP BY date_key, customer_id, item_id, invoice_no, sales_amount
HAVING COUNT(*) > 1
