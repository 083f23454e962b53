-- Staged lines without id and amount.
SELECT cust_code, customer_name, item_code, item_description, invoice_date, invoice_no,
       quantity, price, cost, profit, margin, source_file, created_at
FROM staged_lines
