-- Staged lines that cannot load, with the first reason that applies.
SELECT id, reason FROM (
    SELECT s.id,
           CASE WHEN s.invoice_date IS NULL THEN 'no_invoice_date'
                WHEN s.cust_code IS NULL THEN 'no_customer_code'
                WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.cust_code = s.cust_code) THEN 'unknown_customer'
                WHEN s.item_code IS NULL THEN 'no_item_code'
                WHEN NOT EXISTS (SELECT 1 FROM dim_item i WHERE i.item_code = s.item_code) THEN 'unknown_item'
           END AS reason
    FROM staged_lines s) t
WHERE reason IS NOT NULL
