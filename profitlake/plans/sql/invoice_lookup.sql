-- Lines of every invoice number ending in '77', with date and labels.
SELECT f.sales_id, f.invoice_no, d.full_date, c.cust_code, c.customer_name, i.item_code,
       i.item_description, f.quantity, f.unit_price, f.sales_amount
FROM fact_sales_profitability f
LEFT JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d ON d.date_key = f.date_key
LEFT JOIN (SELECT DISTINCT customer_id, cust_code, customer_name FROM (SELECT DISTINCT * FROM dim_customer)) c ON c.customer_id = f.customer_id
LEFT JOIN (SELECT DISTINCT item_id, item_code, item_description FROM (SELECT DISTINCT * FROM dim_item)) i ON i.item_id = f.item_id
WHERE f.invoice_no LIKE '%77'
