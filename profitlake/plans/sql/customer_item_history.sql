-- Lines of customer code TIDE001 for every item code it has bought.
SELECT f.sales_id, d.full_date, f.invoice_no, f.quantity, f.unit_price, f.sales_amount, f.profit_amount
FROM fact_sales_profitability f
LEFT JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d ON d.date_key = f.date_key
WHERE f.customer_id IN (SELECT customer_id FROM dim_customer WHERE cust_code = 'TIDE001')
  AND f.item_id IN (SELECT item_id FROM dim_item)
