WITH counting AS (
    SELECT * FROM staged_lines
    WHERE invoice_no IS NOT NULL
    QUALIFY created_at = max(created_at) OVER (PARTITION BY invoice_no)
), customers AS (
    SELECT coalesce(s.cust_code, d.cust_code) AS cust_code, coalesce(s.name, d.name) AS customer_name
    FROM (SELECT cust_code, max({'d': coalesce(invoice_date, DATE '0001-01-01'), 'n': customer_name}).n AS name
          FROM staged_lines WHERE cust_code IS NOT NULL AND customer_name IS NOT NULL GROUP BY cust_code) s
    FULL JOIN (SELECT cust_code, arg_min(customer_name, customer_id) AS name FROM dim_customer GROUP BY cust_code) d
        ON d.cust_code = s.cust_code
), items AS (
    SELECT coalesce(s.item_code, d.item_code) AS item_code, coalesce(s.name, d.name) AS item_description
    FROM (SELECT item_code, max({'d': coalesce(invoice_date, DATE '0001-01-01'), 'n': item_description}).n AS name
          FROM staged_lines WHERE item_code IS NOT NULL AND item_description IS NOT NULL GROUP BY item_code) s
    FULL JOIN (SELECT item_code, arg_min(item_description, item_id) AS name FROM dim_item GROUP BY item_code) d
        ON d.item_code = s.item_code
)
SELECT invoice_date AS full_date, c.cust_code, c.item_code, customers.customer_name, items.item_description,
       invoice_no, quantity, price AS unit_price, amount AS sales_amount, cost AS cost_amount,
       profit AS profit_amount, margin AS margin_pct, source_file
FROM counting c JOIN customers USING (cust_code) JOIN items USING (item_code)
WHERE invoice_date IS NOT NULL
