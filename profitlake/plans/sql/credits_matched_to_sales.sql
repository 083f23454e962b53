WITH lines AS (
    SELECT f.*, d.full_date
    FROM fact_sales_profitability f
    JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d USING (date_key)
), matched AS (
    SELECT c.sales_id, c.customer_id, c.item_id, c.full_date, c.sales_amount, c.unit_price,
           max({'day': s.full_date, 'id': s.sales_id, 'price': s.unit_price}) FILTER (s.sales_id IS NOT NULL) AS sale
    FROM lines c
    LEFT JOIN lines s ON s.customer_id = c.customer_id AND s.item_id = c.item_id
                     AND s.quantity > 0 AND s.full_date <= c.full_date
    WHERE c.quantity < 0
    GROUP BY ALL
)
SELECT sales_id AS credit_id, customer_id, item_id, full_date AS credit_date, sales_amount AS credit_amount,
       sale.id AS sale_id, sale.day AS sale_date, full_date - sale.day AS days_since_sale,
       CAST(unit_price - sale.price AS DECIMAL(19,4)) AS price_difference
FROM matched
