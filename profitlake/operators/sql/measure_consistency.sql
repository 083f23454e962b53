-- Fact lines whose measures disagree, one row per failed rule.
SELECT sales_id, 'amount' AS rule FROM fact_sales_profitability
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND sales_amount IS NOT NULL
  AND ABS(CAST(quantity AS DECIMAL(38,8)) * unit_price - sales_amount) > 0.01
UNION ALL
SELECT sales_id, 'profit' FROM fact_sales_profitability
WHERE sales_amount IS NOT NULL AND cost_amount IS NOT NULL AND profit_amount IS NOT NULL
  AND profit_amount <> sales_amount - cost_amount
UNION ALL
SELECT sales_id, 'margin' FROM fact_sales_profitability
WHERE sales_amount IS NOT NULL AND sales_amount <> 0 AND profit_amount IS NOT NULL AND margin_pct IS NOT NULL
  AND ABS(CAST(margin_pct AS DECIMAL(38,8)) * sales_amount - 100 * profit_amount) > 0.01 * ABS(sales_amount)
