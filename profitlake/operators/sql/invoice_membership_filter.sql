-- Distinct staged invoice numbers and whether the fact holds them (exact).
SELECT s.invoice_no, f.invoice_no IS NOT NULL AS may_be_loaded
FROM (SELECT DISTINCT invoice_no FROM staged_lines WHERE invoice_no IS NOT NULL) s
LEFT JOIN (SELECT DISTINCT invoice_no FROM fact_sales_profitability) f ON f.invoice_no = s.invoice_no
