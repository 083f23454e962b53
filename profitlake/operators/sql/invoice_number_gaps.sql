WITH invoices AS (
    SELECT f.invoice_no, min(d.full_date) AS first, max(d.full_date) AS last,
           regexp_extract(f.invoice_no, '(?s)([0-9]*)$', 1) AS digits
    FROM fact_sales_profitability f LEFT JOIN dim_date d USING (date_key)
    GROUP BY f.invoice_no
), numbers AS (
    SELECT left(invoice_no, length(invoice_no) - length(digits)) AS prefix, length(digits) AS width,
           CAST(digits AS BIGINT) AS number, first, last
    FROM invoices WHERE length(digits) BETWEEN 1 AND 18
), pairs AS (
    SELECT *, lead(number) OVER w AS next, lead(first) OVER w AS next_first
    FROM numbers WINDOW w AS (PARTITION BY prefix, width ORDER BY number)
)
SELECT prefix || lpad(CAST(number + 1 AS VARCHAR), CAST(width AS INT), '0') AS first_missing,
       prefix || lpad(CAST(next - 1 AS VARCHAR), CAST(width AS INT), '0') AS last_missing,
       next - number - 1 AS missing, last AS date_before, next_first AS date_after
FROM pairs WHERE next > number + 1
