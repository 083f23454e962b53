WITH loads AS (
    SELECT DISTINCT created_at AS loaded_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS as_of
    FROM staged_lines
), held AS (
    SELECT invoice_no, created_at, lead(created_at) OVER (PARTITION BY invoice_no ORDER BY created_at) AS replaced_at
    FROM (SELECT DISTINCT invoice_no, created_at FROM staged_lines WHERE invoice_no IS NOT NULL)
), known AS (
    SELECT loaded_at, as_of, cust_code, invoice_date, sum(amount) AS amount
    FROM loads JOIN held ON created_at <= loaded_at AND (replaced_at IS NULL OR replaced_at > loaded_at)
    JOIN staged_lines USING (invoice_no, created_at)
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), sales AS (
    SELECT loaded_at, sum(amount) FILTER (invoice_date = as_of) AS today,
           sum(amount) FILTER (invoice_date >= date_trunc('week', as_of)) AS wtd,
           sum(amount) FILTER (invoice_date >= date_trunc('month', as_of)) AS mtd,
           sum(amount) FILTER (invoice_date >= date_trunc('year', as_of)) AS ytd
    FROM known GROUP BY ALL
), lost AS (
    SELECT loaded_at, count(*) AS customers, sum(amount) AS amount
    FROM (SELECT loaded_at, cust_code, sum(amount) AS amount FROM known WHERE cust_code IS NOT NULL
          GROUP BY loaded_at, as_of, cust_code HAVING max(invoice_date) < as_of - 14)
    GROUP BY ALL
)
SELECT loaded_at, as_of, CAST(today AS DECIMAL(28,4)) AS sales_today, CAST(wtd AS DECIMAL(28,4)) AS sales_wtd,
       CAST(mtd AS DECIMAL(28,4)) AS sales_mtd, CAST(ytd AS DECIMAL(28,4)) AS sales_ytd,
       coalesce(customers, 0) AS lost_customers, CAST(lost.amount AS DECIMAL(28,4)) AS lost_sales
FROM loads LEFT JOIN sales USING (loaded_at) LEFT JOIN lost USING (loaded_at)
