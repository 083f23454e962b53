WITH ends AS (
    SELECT last_day(CAST(m AS DATE)) AS known_at
    FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), loads AS (
    SELECT DISTINCT invoice_no, created_at FROM staged_lines WHERE invoice_no IS NOT NULL
), latest AS (
    SELECT known_at, invoice_no, max(created_at) AS created_at
    FROM ends JOIN loads ON created_at < CAST(known_at + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
    GROUP BY ALL
), sums AS (
    SELECT known_at, CAST(date_trunc('month', invoice_date) AS DATE) AS sales_month,
           count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,4)) AS sales
    FROM latest JOIN staged_lines USING (invoice_no, created_at)
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT s.known_at, s.sales_month, s.lines, s.sales, CAST(s.sales - p.sales AS DECIMAL(28,4)) AS change
FROM sums s
LEFT JOIN sums p ON p.sales_month = s.sales_month AND p.known_at = last_day(s.known_at - INTERVAL 1 MONTH)
