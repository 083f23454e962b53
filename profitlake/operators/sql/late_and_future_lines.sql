-- Lines loaded over 30 days after their date, or dated after their load (UTC dates).
SELECT id, invoice_date, created_at, lag,
       CASE WHEN lag > 30 THEN 'late' ELSE 'future' END AS kind
FROM (SELECT id, invoice_date, created_at,
             CAST(CAST(timezone('UTC', created_at) AS DATE) - invoice_date AS INTEGER) AS lag
      FROM staged_lines WHERE invoice_date IS NOT NULL) t
WHERE lag > 30 OR lag < 0
