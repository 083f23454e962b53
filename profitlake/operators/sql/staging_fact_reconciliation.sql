-- Per export base name: staged loads, lines and sales against fact lines and sales.
WITH s AS (
    SELECT source_file, COUNT(DISTINCT created_at) AS loads, COUNT(*) AS staged_lines,
           SUM(amount) AS staged_amount
    FROM staged_lines WHERE source_file IS NOT NULL GROUP BY source_file),
f AS (
    SELECT source_file, COUNT(*) AS fact_lines, SUM(sales_amount) AS fact_amount
    FROM fact_sales_profitability WHERE source_file IS NOT NULL GROUP BY source_file)
SELECT COALESCE(s.source_file, f.source_file) AS source_file,
       COALESCE(s.loads, 0) AS loads, COALESCE(s.staged_lines, 0) AS staged_lines,
       s.staged_amount, COALESCE(f.fact_lines, 0) AS fact_lines, f.fact_amount
FROM s FULL OUTER JOIN f ON s.source_file = f.source_file
