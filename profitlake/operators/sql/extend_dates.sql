-- The date dimension plus calendar rows for unseen staged invoice dates.
SELECT date_key, full_date, year, month, day, month_name, quarter FROM dim_date
UNION ALL
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER), d, CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER),
       CAST(day(d) AS INTEGER), strftime(d, '%b'), CAST(quarter(d) AS INTEGER)
FROM (SELECT DISTINCT invoice_date AS d FROM staged_lines WHERE invoice_date IS NOT NULL) s
WHERE CAST(strftime(d, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
