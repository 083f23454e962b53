-- Monthly retention of first-purchase cohorts.
WITH act AS (
    SELECT DISTINCT f.customer_id, date_trunc('month', d.full_date) AS month FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date, year, quarter, month FROM dim_date) d ON d.date_key = f.date_key),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT CAST(fi.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', fi.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active, COUNT(*) / s.cohort_size AS retention
FROM act a JOIN first fi ON fi.customer_id = a.customer_id
JOIN sizes s ON s.cohort_month = fi.cohort_month
GROUP BY fi.cohort_month, a.month, s.cohort_size
