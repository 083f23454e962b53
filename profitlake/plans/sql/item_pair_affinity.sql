-- Item pairs on at least 20 invoices in 2026-01-01..2026-11-30, with confidence.
WITH b AS (
    SELECT DISTINCT f.invoice_no, f.item_id
    FROM fact_sales_profitability f JOIN (SELECT DISTINCT date_key, full_date FROM dim_date) d ON d.date_key = f.date_key
    WHERE d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30' AND f.invoice_no IS NOT NULL),
s AS (SELECT item_id, COUNT(*) AS n FROM b GROUP BY item_id),
p AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS invoices
    FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.item_id < y.item_id
    GROUP BY x.item_id, y.item_id HAVING COUNT(*) >= 20)
SELECT p.item_a, p.item_b, p.invoices, sa.n AS invoices_a, sb.n AS invoices_b,
       p.invoices / sa.n AS confidence_ab, p.invoices / sb.n AS confidence_ba
FROM p JOIN s sa ON sa.item_id = p.item_a JOIN s sb ON sb.item_id = p.item_b
