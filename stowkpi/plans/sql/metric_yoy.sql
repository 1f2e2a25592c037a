-- Monthly invoiced revenue against the same month a year earlier.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1), months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
r AS (SELECT m.month, coalesce(sum(coalesce(total, 0)), 0) AS revenue FROM months m LEFT JOIN cur
      ON date_trunc('month', invoice_date) = m.month GROUP BY m.month)
SELECT a.month, CAST(a.revenue AS DECIMAL(18,2)), CAST(b.revenue AS DECIMAL(18,2)),
  CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE round(CAST(a.revenue - b.revenue AS DECIMAL(38,6)) * 100 / abs(b.revenue), 1) END
FROM r a LEFT JOIN r b ON b.month = a.month - INTERVAL 1 YEAR
