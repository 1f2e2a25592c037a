-- Invoiced revenue per day of June 2026 beside June 2025 (anchor 2026-06-20).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1),
days AS (SELECT CAST(range AS INT) AS day FROM range(1, 31)),
ty AS (SELECT day(invoice_date) AS day, sum(coalesce(total, 0)) AS v FROM cur
       WHERE invoice_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-20' GROUP BY 1),
ly AS (SELECT day(invoice_date) AS day, sum(coalesce(total, 0)) AS v FROM cur
       WHERE invoice_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY 1)
SELECT d.day, dayname(make_date(2026, 6, d.day)), CAST(coalesce(ty.v, 0) AS DECIMAL(18,2)), CAST(coalesce(ly.v, 0) AS DECIMAL(18,2))
FROM days d LEFT JOIN ty USING (day) LEFT JOIN ly USING (day)
