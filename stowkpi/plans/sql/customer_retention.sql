-- Customers first invoiced in a month and those still invoiced in the months after.
WITH cur AS (SELECT invoice_id, arg_max(struct_pack(status, total, customer_id, invoice_date), updated_at) AS r FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id),
b AS (SELECT r.customer_id AS c, CAST(date_trunc('month', r.invoice_date) AS DATE) AS m, r.total AS total FROM cur
  WHERE coalesce(r.status, '') NOT IN ('draft', 'void') AND r.total > 0 AND r.customer_id <> '' AND r.invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'),
f AS (SELECT c, min(m) AS cohort FROM b GROUP BY c),
size AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(range(0, date_diff('month', cohort, DATE '2026-06-01') + 1)) AS age FROM size)
SELECT g.cohort, CAST(g.age AS INT), g.n, count(DISTINCT b.c), round(CAST(count(DISTINCT b.c) AS DECIMAL(38,6)) * 100 / g.n, 1), coalesce(sum(b.total), 0)
FROM grid g LEFT JOIN (f JOIN b USING (c)) ON f.cohort = g.cohort AND date_diff('month', f.cohort, b.m) = g.age GROUP BY g.cohort, g.age, g.n
