-- Qualified deals moving in per month, 2025-01 to 2026-09.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-10-01', INTERVAL 1 MONTH) t(m)),
e AS (SELECT date_trunc('month', move_in) AS month, count(*) AS n, sum(coalesce(trunc(area), 0)) AS a
      FROM qual WHERE move_in IS NOT NULL GROUP BY 1)
SELECT m.month, coalesce(n, 0), CAST(coalesce(a, 0) AS BIGINT) FROM months m LEFT JOIN e USING (month)
