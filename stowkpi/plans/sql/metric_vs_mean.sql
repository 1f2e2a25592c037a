-- Weekly qualified bookings against the all-time weekly mean.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
w AS (SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week, count(*) AS value FROM qual GROUP BY 1),
s AS (SELECT avg(value) AS m, count(*) AS n FROM w),
r AS (SELECT week, value, CASE WHEN n < 2 OR m = 0 THEN NULL ELSE value / m END AS ratio FROM w, s)
SELECT week, value, ratio, CASE WHEN ratio IS NULL THEN NULL WHEN ratio > 1.08 THEN 'green' WHEN ratio < 0.93 THEN 'red' ELSE 'amber' END FROM r
