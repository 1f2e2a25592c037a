-- Space booked, entering and exiting per month, by count and positive area.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')), months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
ev AS (SELECT 'b' AS k, date_trunc('month', CAST(created_at AS DATE)) AS month, area FROM qual
       UNION ALL SELECT 'e', date_trunc('month', move_in), area FROM qual WHERE move_in IS NOT NULL
       UNION ALL SELECT 'x', date_trunc('month', redelivery), area FROM qual WHERE redelivery IS NOT NULL),
agg AS (SELECT month,
  count(*) FILTER (WHERE k = 'b') AS booked, sum(CASE WHEN k = 'b' AND area > 0 THEN area ELSE 0 END) AS ba,
  count(*) FILTER (WHERE k = 'e') AS entering, sum(CASE WHEN k = 'e' AND area > 0 THEN area ELSE 0 END) AS ea,
  count(*) FILTER (WHERE k = 'x') AS exiting, sum(CASE WHEN k = 'x' AND area > 0 THEN area ELSE 0 END) AS xa
  FROM ev GROUP BY month)
SELECT m.month, coalesce(booked, 0), CAST(round(coalesce(ba, 0), 1) AS DOUBLE), coalesce(entering, 0),
  CAST(round(coalesce(ea, 0), 1) AS DOUBLE), coalesce(exiting, 0), CAST(round(coalesce(xa, 0), 1) AS DOUBLE),
  CAST(round(coalesce(ea, 0), 1) - round(coalesce(xa, 0), 1) AS DOUBLE)
FROM months m LEFT JOIN agg USING (month)
