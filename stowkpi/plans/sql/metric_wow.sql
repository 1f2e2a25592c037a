-- Week-on-week change of weekly qualified bookings.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
w AS (SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week, count(*) AS value FROM qual GROUP BY 1),
j AS (SELECT a.week, a.value, b.value AS prev FROM w a LEFT JOIN w b ON b.week = a.week - 7)
SELECT week, value, prev, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE round(CAST(value - prev AS DECIMAL(38,6)) * 100 / abs(prev), 1) END AS c,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL WHEN value > prev THEN 'good' WHEN value < prev THEN 'bad' ELSE 'flat' END
FROM j
