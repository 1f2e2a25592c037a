-- Bookings for every day of June 2026 up to the 20th by owner, with totals.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
daily AS (SELECT CAST(created_at AS DATE) AS day, coalesce(owner, 'Unknown') AS owner, count(*) AS bookings,
  sum(coalesce(area, 0)) AS area, count(*) FILTER (WHERE took_addon) AS addons,
  round(coalesce(sum(CASE WHEN tenure_weeks IS NOT NULL AND weekly_price IS NOT NULL THEN tenure_weeks * weekly_price * 1.2 END), 0), 2) AS forecast,
  coalesce(sum(weekly_price), 0) AS price_sum, count(weekly_price) AS price_n,
  coalesce(sum(tenure_weeks), 0) AS tenure_sum, count(tenure_weeks) AS tenure_n FROM qual GROUP BY 1, 2),
jun AS (SELECT * FROM daily WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-20'),
owners AS (SELECT owner FROM daily WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY owner HAVING sum(bookings) > 0),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-06-01', DATE '2026-06-21', INTERVAL 1 DAY) t(d)),
grid AS (SELECT d.day, o.owner, coalesce(j.bookings, 0) AS b FROM days d CROSS JOIN owners o
         LEFT JOIN jun j ON j.day = d.day AND j.owner = o.owner)
SELECT day, owner, b FROM grid
UNION ALL SELECT day, 'Total', sum(b) FROM grid GROUP BY day
UNION ALL SELECT NULL, owner, sum(b) FROM grid GROUP BY owner
UNION ALL SELECT NULL, 'Total', sum(b) FROM grid
