-- Daily bookings per owner scaled between the smallest positive and the 80th-percentile value.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
daily AS (SELECT CAST(created_at AS DATE) AS day, coalesce(owner, 'Unknown') AS owner, count(*) AS bookings,
  sum(coalesce(area, 0)) AS area, count(*) FILTER (WHERE took_addon) AS addons,
  round(coalesce(sum(CASE WHEN tenure_weeks IS NOT NULL AND weekly_price IS NOT NULL THEN tenure_weeks * weekly_price * 1.2 END), 0), 2) AS forecast,
  coalesce(sum(weekly_price), 0) AS price_sum, count(weekly_price) AS price_n,
  coalesce(sum(tenure_weeks), 0) AS tenure_sum, count(tenure_weeks) AS tenure_n FROM qual GROUP BY 1, 2),
pos AS (SELECT bookings AS v, row_number() OVER (ORDER BY bookings) - 1 AS rk, count(*) OVER () AS n FROM daily WHERE bookings > 0),
b AS (SELECT min(v) AS lo, max(CASE WHEN rk = floor(0.8 * (n - 1)) THEN v END) AS hi FROM pos)
SELECT day, owner, CASE WHEN bookings <= 0 THEN NULL WHEN hi = lo THEN 1.0
  ELSE least(greatest((bookings - lo) / (hi - lo), 0), 1) END FROM daily, b
