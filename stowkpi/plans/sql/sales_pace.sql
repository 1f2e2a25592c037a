-- Monthly sales totals, sellers and forecast per booking, projected for June 2026.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
daily AS (SELECT CAST(created_at AS DATE) AS day, coalesce(owner, 'Unknown') AS owner, count(*) AS bookings,
  sum(coalesce(area, 0)) AS area, count(*) FILTER (WHERE took_addon) AS addons,
  round(coalesce(sum(CASE WHEN tenure_weeks IS NOT NULL AND weekly_price IS NOT NULL THEN tenure_weeks * weekly_price * 1.2 END), 0), 2) AS forecast,
  coalesce(sum(weekly_price), 0) AS price_sum, count(weekly_price) AS price_n,
  coalesce(sum(tenure_weeks), 0) AS tenure_sum, count(tenure_weeks) AS tenure_n FROM qual GROUP BY 1, 2),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(bookings) AS bookings, count(DISTINCT owner) FILTER (WHERE bookings > 0) AS sellers,
        sum(forecast) AS forecast FROM daily WHERE day <= DATE '2026-06-20' GROUP BY 1)
SELECT month, bookings, sellers, CAST(forecast AS DECIMAL(18,2)), round(CAST(forecast AS DECIMAL(38,6)) / bookings, 2),
  CASE WHEN month = DATE '2026-06-01' THEN CAST(round(CAST(bookings AS DECIMAL(38,6)) / 20 * 30) AS BIGINT) ELSE bookings END,
  CASE WHEN month = DATE '2026-06-01' THEN CAST(round(CAST(forecast AS DECIMAL(38,6)) / 20 * 30) AS BIGINT) ELSE CAST(round(forecast) AS BIGINT) END
FROM m
