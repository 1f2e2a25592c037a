-- Monthly seller ranking with a Team row.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
daily AS (SELECT CAST(created_at AS DATE) AS day, coalesce(owner, 'Unknown') AS owner, count(*) AS bookings,
  sum(coalesce(area, 0)) AS area, count(*) FILTER (WHERE took_addon) AS addons,
  round(coalesce(sum(CASE WHEN tenure_weeks IS NOT NULL AND weekly_price IS NOT NULL THEN tenure_weeks * weekly_price * 1.2 END), 0), 2) AS forecast,
  coalesce(sum(weekly_price), 0) AS price_sum, count(weekly_price) AS price_n,
  coalesce(sum(tenure_weeks), 0) AS tenure_sum, count(tenure_weeks) AS tenure_n FROM qual GROUP BY 1, 2),
per AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, owner, sum(bookings) AS b, sum(area) AS a, sum(addons) AS ad,
          sum(price_sum) AS ps, sum(price_n) AS pn, sum(tenure_sum) AS ts, sum(tenure_n) AS tn FROM daily GROUP BY 1, 2),
team AS (SELECT month, 'Team' AS owner, sum(b) AS b, sum(a) AS a, sum(ad) AS ad, sum(ps) AS ps, sum(pn) AS pn, sum(ts) AS ts, sum(tn) AS tn
         FROM per GROUP BY month),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY b DESC) AS INT) AS rk FROM per
      UNION ALL SELECT *, CAST(NULL AS INT) FROM team)
SELECT month, owner, b, round(CAST(a AS DECIMAL(38,6)) / b, 1),
  CASE WHEN pn = 0 THEN NULL ELSE ((CAST(ps * 100 AS HUGEINT) * 2 + pn) // (2 * pn)) / 100.0 END,
  CASE WHEN tn = 0 THEN NULL ELSE round(CAST(ts AS DECIMAL(38,6)) / tn, 1) END,
  round(CAST(ad AS DECIMAL(38,6)) * 100 / b, 1), rk
FROM r
