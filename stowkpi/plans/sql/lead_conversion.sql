-- Bookings over leads per month and Sales rep, with Other and Team.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
reps AS (SELECT DISTINCT agent FROM roster WHERE team = 'Sales'),
l AS (SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month,
        CASE WHEN owner IN (SELECT agent FROM reps) THEN owner ELSE 'Other' END AS rep FROM leads),
b AS (SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month,
        CASE WHEN owner IN (SELECT agent FROM reps) THEN owner ELSE 'Other' END AS rep FROM qual),
months AS (SELECT month FROM l UNION SELECT month FROM b),
who AS (SELECT agent AS rep FROM reps UNION SELECT 'Other'),
lc AS (SELECT month, rep, count(*) AS n FROM l GROUP BY ALL),
bc AS (SELECT month, rep, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT m.month, w.rep, coalesce(lc.n, 0) AS leads, coalesce(bc.n, 0) AS bookings FROM months m CROSS JOIN who w
      LEFT JOIN lc ON lc.month = m.month AND lc.rep = w.rep LEFT JOIN bc ON bc.month = m.month AND bc.rep = w.rep),
r AS (SELECT * FROM g UNION ALL SELECT month, 'Team', sum(leads), sum(bookings) FROM g GROUP BY month)
SELECT month, rep, leads, bookings, CASE WHEN leads = 0 THEN NULL ELSE round(CAST(bookings AS DECIMAL(38,6)) * 100 / leads, 1) END FROM r
