-- Web lead conversion per month and owner, small owners folded into Other, with a Team row.
WITH w AS (SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, coalesce(owner, 'Unknown') AS owner,
             count(*) AS leads, count(*) FILTER (WHERE stage = 'Won') AS converted FROM leads WHERE source = 'web' GROUP BY 1, 2),
r AS (SELECT month, owner, 1 AS owners, leads, converted FROM w WHERE leads >= 5
      UNION ALL SELECT month, 'Other', count(*), sum(leads), sum(converted) FROM w WHERE leads < 5 GROUP BY month
      UNION ALL SELECT month, 'Team', count(*), sum(leads), sum(converted) FROM w GROUP BY month)
SELECT month, owner, owners, leads, converted, round(CAST(converted AS DECIMAL(38,6)) * 100 / leads, 1) FROM r
