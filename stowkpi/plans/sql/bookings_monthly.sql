-- Qualified bookings per creation month and owner.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
q AS (SELECT date_trunc('month', CAST(created_at AS DATE)) AS month,
        CASE WHEN owner IS NULL OR owner = '' THEN 'Unknown' ELSE owner END AS owner,
        coalesce(trunc(area), 0) AS a FROM qual WHERE CAST(created_at AS DATE) <= DATE '2026-06-30'),
g AS (SELECT month, owner, count(*) AS bookings, sum(a) AS area FROM q GROUP BY ALL)
SELECT month, owner, bookings, CAST(area AS BIGINT), sum(bookings) OVER (PARTITION BY month),
  CAST(sum(area) OVER (PARTITION BY month) AS BIGINT) FROM g
