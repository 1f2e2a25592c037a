-- Qualified bookings per Monday week, core sales team and everyone else.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
core AS (SELECT DISTINCT agent FROM roster WHERE team = 'Sales')
SELECT date_trunc('week', CAST(created_at AS DATE)) AS week, count(*) AS total,
  count(*) FILTER (WHERE owner IN (SELECT agent FROM core)) AS core,
  count(*) - count(*) FILTER (WHERE owner IN (SELECT agent FROM core)) AS other
FROM qual GROUP BY 1
