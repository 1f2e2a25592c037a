-- Per creation day and owner: bookings, area, add-ons, forecast and mergeable partial sums.
WITH qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales'))
SELECT CAST(created_at AS DATE) AS day, coalesce(owner, 'Unknown') AS owner, count(*), CAST(sum(coalesce(area, 0)) AS DECIMAL(18,2)),
  count(*) FILTER (WHERE took_addon),
  CAST(round(coalesce(sum(CASE WHEN tenure_weeks IS NOT NULL AND weekly_price IS NOT NULL
                          THEN tenure_weeks * weekly_price * 1.2 END), 0), 2) AS DECIMAL(18,2)),
  CAST(coalesce(sum(weekly_price), 0) AS DECIMAL(18,2)), count(weekly_price),
  CAST(coalesce(sum(tenure_weeks), 0) AS DECIMAL(18,2)), count(tenure_weeks)
FROM qual GROUP BY 1, 2
