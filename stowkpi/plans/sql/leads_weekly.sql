-- Weekly leads and untouched leads per Sales agent, Other and Team, on two calendars.
WITH l AS (SELECT * FROM leads WHERE pipeline = 'Storage Sales'),
agents AS (SELECT DISTINCT agent FROM roster WHERE team = 'Sales'),
cal AS (SELECT 'sat_london' AS calendar,
          CAST(CAST(timezone('Europe/London', created_at) AS DATE) - CAST((isodow(CAST(timezone('Europe/London', created_at) AS DATE)) % 7 + 1) % 7 AS INTEGER) AS DATE) AS week,
          owner, stage FROM l
        UNION ALL SELECT 'mon_utc', CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE), owner, stage FROM l),
weeks AS (SELECT DISTINCT calendar, week FROM cal),
per AS (SELECT calendar, week, CASE WHEN owner IN (SELECT agent FROM agents) THEN owner ELSE 'Other' END AS agent,
          count(*) AS leads, count(*) FILTER (WHERE stage = 'New') AS untouched FROM cal GROUP BY ALL),
grid AS (SELECT w.calendar, w.week, a.agent FROM weeks w CROSS JOIN agents a
         UNION SELECT calendar, week, 'Other' FROM weeks),
team AS (SELECT calendar, week, 'Team' AS agent, count(*) AS leads, count(*) FILTER (WHERE stage = 'New') AS untouched FROM cal GROUP BY ALL),
rows AS (SELECT g.calendar, g.week, g.agent, coalesce(p.leads, 0) AS leads, coalesce(p.untouched, 0) AS untouched
         FROM grid g LEFT JOIN per p USING (calendar, week, agent) UNION ALL SELECT * FROM team)
SELECT calendar, week, agent, leads, untouched,
  CASE WHEN leads = 0 THEN NULL ELSE round(CAST(untouched AS DECIMAL(38,6)) * 100 / leads, 1) END FROM rows
