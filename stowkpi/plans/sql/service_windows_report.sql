-- Calls and chats per named window, for each agent and the team.
WITH src AS (SELECT * FROM contact_tasks), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
v(name, lo, hi) AS (VALUES ('yesterday', DATE '2026-06-19', DATE '2026-06-21'), ('month', DATE '2026-06-01', DATE '2026-06-21'),
  ('last_4_weeks', DATE '2026-05-25', DATE '2026-06-21'), ('last_3_months', DATE '2026-03-01', DATE '2026-05-31')),
t AS (SELECT v.*, m.agent, CAST(ts AS DATE) AS day, channel, task_type, dialled, answered FROM src JOIN mapped m ON m.raw = src.worker
      JOIN v ON CAST(ts AS DATE) BETWEEN v.lo AND v.hi),
u AS (SELECT * FROM t UNION ALL SELECT * REPLACE ('Team' AS agent) FROM t)
SELECT name, lo, hi, agent, count(DISTINCT day),
  coalesce(sum(dialled) FILTER (WHERE channel = 'voice' AND task_type = 'Inbound'), 0) AS d,
  coalesce(sum(answered) FILTER (WHERE channel = 'voice' AND task_type = 'Inbound'), 0) AS a,
  CASE WHEN d > 0 THEN round(CAST(a AS DECIMAL(38,6)) * 100 / d, 1) END,
  coalesce(sum(dialled) FILTER (WHERE channel = 'voice' AND task_type IN ('Outbound', 'Manual')), 0),
  count(*) FILTER (WHERE channel = 'whatsapp')
FROM u GROUP BY name, lo, hi, agent
