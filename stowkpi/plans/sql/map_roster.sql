-- Contact tasks whose raw worker name maps to a roster agent.
WITH src AS (SELECT * FROM contact_tasks), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent, arg_min(team, position) AS team FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw)
SELECT task_id, worker, m.agent, m.team FROM src JOIN mapped m ON m.raw = src.worker
