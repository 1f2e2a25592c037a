-- Per day and agent: chat tasks and talk time by direction, inbound means.
WITH src AS (SELECT * FROM contact_tasks WHERE channel = 'whatsapp'), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent, arg_min(team, position) AS team FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
t AS (SELECT CAST(ts AS DATE) AS day, m.agent, task_id, task_type, talk_s, wait_s, first_response_s, wrap_s,
        CASE WHEN task_type = 'inbound' THEN 'in' WHEN task_type IN ('outbound', 'outbound_campaign') THEN 'out' END AS dir
      FROM src JOIN mapped m ON m.raw = src.worker)
SELECT day, agent, count(DISTINCT task_id) FILTER (WHERE dir = 'in'), count(DISTINCT task_id) FILTER (WHERE dir = 'out'),
  coalesce(sum(talk_s) FILTER (WHERE dir = 'in'), 0), coalesce(sum(talk_s) FILTER (WHERE dir = 'out'), 0),
  CAST(round(CAST(avg(wait_s) FILTER (WHERE dir = 'in') AS DECIMAL(38,6))) AS BIGINT),
  CAST(round(CAST(avg(first_response_s) FILTER (WHERE dir = 'in') AS DECIMAL(38,6))) AS BIGINT),
  CAST(round(CAST(avg(wrap_s) FILTER (WHERE dir = 'in') AS DECIMAL(38,6))) AS BIGINT)
FROM t GROUP BY day, agent
