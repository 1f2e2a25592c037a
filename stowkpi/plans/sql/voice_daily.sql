-- Per day and agent: inbound and outbound voice work.
WITH src AS (SELECT * FROM contact_tasks WHERE channel = 'voice'), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent, arg_min(team, position) AS team FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
t AS (SELECT CAST(ts AS DATE) AS day, m.agent, m.team AS rteam, task_type, dialled, answered, talk_s
      FROM src JOIN mapped m ON m.raw = src.worker),
g AS (SELECT day, agent, min(rteam) AS team,
  count(*) FILTER (WHERE task_type = 'Inbound') AS n_in,
  sum(dialled) FILTER (WHERE task_type = 'Inbound') AS in_d, sum(answered) FILTER (WHERE task_type = 'Inbound') AS in_a,
  sum(talk_s) FILTER (WHERE task_type = 'Inbound') AS in_t,
  count(*) FILTER (WHERE task_type IN ('Outbound', 'Manual')) AS n_out,
  sum(dialled) FILTER (WHERE task_type IN ('Outbound', 'Manual')) AS out_d,
  sum(answered) FILTER (WHERE task_type IN ('Outbound', 'Manual')) AS out_a,
  sum(talk_s) FILTER (WHERE task_type IN ('Outbound', 'Manual')) AS out_t
  FROM t GROUP BY day, agent)
SELECT day, agent, team, CASE WHEN n_in > 0 THEN coalesce(in_d, 0) END, CASE WHEN n_in > 0 THEN coalesce(in_a, 0) END,
  CASE WHEN n_in > 0 THEN coalesce(in_t, 0) END,
  CASE WHEN n_in = 0 OR coalesce(in_a, 0) = 0 THEN NULL ELSE CAST(round(CAST(coalesce(in_t, 0) AS DECIMAL(38,6)) / in_a) AS BIGINT) END,
  CASE WHEN n_out > 0 THEN coalesce(out_d, 0) END, CASE WHEN n_out > 0 THEN coalesce(out_a, 0) END,
  CASE WHEN n_out > 0 THEN coalesce(out_t, 0) END,
  CASE WHEN n_out = 0 OR coalesce(out_a, 0) = 0 THEN NULL ELSE CAST(round(CAST(coalesce(out_t, 0) AS DECIMAL(38,6)) / out_a) AS BIGINT) END,
  CASE WHEN coalesce(in_d, 0) = 0 THEN NULL ELSE round(CAST(coalesce(in_a, 0) AS DECIMAL(38,6)) * 100 / in_d, 1) END,
  coalesce(in_t, 0) + coalesce(out_t, 0)
FROM g
