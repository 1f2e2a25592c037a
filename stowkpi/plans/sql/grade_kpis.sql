-- Daily voice answer rates and weekly CSAT figures labelled good, middle or poor.
WITH src AS (SELECT worker FROM contact_tasks UNION ALL SELECT worker FROM telephony_events), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent, arg_min(team, position) AS team FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
voice AS (SELECT CAST(ts AS DATE) AS day, m.agent, sum(dialled) FILTER (WHERE task_type = 'Inbound') AS d,
  sum(answered) FILTER (WHERE task_type = 'Inbound') AS a
  FROM contact_tasks t JOIN mapped m ON m.raw = t.worker WHERE channel = 'voice' GROUP BY ALL),
ev AS (SELECT DISTINCT ON (event_id) * FROM telephony_events
       WHERE ts >= TIMESTAMPTZ '2026-04-06 00:00:00+00' AND ts < TIMESTAMPTZ '2026-06-29 00:00:00+00'),
sv AS (SELECT trim(customer_call_id) AS cid, lower(survey_type) AS st, CASE WHEN regexp_matches(trim(answer), '^[0-9]') THEN CAST(regexp_extract(trim(answer), '^[0-9]+') AS BIGINT)
     WHEN lower(trim(answer)) LIKE 'one%' THEN 1 WHEN lower(trim(answer)) LIKE 'two%' THEN 2
     WHEN lower(trim(answer)) LIKE 'three%' THEN 3 WHEN lower(trim(answer)) LIKE 'four%' THEN 4
     WHEN lower(trim(answer)) LIKE 'five%' THEN 5 END AS score FROM ev WHERE event_type = 'survey.response'),
per_call AS (SELECT cid, max(score) FILTER (WHERE st = 'interaction') AS inter, max(score) FILTER (WHERE st = 'resolution') AS reso
             FROM sv WHERE score BETWEEN 1 AND 5 GROUP BY cid),
tasks AS (SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week, m.agent, call_id, trim(call_id) AS cid
          FROM ev JOIN mapped m ON m.raw = ev.worker WHERE event_type = 'task.completed'),
csat AS (SELECT week, agent, round(CAST(avg(inter) AS DECIMAL(38,6)), 2) AS mean_csat,
  CASE WHEN count(reso) = 0 THEN NULL ELSE round(CAST(count(*) FILTER (WHERE reso >= 4) AS DECIMAL(38,6)) * 100 / count(reso), 1) END AS res
  FROM tasks LEFT JOIN per_call USING (cid) GROUP BY ALL),
r AS (SELECT day AS period, agent, 'answer_pct' AS kpi,
        CASE WHEN coalesce(d, 0) = 0 THEN NULL ELSE round(CAST(coalesce(a, 0) AS DECIMAL(38,6)) * 100 / d, 1) END AS value, 80 AS good, 65 AS mid FROM voice
      UNION ALL SELECT week, agent, 'mean_csat', mean_csat, 4.25, 3.75 FROM csat
      UNION ALL SELECT week, agent, 'resolution_pct', res, 80, 65 FROM csat)
SELECT period, agent, kpi, value,
  CASE WHEN value IS NULL THEN NULL WHEN value >= good THEN 'good' WHEN value >= mid THEN 'middle' ELSE 'poor' END FROM r
