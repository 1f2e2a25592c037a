-- Per agent-month: answer rate, weighted contacts per hour, availability, CSAT and resolution with samples.
WITH names AS (SELECT DISTINCT worker AS raw FROM (SELECT worker FROM contact_tasks UNION ALL SELECT worker FROM telephony_events) WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
tasks AS (SELECT t.*, m.agent, CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month FROM contact_tasks t JOIN mapped m ON m.raw = t.worker),
voice AS (SELECT month, agent, sum(dialled) AS d, sum(answered) AS a FROM tasks WHERE channel = 'voice' AND task_type = 'Inbound' GROUP BY ALL),
chat AS (SELECT month, agent, sum(CASE WHEN fr <= 150 THEN 1.0 WHEN fr <= 250 THEN 0.9 WHEN fr <= 350 THEN 0.8 WHEN fr <= 450 THEN 0.65
                                  WHEN fr <= 600 THEN 0.5 WHEN fr <= 900 THEN 0.3 ELSE 0 END) AS w
  FROM (SELECT month, agent, task_id, min(first_response_s) AS fr FROM tasks WHERE channel = 'whatsapp'
        AND NOT contains(lower(coalesce(task_type, '')), 'outbound') GROUP BY ALL) GROUP BY ALL),
ev AS (SELECT DISTINCT ON (event_id) * FROM telephony_events),
act AS (SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month, m.agent,
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity IN ('Available', 'Admin', 'Outbound', 'Ticketing', 'Live Chat')), 0) AS active,
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity IN ('Available', 'Admin', 'Outbound', 'Ticketing', 'Live Chat',
     'Break', 'Lunch', 'Offline', 'Personal', 'System Issue')), 0) AS shift
  FROM ev JOIN mapped m ON m.raw = ev.worker WHERE event_type = 'worker.activity.update' GROUP BY ALL),
sv AS (SELECT trim(customer_call_id) AS cid, max(CASE WHEN regexp_matches(trim(answer), '^[0-9]') THEN CAST(regexp_extract(trim(answer), '^[0-9]+') AS BIGINT)
     WHEN lower(trim(answer)) LIKE 'one%' THEN 1 WHEN lower(trim(answer)) LIKE 'two%' THEN 2
     WHEN lower(trim(answer)) LIKE 'three%' THEN 3 WHEN lower(trim(answer)) LIKE 'four%' THEN 4
     WHEN lower(trim(answer)) LIKE 'five%' THEN 5 END) FILTER (WHERE lower(survey_type) = 'interaction' AND CASE WHEN regexp_matches(trim(answer), '^[0-9]') THEN CAST(regexp_extract(trim(answer), '^[0-9]+') AS BIGINT)
     WHEN lower(trim(answer)) LIKE 'one%' THEN 1 WHEN lower(trim(answer)) LIKE 'two%' THEN 2
     WHEN lower(trim(answer)) LIKE 'three%' THEN 3 WHEN lower(trim(answer)) LIKE 'four%' THEN 4
     WHEN lower(trim(answer)) LIKE 'five%' THEN 5 END BETWEEN 1 AND 5) AS inter,
  max(CASE WHEN regexp_matches(trim(answer), '^[0-9]') THEN CAST(regexp_extract(trim(answer), '^[0-9]+') AS BIGINT)
     WHEN lower(trim(answer)) LIKE 'one%' THEN 1 WHEN lower(trim(answer)) LIKE 'two%' THEN 2
     WHEN lower(trim(answer)) LIKE 'three%' THEN 3 WHEN lower(trim(answer)) LIKE 'four%' THEN 4
     WHEN lower(trim(answer)) LIKE 'five%' THEN 5 END) FILTER (WHERE lower(survey_type) = 'resolution' AND CASE WHEN regexp_matches(trim(answer), '^[0-9]') THEN CAST(regexp_extract(trim(answer), '^[0-9]+') AS BIGINT)
     WHEN lower(trim(answer)) LIKE 'one%' THEN 1 WHEN lower(trim(answer)) LIKE 'two%' THEN 2
     WHEN lower(trim(answer)) LIKE 'three%' THEN 3 WHEN lower(trim(answer)) LIKE 'four%' THEN 4
     WHEN lower(trim(answer)) LIKE 'five%' THEN 5 END BETWEEN 1 AND 5) AS reso
  FROM ev WHERE event_type = 'survey.response' GROUP BY 1),
done AS (SELECT DISTINCT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month, m.agent, call_id, trim(call_id) AS cid
  FROM ev JOIN mapped m ON m.raw = ev.worker WHERE event_type = 'task.completed'),
csat AS (SELECT month, agent, round(CAST(avg(inter) AS DECIMAL(38,6)), 3) AS mean_csat, count(inter) AS csat_n,
  CASE WHEN count(reso) = 0 THEN NULL ELSE count(*) FILTER (WHERE reso >= 4) * 100.0 / count(reso) END AS resolution_pct,
  count(reso) AS resolution_n FROM done LEFT JOIN sv USING (cid) GROUP BY ALL),
keys AS (SELECT month, agent FROM voice UNION SELECT month, agent FROM chat UNION SELECT month, agent FROM act
         UNION SELECT month, agent FROM csat),
inputs AS (SELECT k.month, k.agent,
  CASE WHEN coalesce(voice.d, 0) = 0 THEN NULL ELSE voice.a * 100.0 / voice.d END AS answer_pct,
  CASE WHEN coalesce(act.shift, 0) = 0 THEN 0.0 ELSE (coalesce(chat.w, 0) + coalesce(voice.a, 0)) / (act.shift / 3600.0) END AS wcph,
  CASE WHEN coalesce(act.shift, 0) = 0 THEN 0.0 ELSE act.active * 100.0 / act.shift END AS availability_pct,
  CASE WHEN coalesce(csat.csat_n, 0) = 0 THEN NULL ELSE csat.mean_csat END AS mean_csat, coalesce(csat.csat_n, 0) AS csat_n,
  csat.resolution_pct, coalesce(csat.resolution_n, 0) AS resolution_n
  FROM keys k LEFT JOIN voice USING (month, agent) LEFT JOIN chat USING (month, agent) LEFT JOIN act USING (month, agent)
  LEFT JOIN csat USING (month, agent))
SELECT * FROM inputs
