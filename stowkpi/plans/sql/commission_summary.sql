-- Bonus count, total, mean, min and max per agent and for All, with band counts.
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
  LEFT JOIN csat USING (month, agent)),
mult AS (SELECT *,
  CASE WHEN answer_pct IS NULL OR wcph IS NULL THEN 0
    ELSE coalesce((SELECT v FROM (VALUES
      (3.5, 90, 140), (3.5, 87.5, 130), (3.5, 85, 120), (3.5, 82.5, 105), (3.5, 80, 95), (3.5, 77.5, 75), (3.5, 75, 55),
      (3.0, 90, 130), (3.0, 87.5, 120), (3.0, 85, 105), (3.0, 82.5, 95), (3.0, 80, 85), (3.0, 77.5, 75), (3.0, 75, 65),
      (2.5, 90, 120), (2.5, 87.5, 105), (2.5, 85, 95), (2.5, 82.5, 85), (2.5, 80, 75), (2.5, 77.5, 65), (2.5, 75, 55),
      (2.0, 90, 105), (2.0, 87.5, 95), (2.0, 85, 85), (2.0, 82.5, 75), (2.0, 80, 65), (2.0, 77.5, 55), (2.0, 75, 0),
      (1.5, 90, 95), (1.5, 87.5, 85), (1.5, 85, 75), (1.5, 82.5, 65), (1.5, 80, 55), (1.5, 77.5, 0), (1.5, 75, 0),
      (1.0, 90, 85), (1.0, 87.5, 75), (1.0, 85, 65), (1.0, 82.5, 55), (1.0, 80, 0), (1.0, 77.5, 0), (1.0, 75, 0)) g(r, c, v)
      WHERE r = (SELECT max(x) FROM (VALUES (3.5), (3.0), (2.5), (2.0), (1.5), (1.0)) t(x) WHERE x <= wcph)
        AND c = (SELECT max(y) FROM (VALUES (90), (87.5), (85), (82.5), (80), (77.5), (75)) u(y) WHERE y <= answer_pct)), 0)
  END / 100.0 AS mx,
  CASE WHEN mean_csat IS NULL THEN 0 WHEN mean_csat >= 4.7 THEN 1.2 WHEN mean_csat >= 4.4 THEN 1.1 WHEN mean_csat >= 4.0 THEN 0.8
    WHEN mean_csat >= 3.6 THEN 0.7 WHEN mean_csat >= 3.2 THEN 0.65 WHEN mean_csat >= 2.8 THEN 0.5 WHEN mean_csat >= 2.4 THEN 0.4 ELSE 0 END AS cm,
  CASE WHEN resolution_pct IS NULL THEN 0 WHEN resolution_pct >= 90 THEN 1.2 WHEN resolution_pct >= 85 THEN 1.1 WHEN resolution_pct >= 80 THEN 0.8
    WHEN resolution_pct >= 75 THEN 0.7 WHEN resolution_pct >= 70 THEN 0.65 WHEN resolution_pct >= 60 THEN 0.5 WHEN resolution_pct >= 50 THEN 0.4 ELSE 0 END AS rm,
  CASE WHEN availability_pct >= 80 THEN 1.0 WHEN availability_pct >= 77.5 THEN 0.9 WHEN availability_pct >= 75 THEN 0.7
    WHEN availability_pct >= 72.5 THEN 0.65 WHEN availability_pct >= 70 THEN 0.6 ELSE 0 END AS am
  FROM inputs),
scored AS (SELECT month, agent, greatest(mx, am) AS productivity,
  CASE WHEN csat_n >= 10 AND resolution_n >= 10 THEN (30 * cm + 20 * rm) / 50 WHEN csat_n >= 10 THEN cm
       WHEN resolution_n >= 10 THEN rm END AS quality FROM mult),
final AS (SELECT *, CASE WHEN quality IS NULL THEN 100 * productivity ELSE 50 * quality + 50 * productivity END AS score FROM scored),
b AS (SELECT agent, score * 55 AS bonus FROM final UNION ALL SELECT 'All', score * 55 FROM final)
SELECT agent, count(*), sum(bonus), round(CAST(avg(bonus) AS DECIMAL(38,6)), 2), min(bonus), max(bonus),
  count(*) FILTER (WHERE bonus < 3500), count(*) FILTER (WHERE bonus BETWEEN 4500 AND 6500), count(*) FILTER (WHERE bonus >= 7000),
  round(CAST(count(*) FILTER (WHERE bonus < 3500) AS DECIMAL(38,6)) * 100 / count(*), 1),
  round(CAST(count(*) FILTER (WHERE bonus BETWEEN 4500 AND 6500) AS DECIMAL(38,6)) * 100 / count(*), 1),
  round(CAST(count(*) FILTER (WHERE bonus >= 7000) AS DECIMAL(38,6)) * 100 / count(*), 1)
FROM b GROUP BY agent
